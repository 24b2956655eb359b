"""Render a saved profile report as one HTML page per table."""

from html import escape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.sources.files import Files

_STYLE = "body{font-family:sans-serif} table{border-collapse:collapse} th,td{padding:2px 8px;text-align:right}"


def write_html_pages(report: DataFrame, folder: str) -> list[str]:
    """Write ``<table>.html`` to a new folder for each table in the report and return the file paths.

    ``report`` is the output of ``build_full_report``. It is safe to collect to the driver because the
    number of metrics per column is bounded regardless of how many rows were profiled.
    """
    display_value = F.coalesce(
        "text",
        F.when(
            F.col("number").isNotNull(), F.expr("format_number(number, '#,##0.######')")
        ),
    )
    metrics = report.withColumn(
        "shown", F.coalesce(display_value, F.lit(""))
    ).toPandas()
    files, paths = Files(report.sparkSession), []
    for table, table_metrics in metrics.groupby("table_name"):
        paths.append(f"{folder}/{table}.html")
        files.create_text(paths[-1], _render_page(table, table_metrics))
    return paths


def _render_page(table: str, metrics: pd.DataFrame) -> str:
    parts = [
        f'<!doctype html><meta charset="utf-8"><style>{_STYLE}</style><h1>{escape(table)}</h1>'
    ]
    for section, section_metrics in metrics.groupby("section"):
        pivoted = section_metrics.pivot(
            index=["subject", "item"], columns="metric", values="shown"
        )
        # Items are bin indexes and ranks stored as strings. Sort by length first so that 10 follows 9.
        pivoted = pivoted.loc[
            sorted(pivoted.index, key=lambda row: (row[0], len(row[1]), row[1]))
        ]
        parts += [
            f"<h2>{section.replace('_', ' ').capitalize()}</h2>",
            pivoted.to_html(index_names=False),
        ]
    return "\n".join(parts)
