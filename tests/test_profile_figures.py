"""Test the exact profile of the edge-case tables against reference implementations in Python, NumPy and pandas."""

import math
import re
import statistics
import string
from collections import Counter
from datetime import datetime, time
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from martforge.profiling import queries
from martforge.sources.schemas import (
    EXPORTS,
    PRODUCT_SIZES,
    REVIEW_COMMENTS,
    TIME_COLUMNS,
    business_columns,
)
from tests.support.compare import assert_same_rows
from tests.support.tables import generate_edge_case_tables, write_raw_tables

RAW_TABLES = generate_edge_case_tables()
COLUMN_TYPES = {
    (f"raw_{table}", name): schema[name].dataType.simpleString()
    for table, schema in EXPORTS.items()
    for name in business_columns(schema.names)
}
# Treat NaN as null. It is the only value that does not equal itself.
COLUMN_VALUES = {
    (table, name): [
        row.get(name) if row.get(name) == row.get(name) else None
        for row in RAW_TABLES[table[4:]]
    ]
    for table, name in COLUMN_TYPES
}
NON_NULL_VALUES = {
    column: [value for value in values if value is not None]
    for column, values in COLUMN_VALUES.items()
}
STRING_VALUES = {
    column: values
    for column, values in NON_NULL_VALUES.items()
    if COLUMN_TYPES[column] == "string"
}
FINITE_VALUES = {
    column: pd.Series([value for value in values if math.isfinite(value)], dtype=float)
    for column, values in NON_NULL_VALUES.items()
    if column not in STRING_VALUES
}
TABLE_COLUMNS = {
    table: sorted(name for parent_table, name in COLUMN_TYPES if parent_table == table)
    for table, _ in COLUMN_TYPES
}


def qualify_columns(columns_by_table):
    return [
        (f"raw_{table}", name)
        for table, names in columns_by_table.items()
        for name in names
    ]


def as_time(text):
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    return timestamp if timestamp.isoformat(" ", "seconds") == text else None


def rank_most_common(counts, limit):
    return enumerate(
        sorted(counts.items(), key=lambda entry: (-entry[1], entry[0]))[:limit], start=1
    )


def get_complete_pairs(table, x_column, y_column):
    def is_valid(value):
        return isinstance(value, str) or value is not None and math.isfinite(value)

    pairs = [
        pair
        for pair in zip(COLUMN_VALUES[table, x_column], COLUMN_VALUES[table, y_column])
        if all(map(is_valid, pair))
    ]
    return [pd.Series(values) for values in zip(*pairs)]


def bins(values, num_bins):
    return np.minimum(
        np.floor((values - values.min()) * num_bins / (np.ptp(values) or 1)),
        num_bins - 1,
    ).astype(int)


def association(x, y):
    observed = pd.crosstab(x, y).to_numpy()
    if min(observed.shape) < 2:
        return len(x), *observed.shape, None, None
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
    chi_square = ((observed - expected) ** 2 / expected).sum()
    return (
        len(x),
        *observed.shape,
        chi_square,
        math.sqrt(chi_square / len(x) / (min(observed.shape) - 1)),
    )


def iter_numeric_column_pairs():
    for table, names in TABLE_COLUMNS.items():
        yield from (
            (table, *pair)
            for pair in combinations(
                [name for name in names if (table, name) in FINITE_VALUES], 2
            )
        )


def overview():
    for table, names in TABLE_COLUMNS.items():
        rows = list(zip(*(COLUMN_VALUES[table, name] for name in names)))
        row_count = len(rows)
        null_count = sum(row.count(None) for row in rows)
        duplicate_count = len(rows) - len(set(rows))
        null_stats = (
            null_count,
            100 * null_count / row_count / len(names),
            sum(None in row for row in rows),
        )
        yield table, row_count, len(
            names
        ), *null_stats, duplicate_count, 100 * duplicate_count / row_count


def staging():
    for column, values in NON_NULL_VALUES.items():
        row_count = len(COLUMN_VALUES[column])
        counts = Counter(values)
        null_count = row_count - len(values)
        distinct_stats = (len(counts), 100 * len(counts) / len(values))
        yield *column, COLUMN_TYPES[
            column
        ], row_count, null_count, 100 * null_count / row_count, *distinct_stats, [
            *counts.values()
        ].count(
            1
        )


def text_types():
    def infer_type(text):
        if re.fullmatch(r" *[+-]?[0-9]{1,18} *", text):
            return "integer"
        if re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text):
            return "decimal"
        return "time" if as_time(text) else "text"

    for column, texts in STRING_VALUES.items():
        counts = Counter(map(infer_type, texts))
        castable_counts = {
            "integer": counts["integer"],
            "decimal": counts["integer"] + counts["decimal"],
            "time": counts["time"],
        }
        thresholds = (len(texts), 0.95 * len(texts))
        types = (
            next(
                (
                    name
                    for name in castable_counts
                    if castable_counts[name] >= threshold
                ),
                "text",
            )
            for threshold in thresholds
        )
        yield *column, *(
            counts[name] for name in ("integer", "decimal", "time", "text")
        ), *types


def numeric():
    for column, x in FINITE_VALUES.items():
        counts = (
            len(x),
            len(NON_NULL_VALUES[column]) - len(x),
            (x == 0).sum(),
            (x < 0).sum(),
        )
        dispersion = x.max() - x.min(), x.var(), x.std(), x.std() / x.mean()
        yield *column, *counts, x.sum(), x.mean(), x.min(), x.max(), *dispersion, x.skew(), x.kurt()


def histogram():
    for column, x in FINITE_VALUES.items():
        edges, counts = x.min() + np.arange(51) * (x.max() - x.min()) / 50, np.bincount(
            bins(x, 50)
        )
        yield from (
            (*column, i, edges[i], edges[i + 1], counts[i]) for i in range(len(counts))
        )


def top_values():
    for column, values in NON_NULL_VALUES.items():
        for rank, (value, count) in rank_most_common(
            Counter(map(str, values)), 0 if COLUMN_TYPES[column] == "double" else 10
        ):
            yield *column, rank, value, count, 100 * count / len(COLUMN_VALUES[column])


def extreme_values():
    for column in FINITE_VALUES:
        ascending = sorted(Counter(map(float, NON_NULL_VALUES[column])).items())
        for side, sorted_counts in (("low", ascending), ("high", ascending[::-1])):
            yield from (
                (*column, side, rank, *entry)
                for rank, entry in enumerate(sorted_counts[:10], start=1)
            )


def text_length():
    for column, texts in STRING_VALUES.items():
        lengths = list(map(len, texts))
        mean_and_median = statistics.fmean(lengths), float(statistics.median(lengths))
        yield *column, len(lengths), lengths.count(0), sum(lengths), min(
            lengths
        ), *mean_and_median, max(lengths)


def dates():
    for column in qualify_columns(TIME_COLUMNS):
        timestamps = list(filter(None, map(as_time, STRING_VALUES[column])))
        days = {ts.date() for ts in timestamps}
        midnight_count = sum(ts.time() == time() for ts in timestamps)
        yield *column, len(timestamps), len(days), min(timestamps), max(timestamps), (
            max(days) - min(days)
        ).days, midnight_count


def correlation():
    for pair in iter_numeric_column_pairs():
        x, y = get_complete_pairs(*pair)
        if min(x.nunique(), y.nunique()) < 2:
            yield *pair, len(x), None, None
        else:
            yield *pair, len(x), x.corr(y), x.rank().corr(y.rank())


def interactions():
    for pair in iter_numeric_column_pairs():
        bin_counts = Counter(
            zip(*(bins(values, 10) for values in get_complete_pairs(*pair)))
        )
        yield from ((*pair, *bin_pair, count) for bin_pair, count in bin_counts.items())


def cramers_v():
    for table, names in queries.CATEGORICAL_COLUMNS.items():
        for pair in combinations(names, 2):
            yield f"raw_{table}", *pair, *association(
                *get_complete_pairs(f"raw_{table}", *pair)
            )


def mixed_association():
    for table, (
        categorical_column,
        *numeric_columns,
    ) in queries.MIXED_ASSOCIATION_COLUMNS.items():
        for name in numeric_columns:
            x, y = get_complete_pairs(f"raw_{table}", categorical_column, name)
            yield f"raw_{table}", categorical_column, name, *association(x, bins(y, 10))


def imbalance():
    for column in qualify_columns(
        queries.CATEGORICAL_COLUMNS | {"orders": ["order_status"]}
    ):
        proportions = pd.Series(NON_NULL_VALUES[column]).value_counts(normalize=True)
        entropy = -(proportions * np.log2(proportions)).sum()
        yield *column, len(proportions), entropy, 1 - entropy / math.log2(
            len(proportions)
        )


def missing_patterns():
    for table, names in TABLE_COLUMNS.items():
        rows = zip(*(COLUMN_VALUES[table, name] for name in names))
        patterns = Counter(
            tuple(name for name, value in zip(names, row) if value is None)
            for row in rows
        )
        for null_columns, count in patterns.items():
            yield table, ",".join(null_columns), len(
                null_columns
            ), count, 100 * count / patterns.total()


def missing_correlation():
    for table, names in TABLE_COLUMNS.items():
        null_masks = {
            name: np.array([value is None for value in COLUMN_VALUES[table, name]])
            for name in names
        }
        for pair in combinations(
            [name for name in names if 0 < null_masks[name].mean() < 1], 2
        ):
            x, y = map(null_masks.get, pair)
            yield table, *pair, x.sum(), y.sum(), (x & y).sum(), np.corrcoef(x, y)[0, 1]


def duplicates():
    counts = Counter(
        zip(
            *(
                COLUMN_VALUES["raw_geolocation", name]
                for name in EXPORTS["geolocation"].names
            )
        )
    )
    return ((*row, count) for row, count in counts.items() if count > 1)


def alerts():
    for column, values in NON_NULL_VALUES.items():
        row_count = len(COLUMN_VALUES[column])
        distinct_count = len(set(values))
        zero_ratio, skewness = (
            (values.count(0) / row_count, FINITE_VALUES[column].skew())
            if column in FINITE_VALUES
            else (0, 0)
        )
        checks = {
            "constant": (distinct_count == 1, distinct_count),
            "unique": (distinct_count == len(values) >= 2, distinct_count),
            "high_cardinality": (
                column in STRING_VALUES and distinct_count > 50,
                distinct_count,
            ),
            "missing": (
                100 * (row_count - len(values)) > row_count,
                (row_count - len(values)) / row_count,
            ),
            "zeros": (zero_ratio > 0.01, zero_ratio),
            "skewed": (abs(skewness) > 20, skewness),
        }
        yield from (
            (*column, alert, float(measure))
            for alert, (triggered, measure) in checks.items()
            if triggered
        )


def word_counts():
    for name in REVIEW_COMMENTS:
        tokens = " ".join(STRING_VALUES["raw_reviews", name]).lower().split()
        counts = Counter(
            filter(None, (token.strip(string.punctuation) for token in tokens))
        )
        yield from (
            (name, rank, word, count, 100 * count / counts.total())
            for rank, (word, count) in rank_most_common(counts, 100)
        )


def characters():
    for column in qualify_columns(queries.FREE_TEXT_COLUMNS):
        counts = Counter("".join(STRING_VALUES[column]))
        for character, count in counts.items():
            row_count = sum(character in text for text in STRING_VALUES[column])
            yield *column, ord(
                character
            ), count, row_count, 100 * count / counts.total()


SECTIONS = [
    overview,
    staging,
    text_types,
    numeric,
    histogram,
    top_values,
    extreme_values,
    text_length,
    dates,
]
SECTIONS += [
    correlation,
    interactions,
    cramers_v,
    mixed_association,
    imbalance,
    missing_patterns,
]
SECTIONS += [missing_correlation, duplicates, alerts, word_counts, characters]


@pytest.mark.parametrize("section", SECTIONS, ids=lambda section: section.__name__)
def test_section_matches_reference_implementation(spark, awkward, section):
    expected = [
        [value.item() if isinstance(value, np.generic) else value for value in row]
        for row in section()
    ]
    assert expected
    assert_same_rows(
        getattr(queries, f"profile_{section.__name__}")(spark, awkward), expected
    )


def test_largest_products_breaks_ties_by_source_row_and_skips_missing_sizes(
    spark, tmp_path
):
    complete_product = {
        "product_category_name": "lampa",
        **dict.fromkeys(PRODUCT_SIZES, 1.0),
    }
    weights = [math.nan, None, *[5.0] * 10, 7.0]
    products = [complete_product | {"product_weight_g": weight} for weight in weights]
    products[-1]["product_width_cm"] = math.nan
    largest_df = queries.largest_products(
        spark, write_raw_tables(tmp_path, {"products": products})
    )
    heaviest_df = largest_df.where("measure = 'product_weight_g'")
    assert_same_rows(
        heaviest_df.select(
            "position", "source_row", "product_width_cm", "is_incomplete"
        ),
        [
            (1, 13, None, True),
            *((position, position + 1, 1.0, False) for position in range(2, 11)),
        ],
    )


def test_character_classes_match_hand_computed_values(spark, tmp_path):
    data_dir = write_raw_tables(
        tmp_path,
        {"sellers": [{"seller_city": city} for city in ("Aabéé", "111  ", None)]},
    )
    classes_df = queries.profile_character_classes(spark, data_dir).select(
        "code_points", "char_count", "share_pct"
    )
    assert_same_rows(
        classes_df, [(1, 1, 10.0), (3, 4, 40.0), (1, 3, 30.0), (1, 2, 20.0)]
    )
