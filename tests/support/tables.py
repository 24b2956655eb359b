"""Builders for staged tables from hand-written rows, and for a small marketplace dataset full of edge cases.

All names, IDs and comments are synthetic, and many are intentionally malformed.
"""

import math
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from martforge.sources.csv_exports import MISSING_TOKENS
from martforge.sources.schemas import (
    ORDER_TIMES,
    PRODUCT_COUNTS,
    PRODUCT_SIZES,
    SCHEMAS,
    business_columns,
)

NAN, INF = math.nan, math.inf

EDGE_CASE_IDS = [
    None,
    "",
    " ",
    "007",
    "7",
    "1e5",
    "N/A",
    "é",
    "\uffee",
    "😀",
    "x" * 51,
    "nobody",
]
EDGE_CASE_TIMES = [
    None,
    "",
    "soon",
    "2022-02-30 10:00:00",
    "2022-03-01 24:00:00",
    "2022-03-01 23:59:60",
    "2022-03-01",
    "2022-03-01T10:00:00",
    "2022-3-1 10:00:00",
    " 2022-03-01 10:00:00",
    "2022-03-01 10:00:00\n",
    "2022-03-01 10:00:00.5",
    "٢٠٢٢-03-01 10:00:00",
    "0000-01-01 00:00:00",
    "0001-01-01 00:00:00",
    "1582-10-10 12:00:00",
    "2015-12-31 23:59:59",
    "2022-03-13 02:30:00",
    "2027-01-01 00:00:00",
    "9999-12-31 23:59:59",
]
EDGE_CASE_AMOUNTS = [
    None,
    NAN,
    INF,
    -INF,
    0.0,
    -0.0,
    -3.5,
    0.001,
    0.125,
    1.005,
    2.675,
    99_999_999.996,
    3e8,
]
INVALID_NUMBERS = [
    None,
    "",
    "n/a",
    "NaN",
    "Infinity",
    "1d",
    "0x10",
    "12,50",
    "1e999",
    "\t2",
]
EDGE_CASE_NUMBERS = [*INVALID_NUMBERS, "-0", "-1", "1.0", " +2 ", ".5"]
CITIES = [
    "t'vel são-kirim 2A",
    "\u3000LOWER  fen\xa0",
    "lower  fen",
    "e\u0301vora",
    "ŁÓDŹ",
    "東 ville",
]
CITIES += ["y" * 130, " ", None]
STATES = ["VO", " vo\t", "KE", "zu", "QR", "LI", "N/A", "much too long", "\u2003", None]
COMMENTS = [None, None, "", " \n", "N/A", "Fine!", "fine! ", 'said "no", twice\r\n\\']
COMMENTS += ["(ÇA) va... 😀😀 e\u0301", "so " * 900]
CATEGORIES = [
    ("lampa", "garden_lamps"),
    (" LAMPA\u3000", "second_thoughts"),
    ("tekstil", "kitchen_textiles"),
    ("tuch", "kitchen_textiles"),
    ("ohne", None),
    ("", "blank"),
    (None, "nameless"),
]
RECORDS = [
    None,
    "",
    ",",
    ",".join(SCHEMAS["reviews"].names),
    'r1,o1,5,Good,"two\nlines, and ""quotes""",2022-01-01 00:00:00,2022-01-02 00:00:00',
    'r2,o2,"-3",N/A,"null", back\\slash ,',
    'r3,o3,4.5,"",n/A',
    "r4,o4,1234567890",
    "r5,o5,five,,,,,one too many",
    'r6,o6,2,"cut off',
    'r7,o7,2,a"b',
    'r8,o8,2,"a"b',
    "r9,o9,2\r",
    f'r10,o10,1,,"{"😀, " * 5_000}"',
]


def arrow_table(table: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build a staged Arrow table. Omitted columns are null; ``source_row`` defaults to the 1-based row number."""
    numbered_rows = [
        {"source_row": row_number, **row}
        for row_number, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(numbered_rows, to_arrow_schema(SCHEMAS[table]))


def staged(spark: SparkSession, table: str, *rows: Mapping) -> DataFrame:
    """Build a staged DataFrame with the same defaults as ``arrow_table``."""
    return spark.createDataFrame(arrow_table(table, rows), SCHEMAS[table])


def staged_from_tuples(spark: SparkSession, table: str, *rows: Sequence) -> DataFrame:
    """Build a staged DataFrame from tuples, mapped by position to the leading business columns."""
    return staged(
        spark,
        table,
        *(dict(zip(business_columns(SCHEMAS[table].names), row)) for row in rows),
    )


def as_loaded_from_csv(value: object) -> object:
    """Simulate a CSV round trip: return None if the value's text is a missing-value token, otherwise the value."""
    return None if str(value) in MISSING_TOKENS else value


def read_raw_tables(data_dir: str) -> dict[str, list[dict]]:
    """Read the rows of each raw table in ``data_dir``, in export order."""
    tables = {
        table: pq.read_table(f"{data_dir}/raw_{table}.parquet").to_pylist()
        for table in SCHEMAS
    }
    return {
        table: sorted(rows, key=lambda row: row.get("source_row", 0))
        for table, rows in tables.items()
    }


def apply_order_updates(
    tables: Mapping[str, Sequence[dict]],
) -> dict[str, Sequence[dict]]:
    """Return the tables with the latest update for each order upserted into ``orders``."""
    updates = sorted(
        tables["order_updates"],
        key=lambda row: (row["exported_at"] or datetime.min, row["source_row"]),
    )
    latest = {row["order_id"]: row for row in updates if row["order_id"] is not None}
    return {
        **tables,
        "orders": [
            *(row for row in tables["orders"] if row["order_id"] not in latest),
            *latest.values(),
        ],
    }


def write_raw_tables(data_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write every raw table to ``data_dir`` as Parquet. Tables not provided are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            arrow_table(table, tables.get(table, ())), data_dir / f"raw_{table}.parquet"
        )
    return str(data_dir)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate all tables with about 10% edge-case values, duplicate keys and key skew.

    One order and one seller each account for about a third of the order items.
    """
    rng = random.Random(seed)

    def maybe_corrupt(value: object, edge_cases: Sequence) -> object:
        return rng.choice(edge_cases) if rng.random() < 0.1 else value

    def random_id(prefix: str, cardinality: int) -> str | None:
        return maybe_corrupt(f"{prefix}{rng.randrange(cardinality)}", EDGE_CASE_IDS)

    def random_time_near(base_time: datetime) -> str | None:
        # Steps of 0.05 days put many durations on a rounding tie at one decimal place.
        return maybe_corrupt(
            str(base_time + timedelta(minutes=72 * rng.randrange(-20, 200))),
            EDGE_CASE_TIMES,
        )

    def random_datetime() -> datetime:
        return datetime(2022, 9, 1) + timedelta(days=rng.randrange(200))

    def make_order(id_cardinality: int) -> dict:
        base_time = random_datetime()
        return {
            "order_id": random_id("o", id_cardinality),
            "customer_id": random_id("c", 100),
            "order_status": maybe_corrupt(
                "delivered", [None, "", " delivered", "canceled"]
            ),
            **{name: random_time_near(base_time) for name in ORDER_TIMES},
        }

    def make_location(prefix: str) -> dict:
        return {
            f"{prefix}_zip_code_prefix": maybe_corrupt(
                rng.randrange(5), [None, -1, 2**31 - 1]
            ),
            f"{prefix}_city": rng.choice(CITIES),
            f"{prefix}_state": rng.choice(STATES),
        }

    table_specs = {
        "orders": (500, lambda: make_order(300)),
        "order_updates": (
            200,
            lambda: make_order(350)
            | {
                "exported_at": maybe_corrupt(
                    datetime(2024, 1, rng.randint(1, 3)), [None]
                )
            },
        ),
        "customers": (
            300,
            lambda: {
                "customer_id": random_id("c", 100),
                "customer_unique_id": random_id("u", 60),
                **make_location("customer"),
            },
        ),
        "sellers": (
            60,
            lambda: {"seller_id": random_id("s", 15), **make_location("seller")},
        ),
        "products": (
            120,
            lambda: {
                "product_id": random_id("p", 40),
                "product_category_name": maybe_corrupt(
                    rng.choice(CATEGORIES)[0], ["Unknown", "untranslated", "\t"]
                ),
                **{
                    name: rng.choice([rng.randrange(8000) / 8, *EDGE_CASE_AMOUNTS[4:]])
                    for name in PRODUCT_SIZES[:3]
                },
                **{
                    name: rng.choice([None, NAN, 0.0, -1.0, 2.0])
                    for name in (PRODUCT_SIZES[3], *PRODUCT_COUNTS)
                },
            },
        ),
        "order_items": (
            2_500,
            lambda: {
                "order_id": (
                    order_id := rng.choice(
                        ["big", random_id("o", 300), random_id("o", 300)]
                    )
                ),
                "order_item_id": maybe_corrupt(
                    rng.randint(1, 500 if order_id == "big" else 8), [None, 0, -1]
                ),
                "product_id": random_id("p", 40),
                "seller_id": rng.choice(["s1", random_id("s", 15), random_id("s", 15)]),
                "shipping_limit_date": random_time_near(random_datetime()),
                "price": maybe_corrupt(
                    rng.randrange(1, 50_000) / 200, EDGE_CASE_AMOUNTS
                ),
                "freight_value": maybe_corrupt(
                    rng.randrange(4) * 2.505, EDGE_CASE_AMOUNTS
                ),
            },
        ),
        "payments": (
            600,
            lambda: {
                "order_id": random_id("o", 320),
                "payment_sequential": maybe_corrupt(
                    str(rng.randint(1, 2)), EDGE_CASE_NUMBERS
                ),
                "payment_type": rng.choice(
                    ["credit_card", " Credit_Card\xa0", "voucher", "\n", None]
                ),
                "payment_installments": maybe_corrupt(
                    str(rng.randrange(4)), EDGE_CASE_NUMBERS
                ),
                "payment_value": maybe_corrupt(
                    str(rng.randrange(50_000) / 200), [*EDGE_CASE_NUMBERS, "1.5e2"]
                ),
            },
        ),
        "reviews": (
            400,
            lambda: {
                "review_id": random_id("r", 2),
                "order_id": random_id("o", 12),
                "review_score": maybe_corrupt(rng.choice([1, 5]), [None, 0, 6]),
                "review_comment_title": maybe_corrupt(None, COMMENTS),
                "review_comment_message": rng.choice(COMMENTS),
                "review_creation_date": maybe_corrupt(
                    "2022-10-01 00:00:00", EDGE_CASE_TIMES
                ),
                "review_answer_timestamp": maybe_corrupt(
                    "2022-10-01 06:00:00", EDGE_CASE_TIMES
                ),
            },
        ),
        "geolocation": (
            400,
            lambda: {
                "geolocation_lat": rng.choice([0.0, -0.0, NAN, None, -12.5]),
                "geolocation_lng": maybe_corrupt(30.25, [INF, None]),
                **make_location("geolocation"),
            },
        ),
        "review_csv": (
            80,
            lambda: {
                "file_name": f"{rng.choice([2022, 2023])}.csv",
                "record": rng.choice(RECORDS),
            },
        ),
    }
    tables = {
        table: [make_row() for _ in range(row_count)]
        for table, (row_count, make_row) in table_specs.items()
    }
    identical_timestamps = dict.fromkeys(ORDER_TIMES, "2022-11-25 09:00:00")
    tables["orders"].append(
        {"order_id": "big", "customer_id": "big", **identical_timestamps}
    )
    tables["customers"].append(
        {"customer_id": "big", "customer_unique_id": "u1", "customer_state": "VO"}
    )
    for rows in tables.values():
        for row, row_number in zip(
            rows, rng.sample(range(-5, 3 * len(rows)), len(rows))
        ):
            row["source_row"] = row_number
    category_columns = ("product_category_name", "product_category_name_english")
    return tables | {
        "categories": [dict(zip(category_columns, pair)) for pair in CATEGORIES]
    }
