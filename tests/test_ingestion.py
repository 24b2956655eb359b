"""Tests that CSV exports and raw review records are staged without data loss. Malformed records are synthetic."""

import csv
import gzip
import io
import random
from itertools import product
from pathlib import Path

import pytest

from martforge.operators.rules import DataQualityError
from martforge.sources import csv_entries, review_files, review_records
from martforge.sources.csv_exports import (
    MISSING_TOKENS,
    ExportError,
    export_paths,
    quarantine_table_name,
    stage_csv,
    stage_export,
    stage_exports,
    write_csv,
)
from martforge.sources.raw import read_raw
from martforge.sources.schemas import EXPORTS, LOADED_AT
from tests.support.compare import assert_same_rows, to_sorted_rows
from tests.support.csv_text import parse_entries
from tests.support.settings import get_physical_plan, sql_settings
from tests.support.tables import RECORDS, as_loaded_from_csv, staged

SELLER_HEADER = "seller_id,seller_zip_code_prefix,seller_city,seller_state"


@pytest.fixture
def export(tmp_path):
    def write_export(text: str, name: str = "the export.csv") -> str:
        path = tmp_path / name
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(text.encode())
        return str(path)

    return write_export


def in_order(store, table: str) -> list[tuple]:
    return [
        tuple(row)
        for row in store.read(table)
        .orderBy("source_row")
        .drop("source_row", LOADED_AT)
        .collect()
    ]


def test_all_tables_round_trip_through_csv(spark, any_folder, store, tmp_path):
    paths = export_paths(str(tmp_path / "exports"))
    for table, path in paths.items():
        write_csv(read_raw(spark, any_folder, table), path)
    validations = stage_exports(paths, store, strict=True)

    for table in EXPORTS:
        expected = [
            tuple(map(as_loaded_from_csv, row))
            for row in to_sorted_rows(read_raw(spark, any_folder, table))
        ]
        assert store.read(table).drop(LOADED_AT).schema == EXPORTS[table]
        assert_same_rows(store.read(table).drop(LOADED_AT), expected)
        assert validations[table].rows == len(expected)


@pytest.mark.parametrize(
    ("start", "line_end"), [("", "\n"), ("", "\r\n"), ("\ufeff", "\r\n")]
)
def test_text_is_preserved_regardless_of_line_endings_or_bom(
    store, export, start, line_end
):
    lines = [
        start + SELLER_HEADER,
        '007,1,"a,\r\n""b""\n\r", \\ ',
        "1e5,2.0,#x,VO",
        ",,,",
    ]
    stage_export("sellers", export(line_end.join(lines)), store, strict=True)
    assert in_order(store, "sellers") == [
        ("007", 1, 'a,\r\n"b"\n\r', " \\ "),
        ("1e5", 2, "#x", "VO"),
        (None,) * 4,
    ]


def test_header_only_export_produces_empty_table(store, export):
    assert stage_export("sellers", export(SELLER_HEADER), store, strict=True).rows == 0
    assert in_order(store, "sellers") == []


def test_reads_gzip_compressed_export(store, tmp_path):
    path = tmp_path / "sellers.csv.gz"
    path.write_bytes(gzip.compress(f'{SELLER_HEADER}\na,1,"x\ny",VO\n'.encode()))
    stage_export("sellers", str(path), store, strict=True)
    assert in_order(store, "sellers") == [("a", 1, "x\ny", "VO")]


def test_null_tokens_require_exact_case_sensitive_match(store, export):
    values = [*MISSING_TOKENS, "Null", " NA", "N/A."]
    stage_export(
        "sellers",
        export(
            "\n".join([SELLER_HEADER, *(f's,1,{value},"{value}"' for value in values)])
        ),
        store,
    )
    expected = [None] * len(MISSING_TOKENS) + values[-3:]
    assert [row[2:] for row in in_order(store, "sellers")] == list(
        zip(expected, expected)
    )


def test_extra_columns_are_preserved_and_part_files_are_ordered_by_path(store, export):
    header = "remark,seller_state,seller_city,seller_zip_code_prefix,seller_id\n"
    export(header + "x,KE,b,2,s3\n" * 50, "in parts/b.csv")
    first_part = export(header + "x,VO,a,1,s1\nx,VO,a,1,s2\n", "in parts/a.csv")
    stage_export("sellers", str(Path(first_part).parent), store, strict=True)
    assert store.read("sellers").columns == [
        "source_row",
        *header.strip().split(","),
        LOADED_AT,
    ]
    expected = [("x", "VO", "a", 1, "s1"), ("x", "VO", "a", 1, "s2")] + [
        ("x", "KE", "b", 2, "s3")
    ] * 50
    assert in_order(store, "sellers") == expected
    assert (
        store.read("sellers")
        .dropna(subset="source_row")
        .select("source_row")
        .distinct()
        .count()
        == 52
    )


def test_reload_overwrites_rows_with_single_new_load_timestamp(store, export):
    path, load_counts = export(f"{SELLER_HEADER}\na,1,x,VO\nb,2,y,KE\n"), []
    for _ in range(2):
        stage_export("sellers", path, store)
        load_counts += to_sorted_rows(store.read("sellers").groupBy(LOADED_AT).count())
    assert [count for _, count in load_counts] == [2, 2]
    assert load_counts[0] < load_counts[1]


def test_invalid_records_are_kept_and_counted_or_fail_strict_load(store, export):
    path = export(
        f"{SELLER_HEADER}\nshort,1\nlong,2,x,VO,extra\nworded,five,x,VO\nhalved,4.5,x,VO\n"
    )
    with pytest.raises(DataQualityError, match="field_count"):
        stage_export("sellers", path, store, strict=True)
    assert "sellers" not in store

    validation = stage_export("sellers", path, store)
    assert validation.violations == {
        "record:field_count": 2,
        "seller_zip_code_prefix:type": 2,
    }
    zip_prefixes = [row[:2] for row in in_order(store, "sellers")]
    assert zip_prefixes == [
        ("short", 1),
        ("long", 2),
        ("worded", None),
        ("halved", None),
    ]


def test_missing_export_is_reported_before_any_table_is_loaded(store, export, tmp_path):
    with pytest.raises(ExportError, match="No export for orders"):
        stage_exports(
            {"sellers": export(SELLER_HEADER), "orders": str(tmp_path / "absent.csv")},
            store,
        )
    assert store.tables() == []


@pytest.mark.parametrize("text", ["", "seller_id,seller_zip_code_prefix,seller_city\n"])
def test_missing_column_is_named_in_error(store, export, text):
    with pytest.raises(ExportError, match="sellers lacks .*seller_state"):
        stage_export("sellers", export(text), store)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize(
    "pieces",
    [["word", " "], ["word", ",", '"', '""', "\n", "\r\n", '",', ',"\n'], [",", "\n"]],
)
def test_staged_table_is_independent_of_input_split_size(
    spark, store, tmp_path, line_end, pieces
):
    rng = random.Random(0)
    path = tmp_path / "sellers.csv"
    rows = [
        (
            f"s{n}",
            n,
            *("".join(rng.choices(pieces, k=rng.randint(2, 6))) for _ in range(2)),
        )
        for n in range(2_000)
    ]
    with path.open("w", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [SELLER_HEADER.split(","), *rows]
        )

    line_numbers = [
        first_line for first_line, *_ in parse_entries(path.read_bytes().decode())
    ][1:]
    for max_partition_bytes in ("128m", "4000"):
        with sql_settings(
            spark, {"spark.sql.files.maxPartitionBytes": max_partition_bytes}
        ):
            stage_export("sellers", str(path), store, strict=True)
        assert_same_rows(
            store.read("sellers").drop(LOADED_AT),
            [(line, *row) for line, row in zip(line_numbers, rows)],
        )


def test_unclosed_quote_quarantines_one_line_and_is_reported(store, export):
    lines = [SELLER_HEADER, *(f"s{n},{n},city,VO" for n in range(2_000))]
    lines[11] = 's10,10,city,"VO'
    path = export("\n".join(lines))
    with pytest.raises(
        DataQualityError, match=r"sellers, first damaged in \S+export.csv at line 12"
    ):
        stage_export("sellers", path, store, strict=True)
    assert store.tables() == []

    validation = stage_export("sellers", path, store)
    assert (validation.rows, validation.violations) == (1_999, {"record:malformed": 1})
    assert_same_rows(
        store.read(quarantine_table_name("sellers")).drop("file"), [(12, 1, lines[11])]
    )
    stage_export("sellers", export(SELLER_HEADER), store)
    assert store.read(quarantine_table_name("sellers")).isEmpty()


@pytest.mark.parametrize("block_lines", [1, 3, 2**19])
def test_read_entries_matches_sequential_parser_on_fuzzed_input(
    spark, export, tmp_path, monkeypatch, block_lines
):
    monkeypatch.setattr(csv_entries, "BLOCK_LINES", block_lines)
    rng = random.Random(block_lines)
    tokens = ['"', '"', "\n", "\n", '"\n', ",", "a", "\r\n", '""', ',"']
    file_contents = {
        f"{index}.csv": "".join(rng.choices(tokens, k=rng.randrange(400)))
        for index in range(12)
    }
    for name, text in file_contents.items():
        export(text, f"damaged/{name}")
    entries_df = csv_entries.read_entries(spark, str(tmp_path / "damaged")).entries
    assert_same_rows(
        entries_df.selectExpr(
            "substring_index(file, '/', -1)",
            "first_line",
            "line_count",
            "record",
            "is_well_formed",
        ),
        [
            (name, *entry)
            for name, text in file_contents.items()
            for entry in parse_entries(text)
        ],
    )


def test_every_line_of_malformed_review_file_is_classified(store, export):
    header = review_records.HEADER
    text = f'{header}\nr1,o1,5,,"two\r\nlines"\r\n\nr2,o2,2,"cut off\nr3,,five\n{header}\nr4,"x"\n,,,,,,,\n'
    path = export(text, "2023 +.csv")
    with pytest.raises(DataQualityError, match=r"2023 \+.csv at line 5"):
        review_files.stage_review_files(path, store, strict=True)
    assert store.tables() == []

    review_files.stage_review_files(path, store)
    columns = [
        "first_line",
        "line_count",
        "outcome",
        "review_id",
        "review_score",
        "review_comment_message",
    ]
    assert_same_rows(
        review_files.stored_entries(store).select(*columns),
        [(2, 2, "staged", "r1", 5, "two\r\nlines")]
        + [(6, 1, "staged", "r3", None, None), (8, 1, "staged", "r4", None, None)]
        + [(line, 1, "skipped", None, None, None) for line in (1, 4, 7)]
        + [(line, 1, "quarantined", None, None, None) for line in (5, 9)],
    )


def test_stage_csv_preserves_columns_and_infers_schema(store, export):
    columns = {
        "whole": (" +7 ", "9223372036854775807", "bigint", 7),
        "too large": ("7", "9223372036854775808", "double", 7.0),
        "a.b": ("1e2", "N/A", "double", 100.0),
        "flag": ("TRUE", "false", "boolean", True),
        "spaced": (" true", "false", "string", " true"),
        "endless": ("1", "1e999", "string", "1"),
        "day": ("2024-01-01", "2024-01-02", "string", "2024-01-01"),
        "unused": ("", "null", "double", None),
        "zip": ("007", "1", "string", "007"),
        "": ("1", "2", "bigint", 1),
        "FLAG": ("a", "b", "string", "a"),
    }
    first_row, second_row, expected_types, expected_row = zip(*columns.values())
    path = export("\n".join(map(",".join, (columns, first_row, second_row))))
    stage_csv("anything", path, store, {"zip": "string"}, strict=True)
    staged_df = store.read("anything").drop(LOADED_AT)
    assert staged_df.dtypes == list(
        zip([*list(columns)[:-2], "column_10", "FLAG_11"], expected_types)
    )
    assert expected_row in to_sorted_rows(staged_df)


def test_malformed_review_records_are_quarantined_with_source_location(spark, store):
    records_df = staged(
        spark,
        "review_csv",
        *({"file_name": "2023.csv", "record": record} for record in RECORDS),
    )
    for _ in range(2):
        reviews_df = review_records.stage_review_records(records_df, store)

    assert_same_rows(
        reviews_df.where("source_row < 10").drop(
            "file_name", "review_answer_timestamp", LOADED_AT
        ),
        [
            (3, None, None, None, None, None, None),
            (
                5,
                "r1",
                "o1",
                5,
                "Good",
                'two\nlines, and "quotes"',
                "2022-01-01 00:00:00",
            ),
            (6, "r2", "o2", -3, None, None, " back\\slash "),
            (7, "r3", "o3", None, None, "n/A", None),
            (8, "r4", "o4", None, None, None, None),
        ],
    )
    expected_quarantined = [
        (source_row, "2023.csv", RECORDS[source_row - 1]) for source_row in range(9, 14)
    ]
    assert_same_rows(store.read(review_records.QUARANTINED), expected_quarantined)


def test_review_record_is_accepted_only_with_valid_csv_quoting(spark):
    def parse_if_well_formed(record: str) -> list[str] | None:
        fields = next(csv.reader(io.StringIO(record)))
        quoted = ['"{}"'.format(field.replace('"', '""')) for field in fields]
        minimally_quoted = [
            quoted_field if set(field) & set(',"\n') else field
            for field, quoted_field in zip(fields, quoted)
        ]
        return (
            fields
            if len(fields) <= 7
            and record in map(",".join, product(*zip(quoted, minimally_quoted)))
            else None
        )

    records = [
        "".join(characters)
        for length in range(1, 8)
        for characters in product('a,"\n', repeat=length)
    ]
    expected = [
        (source_row, *(field or None for field in (*fields, None)[:2]))
        for source_row, fields in enumerate(map(parse_if_well_formed, records), start=1)
        if fields
    ]
    classified_df = review_records.classify(
        staged(spark, "review_csv", *({"record": record} for record in records))
    )
    reviews_df = review_records.accepted_reviews(classified_df)
    assert_same_rows(reviews_df.select("source_row", "review_id", "order_id"), expected)


def test_long_comment_with_escaped_quotes_is_preserved(spark, store):
    comment = 'a "quoted", word\n' * 50_000
    record = 'r,o,5,,"{}"'.format(comment.replace('"', '""'))
    records_df = staged(
        spark, "review_csv", {"file_name": "2023.csv", "record": record}
    )
    reviews_df = review_records.stage_review_records(records_df, store)
    assert to_sorted_rows(reviews_df.select("review_comment_message")) == [(comment,)]


def test_single_multiline_record_does_not_trigger_materialisation_or_sort(
    spark, export
):
    entries_df = csv_entries.read_entries(
        spark, export('a,b\n1,"two\nlines"\n' + "2,x\n" * 50, "plain.csv")
    ).entries
    assert any(path.endswith("plain.csv") for path in entries_df.inputFiles())
    assert "Window" not in get_physical_plan(entries_df)
    assert_same_rows(
        entries_df.where("line_count > 1").select("first_line", "record"),
        [(2, '1,"two\nlines"')],
    )


def test_entries_are_correct_without_broadcast_joins_and_after_split_size_changes(
    spark, export, as_if_large
):
    text = "".join(
        random.Random(7).choices(
            ['"', '"', "\n", "\n", '"\n', ",", "a", '"b"\n', '""', ',"'], k=3_000
        )
    )
    with sql_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        entries_df = csv_entries.read_entries(spark, export(text)).entries
    assert_same_rows(
        entries_df.select("first_line", "line_count", "record", "is_well_formed"),
        list(parse_entries(text)),
    )


def test_gzip_export_is_staged_as_zstd_parquet_with_same_rows(spark, store, tmp_path):
    rows = [(1, "two\nlines"), (2, None)]
    path = tmp_path / "notes.csv"
    write_csv(spark.createDataFrame(rows, "id int, note string"), str(path), "gzip")
    stage_csv("notes", str(path), store, strict=True)
    assert list(path.glob("*.csv.gz")) and list(
        Path(store.path("notes")).glob("*.zstd.parquet")
    )
    assert_same_rows(store.read("notes").drop(LOADED_AT), rows)
