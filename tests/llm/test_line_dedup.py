"""Tests for line deduplication against a sequential reference implementation."""

import random
from collections import Counter
from itertools import pairwise

import pytest

from martforge.llm import queries
from martforge.llm.common.documents import get_keyed_texts
from martforge.llm.line_dedup import drop_repeated_lines, remove_repeated_lines, winnow
from tests.llm.corpus import documents, random_text, words
from tests.support.compare import assert_same_rows


def reference_line_dedup(rows, min_lines, min_words=51, min_documents=5):
    """Yield (doc_id, deduplicated text, removed line count) for each row. Document IDs must be unique."""
    first_end_by_passage, first_id_by_content = {}, {}
    doc_frequencies = Counter(
        line
        for _, text in rows
        for line in {line.strip(" \t\r") for line in text.split("\n")}
    )
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), set()
        non_blank = [
            (line_num, line.strip(" \t\r"))
            for line_num, line in enumerate(lines)
            if line.strip(" \t\r")
        ]
        for length in range(1, min_lines + 1):
            for start in range(len(non_blank) - length + 1):
                line_nums, passage = zip(*non_blank[start : start + length])
                is_duplicate = first_end_by_passage.setdefault(
                    passage, (doc_id, start + length)
                ) <= (doc_id, start)
                is_long = (
                    length == min_lines or len(" ".join(passage).split()) >= min_words
                )
                is_boilerplate = (
                    length == 1 and doc_frequencies[passage[0]] >= min_documents
                )
                if is_duplicate and (is_long or is_boilerplate):
                    removed.update(line_nums)
        if (
            first_id_by_content.setdefault(tuple(line for _, line in non_blank), doc_id)
            < doc_id
        ):
            removed.update(line_num for line_num, _ in non_blank)
        for (prev_line_num, _), (next_line_num, _) in pairwise(non_blank):
            if {prev_line_num, next_line_num} <= removed:
                removed.update(range(prev_line_num, next_line_num))
        yield doc_id, "\n".join(
            line for line_num, line in enumerate(lines) if line_num not in removed
        ), len(removed)


def test_sample_matches_sequential_reference(spark, sample, sample_documents):
    expected = list(
        reference_line_dedup(
            [(row["doc_id"], row["text"]) for row in sample_documents], 3
        )
    )
    assert sum(removed_count > 0 for _, _, removed_count in expected) > 30
    assert_same_rows(
        queries.repeated_lines(spark, sample).select(
            "doc_id", "text", "n_removed_lines"
        ),
        expected,
    )


@pytest.mark.parametrize(("min_lines", "gram_lines"), [(1, 1), (3, 2), (6, 2), (5, 5)])
def test_random_lines_match_reference(spark, as_if_large, min_lines, gram_lines):
    rng = random.Random(min_lines)
    line_pool = ["a", " a\r", "b", "c", "", " \t"]
    rows = [
        (doc_id, "\n".join(rng.choices(line_pool, k=rng.randrange(30))))
        for doc_id in range(-5, 60)
    ]
    result_df = remove_repeated_lines(documents(spark, rows), min_lines, gram_lines)
    assert_same_rows(
        result_df.select("doc_id", "text", "n_removed_lines"),
        reference_line_dedup(rows, min_lines),
    )
    # Rerun without boilerplate removal, which matches all of these lines and would mask runs missed by winnowing.
    result_df = remove_repeated_lines(
        documents(spark, rows), min_lines, gram_lines, min_documents=len(rows) + 1
    )
    expected = reference_line_dedup(rows, min_lines, min_documents=len(rows) + 1)
    assert_same_rows(result_df.select("doc_id", "text", "n_removed_lines"), expected)


@pytest.mark.parametrize("min_lines", [3, 5])
def test_lines_of_varying_length_and_frequency_match_reference(
    spark, as_if_large, min_lines
):
    rng = random.Random(min_lines)
    line_pool = [
        "",
        *(random_text(rng.choice([1, 10, 25, 26, 50, 51]), seed) for seed in range(30)),
    ]
    weights = [1 / rank for rank in range(1, len(line_pool) + 1)]
    rows = [
        (doc_id, "\n".join(rng.choices(line_pool, weights, k=rng.randrange(15))))
        for doc_id in range(150)
    ]
    result_df = remove_repeated_lines(
        documents(spark, rows), min_lines, min_documents=60
    )
    expected = reference_line_dedup(rows, min_lines, min_documents=60)
    assert_same_rows(result_df.select("doc_id", "text", "n_removed_lines"), expected)


@pytest.mark.parametrize("line_words", [[60], [30, 30], [51], [50, 1], [60, 1]])
def test_removes_long_duplicate_paragraph_spanning_one_or_two_lines(spark, line_words):
    paragraph = "\n".join(
        random_text(count, seed) for seed, count in enumerate(line_words)
    )
    rows = [
        (1, f"a\n{paragraph}\nb\n{paragraph}"),
        (2, f"c\n{paragraph}\nd"),
        (3, paragraph),
    ]
    result_df = drop_repeated_lines(documents(spark, rows)).select("doc_id", "text")
    assert_same_rows(result_df, [(1, f"a\n{paragraph}\nb"), (2, "c\nd")])


def test_removes_short_duplicates_only_if_boilerplate_or_entire_document(spark):
    rare_rows = [
        (doc_id, f"own {doc_id}\n{random_text(50, 'rare')}") for doc_id in range(4)
    ]
    boilerplate_rows = [(doc_id, f"own {doc_id}\nfooter") for doc_id in range(10, 15)]
    short_rows = [(20, "a\nb"), (21, "a\n\n b"), (22, "c"), (23, "c"), (24, "a")]
    result_df = drop_repeated_lines(
        documents(spark, [*rare_rows, rare_rows[0], *boilerplate_rows, *short_rows])
    ).select("doc_id", "text")
    stripped_rows = [(doc_id, f"own {doc_id}") for doc_id in range(11, 15)]
    assert_same_rows(
        result_df,
        [
            *rare_rows,
            rare_rows[0],
            boilerplate_rows[0],
            *stripped_rows,
            *short_rows[::2],
        ],
    )


def test_handles_edge_cases(spark):
    rows = [
        (None, "x\na\nb\nc"),
        (1, None),
        (2, ""),
        *[(3, "a\nb\nc")] * 2,
        (4, "a\n\nb\nc\n"),
        (5, "z\n" * 7),
    ]
    docs_df = documents(spark, rows)
    assert_same_rows(
        remove_repeated_lines(docs_df).select(
            "doc_id", "text", "removed_runs.first", "removed_runs.last"
        ),
        [
            *[
                (None, "x", [1], [3]),
                (1, None, [], []),
                (2, "", [], []),
                *[(3, "a\nb\nc", [], [])] * 2,
            ],
            *[(4, "", [0], [3]), (5, "z\nz\nz\n", [3], [6])],
        ],
    )
    deduped_df = drop_repeated_lines(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df.select("doc_id"), [(None,), (1,), (2,), (3,), (3,), (5,)]
    )


def test_handles_documents_with_many_lines(spark):
    lines = words(300_000, "lines")
    edited_lines = [
        f"changed {i}" if i % 5 == 0 else line for i, line in enumerate(lines)
    ]
    rows = [(1, "\n".join(lines)), (2, "\n".join(edited_lines))]
    result_df = drop_repeated_lines(documents(spark, rows)).select("doc_id", "text")
    assert_same_rows(result_df, [rows[0], (2, "\n".join(edited_lines[::5]))])


def test_winnowing_selects_about_two_ngrams_per_window(spark):
    texts_df = get_keyed_texts(
        documents(spark, [(1, "\n".join(words(5_000, "density")))])
    )
    assert winnow(texts_df, min_lines=10, gram_lines=2).count() == pytest.approx(
        5_000 * 2 / (9 + 1), rel=0.1
    )


def test_empty_table(spark):
    assert remove_repeated_lines(documents(spark, [])).count() == 0
