"""Tests for token chunking against the reference tokenizer, and for sequence packing against its lower bound."""

import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from martforge.llm import queries
from martforge.llm.packing import pieces
from martforge.llm.packing.local_search import best_fit_decreasing, improve_by_swaps
from martforge.llm.packing.sequences import assemble_sequences, pack_pieces
from tests.llm.corpus import documents, random_text, table
from tests.support.compare import assert_same_rows

EDGE_CASE_TEXTS = [
    "",
    " \n",
    "It's  ΟΔΟΣ İ\t12,5 ",
    "a \u0301b\xa0c\x1fd\x0be\x85f",
    "😀\0",
]
EDGE_CASE_TEXTS += ["x<|endoftext|> <|startoftext|>"]


def reference_token_chunks(rows, tokenizer_file, max_length):
    """Yield (doc_id, chunk index, start offset, length, serialized token IDs) for each chunk."""
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, start in enumerate(range(0, len(token_ids), max_length)):
            chunk = np.array(token_ids[start : start + max_length], "<u4")
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def count_gapless_sequences(packed_rows, capacity):
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert [*offsets, sum(lengths)] == [0, *accumulate(lengths)] and sum(
            lengths
        ) <= capacity
    return len(sequences)


def test_sample_has_correct_token_ids_and_near_optimal_packing(
    spark, sample, sample_documents, tokenizer_folder
):
    rows = [(row["doc_id"], row["text"]) for row in sample_documents]
    expected = list(
        reference_token_chunks(rows, tokenizer_folder / queries.TOKENIZER_FILE, 2_048)
    )
    packed_rows = queries.packed_documents(spark, sample).collect()
    assert_same_rows(
        [row[:5] for row in packed_rows],
        [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected],
    )
    assert (
        count_gapless_sequences(packed_rows, 2_048)
        <= 1.005 * sum(row.length for row in packed_rows) / 2_048
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_handles_edge_cases_and_long_text(spark, tokenizer_folder, name, by_word):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        *[(7, "a " * 63)] * 2,
        (7, "a " * 64),
        (8, random_text(30_000, "long")),
    ]
    chunks_df = pieces.tokenize_and_split(
        documents(spark, rows), tokenizer_folder / name, 64, 0, by_word
    )
    assert_same_rows(
        chunks_df, reference_token_chunks(rows, tokenizer_folder / name, 64)
    )


def test_word_cache_eviction_does_not_change_token_ids(tokenizer_folder, monkeypatch):
    monkeypatch.setattr(pieces, "MAX_REMEMBERED_BYTES", 500)
    tokenizer_json = (tokenizer_folder / queries.TOKENIZER_FILE).read_text(
        encoding="utf-8"
    )
    text_encoder = pieces.Encoder(tokenizer_json)
    word_encoder = pieces.WordEncoder(tokenizer_json)
    for seed in range(8):
        texts = pa.array([random_text(5, seed % 3), *EDGE_CASE_TEXTS[seed:]])
        assert word_encoder.encode(texts) == text_encoder.encode(texts)


def test_grouped_packing_assigns_all_chunks_and_preserves_tokens(
    spark, as_if_large, tokenizer_folder
):
    rows = [
        *((seed, random_text(seed % 40, seed)) for seed in range(200)),
        *[(7, "the same row")] * 100,
    ]
    chunks_df = pieces.tokenize_and_split(
        documents(spark, rows), tokenizer_folder / queries.TOKENIZER_FILE, 64, 0
    )
    packed_df = pack_pieces(chunks_df, 64, group_size=150)
    packed_rows = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert (
        count_gapless_sequences(packed_rows, 64)
        == len(sequences)
        < 1.03 * sum(row.length for row in packed_rows) / 64
    )
    for row in packed_rows:
        assert (
            sequences[row.sequence_id].token_ids[4 * row.offset :][: 4 * row.length]
            == row.token_ids
        )


def test_handles_invalid_lengths_and_column_name_collisions(spark):
    rows = [(length, "x", "x", "x") for length in (None, 0, 11, 10)]
    packed_df = pack_pieces(
        table(spark, "length long, row string, group string, offset string", rows), 10
    )
    assert packed_df.columns == ["length", "row", "group", "sequence_id", "offset"]
    assert_same_rows(
        packed_df,
        [
            *((length, "x", "x", None, None) for length in (None, 0, 11)),
            (10, "x", "x", 0, 0),
        ],
    )


def test_empty_table(spark):
    assert queries.packing_plan(documents(spark, [])).count() == 0


def test_swaps_reduce_bin_count_after_best_fit():
    lengths = [5, 4, 4, 3, 2, 2]
    initial_bins = best_fit_decreasing(lengths, 10)
    assert (len(initial_bins), len(improve_by_swaps(initial_bins, lengths, 10))) == (
        3,
        2,
    )


@given(st.lists(st.integers(1, 30), max_size=60))
def test_swaps_preserve_items_and_never_decrease_sum_of_squared_loads(lengths):
    for initial_bins in (
        best_fit_decreasing(lengths, 30),
        [[item] for item in range(len(lengths))],
    ):
        bins = improve_by_swaps(initial_bins, lengths, 30)
        loads_before, loads_after = (
            [sum(lengths[item] for item in items) for items in packing]
            for packing in (initial_bins, bins)
        )
        assert sorted(item for items in bins for item in items) == list(
            range(len(lengths))
        )
        assert all(0 < load <= 30 for load in loads_after) and len(loads_after) <= len(
            loads_before
        )
        assert sum(load**2 for load in loads_after) >= sum(
            load**2 for load in loads_before
        )
