"""Tokenize documents and split long ones into pieces that fit in a sequence."""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from martforge.llm.common.batches import (
    BATCH_BYTES,
    lengths_to_offsets,
    concat_ranges,
    slice_by_bytes,
    use_small_batches,
)
from martforge.operators.skew import estimated_bytes

# Slightly above the batch size, so that a typical batch is not sliced.
MAX_TEXT_BATCH_BYTES = BATCH_BYTES * 5 // 4
MAX_REMEMBERED_BYTES = 48 * 2**20
# Small partitions are coalesced up to this size to improve each task's word cache hit rate.
TASK_BYTES = 128 * 2**20
_TOKEN_ID_DTYPE = np.dtype("<u4")


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    max_length: int,
    eos_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split into pieces of ``max_length`` (the last may be shorter).

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and
    ``token_ids`` (little-endian 32-bit). Null or empty text yields only ``eos_id``. Each row is treated as a
    separate document regardless of its id; other columns are ignored.

    Args:
        tokenizer_file: Path to a ``tokenizers`` JSON file. It only needs to exist on the driver.
        by_word: Tokenize each distinct word once. This is several times faster, but only correct for
            tokenizers that drop whitespace and never merge across it.
    """
    if max_length < 1:
        raise ValueError("max_length must be positive.")
    use_small_batches(docs.sparkSession)
    sc = docs.sparkSession.sparkContext
    tokenizer_json = sc.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark allocates one core to this task, and each extra thread would keep its own cache.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = (WordEncoder if by_word else Encoder)(tokenizer_json.value)
        for batch in batches:
            for rows in slice_by_bytes(batch["text"], MAX_TEXT_BATCH_BYTES):
                ids = encoder.encode(batch["text"][rows].fill_null(""))
                yield _split_into_pieces(
                    batch["doc_id"][rows].cast(pa.int64()), ids, max_length, eos_id
                )
            pa.default_memory_pool().release_unused()

    texts = docs.select("doc_id", "text")
    if by_word:
        n_partitions = max(sc.defaultParallelism, estimated_bytes(docs) // TASK_BYTES)
        texts = texts.coalesce(min(n_partitions, 2**31 - 1))
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id long, piece int, start long, length long, token_ids binary",
    )


class Encoder:
    """Encodes whole texts as token ids, without special tokens, truncation or padding."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._id_type = (
            pa.uint16()
            if max(self._tokenizer.get_vocab().values()) < 2**16
            else pa.uint32()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return a list of token ids for each text."""
        chunks = [pa.array([], pa.list_(self._id_type))]
        for rows in slice_by_bytes(texts):
            encodings = self._tokenizer.encode_batch_fast(
                texts[rows].to_pylist(), add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], chunks[0].type)
            )
        return pa.concat_arrays(chunks)


class WordEncoder(Encoder):
    """An encoder that caches token ids per word and clears the cache when it exceeds its size limit."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return a list of token ids for each text."""
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)

    def _ids_of(self, distinct_words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > MAX_REMEMBERED_BYTES:
            self._forget()
        input_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        uncached_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._ids = pa.concat_arrays([self._ids, super().encode(uncached_words)])
        return self._ids.take(cache_indices)

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids = super().encode(self._words)


def _split_into_pieces(
    doc_ids: pa.Array, ids: pa.ListArray, max_length: int, eos_id: int
) -> pa.RecordBatch:
    offsets = ids.offsets.to_numpy().astype(np.int64)
    tokens = np.insert(
        ids.values.to_numpy().astype(_TOKEN_ID_DTYPE), offsets[1:], eos_id
    )
    doc_lengths = np.diff(offsets) + 1
    counts = -(-doc_lengths // max_length)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), counts)
    pieces = concat_ranges(np.zeros_like(counts), counts)
    lengths = np.minimum(doc_lengths[doc_indices] - pieces * max_length, max_length)
    buffers = [
        None,
        pa.py_buffer(
            (lengths_to_offsets(lengths) * _TOKEN_ID_DTYPE.itemsize).astype(np.int32)
        ),
        pa.py_buffer(tokens),
    ]
    columns = {
        "doc_id": doc_ids.take(doc_indices),
        "piece": pieces.astype(np.int32),
        "start": pieces * max_length,
        "length": lengths,
        "token_ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
    }
    return pa.record_batch(columns)
