"""Assign pieces to sequences and concatenate their tokens.

Pieces are hash-partitioned into groups of bounded size, so each group follows the corpus's length
distribution and is packed independently. Only lengths, not tokens, are shuffled to the packing tasks.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.common.documents import unique_column_name
from martforge.llm.packing.local_search import best_fit_decreasing, improve_by_swaps
from martforge.runtime import spill


def pack_pieces(
    pieces: DataFrame, capacity: int, group_size: int = 50_000
) -> DataFrame:
    """Pack rows by ``length``, adding each row's ``sequence_id`` and its ``offset`` in that sequence.

    Offsets are contiguous from 0, and no sequence exceeds ``capacity``. Every row is assigned separately,
    including duplicates. Both columns are null if the length is null, below 1 or above ``capacity``.

    Args:
        group_size: Target number of pieces packed together by one task. Larger groups slightly reduce padding.
    """
    id_col = unique_column_name(pieces, "row")
    # Materialize the row ids before using them, so that task retries cannot change them.
    indexed = spill(
        pieces.drop("sequence_id", "offset").withColumn(
            id_col, F.monotonically_increasing_id()
        )
    )
    n_groups = max(math.ceil(indexed.count() / group_size), 1)

    def pack_group(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by(id_col)
        lengths = table["length"].to_pylist()
        bin_ids, offsets = np.zeros((2, len(lengths)), np.int64)
        for bin_id, items in enumerate(
            improve_by_swaps(best_fit_decreasing(lengths, capacity), lengths, capacity)
        ):
            offset = 0
            for item in items:
                bin_ids[item], offsets[item], offset = (
                    bin_id,
                    offset,
                    offset + lengths[item],
                )
        return pa.table(
            {
                id_col: table[id_col],
                "sequence_id": bin_ids * n_groups + key[0].as_py(),
                "offset": offsets,
            }
        )

    assignments = (
        indexed.where(F.col("length").between(1, capacity))
        .select(
            id_col, "length", F.pmod(F.xxhash64(id_col), F.lit(n_groups)).alias("group")
        )
        .groupBy("group")
        .applyInArrow(pack_group, f"{id_col} long, sequence_id long, offset long")
    )
    return indexed.join(assignments, id_col, "left").drop(id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``token_ids`` per ``sequence_id``, with the ``doc_ids`` and ``lengths`` for attention masks."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "token_ids"))
    )
    sequences = (
        packed.where("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(parts.alias("parts"))
    )
    return sequences.selectExpr(
        "sequence_id",
        "aggregate(parts.token_ids, X'', (joined, ids) -> concat(joined, ids)) AS token_ids",
        "parts.doc_id AS doc_ids",
        "parts.length AS lengths",
    )
