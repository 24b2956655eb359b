"""Group near-duplicate documents without enumerating all pairs within a group.

1. Compute a bottom-k sketch for each document. Documents with identical shingle sets are connected
   immediately, and only one representative is processed further.
2. Build an inverted index of sketch values to find overlapping sketches. An edge requires many shared
   values, so each sketch can omit its most frequent ones (prefix filtering), keeping boilerplate out of the index.
3. Choose a centre for each posting list, and merge lists with the same centre into a neighbourhood.
   The endpoints of every edge share at least one neighbourhood.
4. Compare each neighbourhood in size-bounded blocks that all include its centre. Candidates are filtered
   by the union sketch, then verified against the full shingle sets.
5. If a neighbourhood spans several blocks, only its unmatched members (those not connected to the centre)
   can be missing an edge that affects the result. Compare them with all other members, block by block.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.llm.common.components import connected_components
from martforge.llm.common.documents import (
    Workspace,
    filter_by_keys,
    split_by_bloom_filter,
    unique_column_name,
)
from martforge.llm.near_dedup.sketches import (
    SimilarityConfig,
    cluster_block,
    build_shingle_sets,
)
from martforge.operators.combine import quoted
from martforge.operators.dedup import first_per_key, top_n_per_group
from martforge.runtime import spill, workspace

# Every document, however short, counts as at least 1 / MAX_BLOCK_DOCUMENTS of a block.
MAX_BLOCK_DOCUMENTS = 1_000
_SET_KEY = ["doc_id", "digest"]
_TILE_KEY = ["centre", "row", "column"]


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the connected component's smallest id) and ``kept`` per row.

    Null texts and texts with no words never match. Rows with a null id never match either; they get a
    null component and are kept. Rows that share an id count as one document, which can match on any of its texts.
    Extra columns are ignored, and empty input produces empty output.
    """
    with workspace(docs.sparkSession, "near-duplicates") as materialize:
        sketches = materialize(
            build_shingle_sets(docs, similarity.shingle_words, similarity.sketch_size)
        )
        unique_sketches, edges = _deduplicate_sets(
            sketches.where("n_shingles > 0 AND doc_id IS NOT NULL"), materialize
        )
        members = materialize(
            _build_neighbourhoods(
                _build_postings(unique_sketches, similarity, materialize), materialize
            )
        )
        candidates = filter_by_keys(
            docs.selectExpr("bigint(doc_id) AS doc_id", "text"), members, ["doc_id"]
        )
        shingle_sets = materialize(
            first_per_key(
                build_shingle_sets(candidates, similarity.shingle_words),
                _SET_KEY,
                "n_shingles",
            )
        )

        clustered = materialize(
            _compare_tiles(
                _assign_blocks(members, similarity, materialize).join(
                    shingle_sets, "doc_id"
                ),
                similarity,
            )
        )
        edges = edges.union(clustered.select("doc_id", "label"))
        unresolved_centres = materialize(
            clustered.where("is_stray AND is_split").select("centre").distinct()
        )
        if not unresolved_centres.isEmpty():
            matchable = materialize(
                _prune_unmatchable_members(
                    clustered.join(unresolved_centres, "centre", "left_semi"),
                    shingle_sets,
                    similarity,
                )
            )
            tiles = _build_unmatched_tiles(matchable, similarity, materialize).join(
                shingle_sets, _SET_KEY
            )
            edges = edges.union(
                _compare_tiles(tiles, similarity).select("doc_id", "label")
            )

        roots = connected_components(edges, materialize).toDF("doc_id", "root")
        columns = [
            "doc_id",
            "n_shingles",
            "coalesce(root, doc_id) AS component_id",
            "root IS NULL AS kept",
        ]
        return spill(sketches.join(roots, "doc_id", "left").selectExpr(*columns))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, breaking ties by text. Preserves all columns."""
    groups = group_near_duplicates(docs, similarity).where("doc_id IS NOT NULL")
    duplicate_ids = spill(
        groups.groupBy("doc_id", "kept").count().where("NOT kept OR count > 1")
    )
    candidates, unaffected = split_by_bloom_filter(
        docs, docs["doc_id"].cast("long"), duplicate_ids.select("doc_id")
    )
    deduplicated = unaffected.unionByName(
        candidates.join(duplicate_ids.hint("merge"), "doc_id", "left_anti")
    )
    if not (multi_row_ids := duplicate_ids.where("kept")).isEmpty():
        rank_col = unique_column_name(docs, "place")
        first_rows = top_n_per_group(
            candidates.join(multi_row_ids, "doc_id", "left_semi"),
            ["doc_id"],
            ["text"],
            1,
            rank_col,
        )
        deduplicated = deduplicated.unionByName(first_rows.drop(rank_col))
    return deduplicated.select(*map(quoted, docs.columns))


def _deduplicate_sets(
    sketches: DataFrame, materialize: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return one sketch per distinct shingle set, and an edge from each document to its set's representative."""
    digest_cols = ["digest", "digest_rest"]
    unique_sketches = materialize(first_per_key(sketches, digest_cols, "doc_id"))
    representatives = unique_sketches.select(
        *digest_cols, F.col("doc_id").alias("label")
    )
    return unique_sketches, sketches.join(representatives, digest_cols).select(
        "doc_id", "label"
    )


def _build_postings(
    sketches: DataFrame, similarity: SimilarityConfig, materialize: Workspace
) -> DataFrame:
    """Build the inverted index postings using prefix filtering.

    Two sketches that share n values still share the rarest one after each drops its n - 1 most frequent values.
    """
    sketch_values = sketches.select(
        *_SET_KEY, "n_shingles", F.explode("hashes").alias("value")
    )
    frequencies = materialize(sketch_values.groupBy("value").count().where("count > 1"))
    frequency_window = Window.partitionBy(*_SET_KEY).orderBy(F.desc("count"), "value")
    sketch_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    scaled_min_overlap = F.least(
        F.lit(100 * similarity.min_shared), F.col("n_shingles") * similarity.min_percent
    )
    return materialize(
        sketch_values.join(frequencies, "value")
        .withColumns(
            {
                "place": F.row_number().over(frequency_window),
                "centrality": F.sum("count").over(sketch_window),
            }
        )
        .where(100 * F.col("place") >= scaled_min_overlap)
        .select("value", "doc_id", "n_shingles", "centrality")
    )


def _build_neighbourhoods(postings: DataFrame, materialize: Workspace) -> DataFrame:
    """Merge posting lists by centre, which is the list member that overlaps most with other documents."""
    posting_lists = postings.groupBy("value").agg(
        F.max(F.struct("centrality", "doc_id"))["doc_id"].alias("centre"),
        F.count("*").alias("entries"),
    )
    centres = materialize(posting_lists.where("entries > 1").select("value", "centre"))
    return (
        postings.join(centres, "value")
        .groupBy("centre", "doc_id")
        .agg(F.max("n_shingles").alias("n_shingles"))
    )


def _block_count(similarity: SimilarityConfig, condition: str = "true") -> Column:
    weight = F.greatest(
        F.col("n_shingles") / similarity.block_shingles, F.lit(1 / MAX_BLOCK_DOCUMENTS)
    )
    return F.ceil(
        F.sum(F.when(F.expr(condition), F.least(weight, F.lit(0.5))).otherwise(0))
    )


def _assign_blocks(
    members: DataFrame, similarity: SimilarityConfig, materialize: Workspace
) -> DataFrame:
    """Hash-partition each neighbourhood into blocks, replicating its centre to every block."""
    oversized = materialize(
        members.groupBy("centre")
        .agg(_block_count(similarity).alias("blocks"))
        .where("blocks > 1")
    )
    block_ids = F.expr(
        "if(doc_id = centre, sequence(0, blocks - 1), array(pmod(xxhash64(doc_id), blocks)))"
    )
    assignments = (
        members.join(oversized, "centre", "left")
        .fillna(1, "blocks")
        .withColumn("row", F.explode(block_ids))
    )
    return assignments.selectExpr(
        "centre",
        "row",
        "row AS column",
        "doc_id",
        "true AS is_probe",
        "blocks > 1 AS is_split",
    )


def _prune_unmatchable_members(
    members: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop members with too many unshared shingles to reach the similarity threshold with any other member.

    This avoids pairwise comparisons between documents that only have a long passage in common.
    """
    set_cols = [*_SET_KEY, "n_shingles"]
    unmatchable = (
        shingle_sets.join(members, _SET_KEY, "left_semi")
        .select(*set_cols, F.explode("hashes").alias("shingle"))
        .groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            *(F.min(name).alias(name) for name in set_cols),
        )
        .where("holders = 1")
        .groupBy(*set_cols)
        .count()
        .where(f"100 * (n_shingles - count) < {similarity.min_percent} * n_shingles")
    )
    return members.join(unmatchable, _SET_KEY, "left_anti")


def _build_unmatched_tiles(
    members: DataFrame, similarity: SimilarityConfig, materialize: Workspace
) -> DataFrame:
    """Build tiles that pair each block of unmatched members (``row``) with itself and every later block (``column``)."""
    unmatched_blocks = _block_count(similarity, "is_stray")
    matched_blocks = _block_count(similarity, "NOT is_stray")
    block_counts = materialize(
        members.groupBy("centre")
        .agg(unmatched_blocks.alias("strays"), matched_blocks.alias("rest"))
        .where("strays > 0")
    )
    block_id = F.expr(
        "if(is_stray, pmod(xxhash64(doc_id), strays), strays + pmod(xxhash64(doc_id), rest))"
    )
    tile_coords = F.expr("""concat(
            transform(sequence(0, least(block, strays - 1)), at -> (at AS row, block AS column, false AS is_probe)),
            transform(
                if(is_stray, sequence(block, strays + rest - 1), array()),
                at -> (block AS row, at AS column, true AS is_probe)))""")
    assignments = members.join(block_counts, "centre").withColumn("block", block_id)
    return assignments.select(
        "centre", *_SET_KEY, F.inline(tile_coords), F.lit(True).alias("is_split")
    )


def _compare_tiles(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Cluster the shingle sets in each tile, returning each set's ``label`` and whether it differs from the centre's."""
    passthrough_cols = ["centre", *_SET_KEY, "n_shingles", "is_split"]

    def iter_shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            values = batch["hashes"].values.to_numpy()
            offsets = batch["hashes"].offsets.to_pylist()
            for row, (start, end) in zip(
                batch.drop_columns("hashes").to_pylist(), pairwise(offsets)
            ):
                yield row | {"hashes": values[start:end]}

    def cluster_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = []
        for (centre, *_), rows in groupby(
            iter_shingle_sets(batches), itemgetter(*_TILE_KEY)
        ):
            rows = sorted(
                rows,
                key=lambda row: (
                    not row["is_probe"],
                    row["doc_id"] != centre,
                    row["doc_id"],
                ),
            )
            ids = np.array([row["doc_id"] for row in rows])
            n_probes = sum(row["is_probe"] for row in rows)
            labels = cluster_block(
                ids, [row["hashes"] for row in rows], n_probes, similarity
            ).tolist()
            for row, label in zip(rows, labels):
                results.append(
                    {name: row[name] for name in passthrough_cols}
                    | {"label": label, "is_stray": label != labels[0]}
                )
            if len(results) >= MAX_BLOCK_DOCUMENTS:
                yield pa.RecordBatch.from_pylist(results)
                results = []
        if results:
            yield pa.RecordBatch.from_pylist(results)

    schema = "centre long, doc_id long, digest long, n_shingles long, is_split boolean, label long, is_stray boolean"
    projected = tiles.select(*passthrough_cols, "row", "column", "is_probe", "hashes")
    return (
        projected.repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY)
        .mapInArrow(cluster_partition, schema)
    )
