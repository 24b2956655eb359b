"""Benchmark decontamination: detect short benchmark items in long documents using only built-in Spark functions.

The containment of an item in a document is the fraction of the item's shingles that occur in the document.
Jaccard similarity is not a substitute, because it decreases with document length. MinHash signatures are
therefore built only for items, and the fraction of a signature that a document matches estimates containment.

Items are bucketed by size. Each bucket uses the shortest signature that reliably produces several hits
in a document containing the item. Candidate pairs are then verified against the actual shingle strings.
"""

from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.llm.common.documents import (
    DOC_KEY,
    filter_by_keys,
    get_keyed_texts,
    split_by_bloom_filter,
    join_doc_results,
)
from martforge.llm.common.hashing import min_required_hits
from martforge.runtime import spill, workspace

# Indexes up to this size are broadcast to avoid shuffling the corpus.
MAX_BROADCAST_ENTRIES = 2_000_000
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class ContainmentConfig:
    """Containment threshold and candidate search settings.

    Attributes:
        shingle_words: Number of words per shingle. Words are lowercased sequences of letters and digits.
        min_percent: Minimum containment, as an integer percentage so that threshold comparisons are exact.
        min_hits: Number of signature values a candidate must match. Values above 1 filter out common phrases.
        miss_rate: False negative probability for a large item exactly at the threshold. With the
            defaults, items of up to 64 shingles are never missed.
    """

    shingle_words: int = 5
    min_percent: int = 80
    min_hits: int = 3
    miss_rate: float = 1e-9

    def __post_init__(self):
        if (
            min(self.shingle_words, self.min_hits) < 1
            or not 0 < self.min_percent <= 100
            or self.miss_rate <= 0
        ):
            raise ValueError(
                "Sizes and miss_rate must be positive, and min_percent between 1 and 100."
            )

    def signature_lengths(self) -> list[int]:
        """Return the signature length for each size bucket. Bucket b holds items with up to 2**b shingles."""
        threshold = self.min_percent / 100
        max_length = next(
            length
            for length in count(1)
            if min_required_hits(length, threshold, self.miss_rate) >= self.min_hits
        )
        max_missing_per_bucket = (
            2**bucket * (100 - self.min_percent) // 100 for bucket in range(32)
        )
        return [
            min(max_missing + self.min_hits, max_length)
            for max_missing in max_missing_per_bucket
        ]


def flag_contaminated(
    docs: DataFrame,
    items: DataFrame,
    containment: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Add ``contaminated``, the sorted matching ``item_ids``, and their maximum ``containment`` (0 if none match).

    ``items`` must have ``item_id`` and ``text`` columns. Documents and items whose text is null or shorter
    than one shingle never match. Each row is evaluated on its own text, so null and duplicate ids are safe.
    An item with a null id still flags a document but is omitted from ``item_ids``.
    """
    matches = _find_contaminated(docs, items, containment)
    columns = {
        "contaminated": matches["containment"].isNotNull(),
        "item_ids": F.coalesce(matches["item_ids"], F.array()),
        "containment": F.zeroifnull(matches["containment"]),
    }
    return join_doc_results(docs, matches, columns)


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    containment: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag and return the rest unchanged."""
    matches = _find_contaminated(docs, items, containment)
    return join_doc_results(docs, matches, {}, keep=matches["containment"].isNull())


def _find_contaminated(
    docs: DataFrame, items: DataFrame, containment: ContainmentConfig
) -> DataFrame:
    texts = get_keyed_texts(docs)
    shingle_words = containment.shingle_words
    with workspace(docs.sparkSession, "decontamination") as materialize:
        item_sets = materialize(_build_item_shingle_sets(items, shingle_words))
        candidates = materialize(
            _find_candidate_pairs(
                texts,
                materialize(_build_signatures(item_sets, containment)),
                shingle_words,
            )
        )

        item_shingles = candidates.join(item_sets, "item").select(
            *DOC_KEY, "item", "item_id", "size", "shingles"
        )
        item_shingles = item_shingles.withColumn("shingle", F.explode("shingles")).drop(
            "shingles"
        )
        doc_shingles = _prefilter_shingles(
            filter_by_keys(texts, candidates, DOC_KEY), item_sets, shingle_words
        )
        return spill(
            item_shingles.join(doc_shingles, [*DOC_KEY, "shingle"], "left_semi")
            .groupBy(*DOC_KEY, "item", "item_id", "size")
            .count()
            .where(100 * F.col("count") >= containment.min_percent * F.col("size"))
            .groupBy(*DOC_KEY)
            .agg(
                F.sort_array(F.collect_set("item_id")).alias("item_ids"),
                F.max(F.col("count") / F.col("size")).alias("containment"),
            )
        )


def _explode_shingles(
    texts: DataFrame, shingle_words: int
) -> tuple[DataFrame, list[Column]]:
    """Return a DataFrame with one row per shingle, and the column expressions for the shingle's words."""
    tokenized = texts.withColumn(
        "words", F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0)
    ).drop("text")
    starts = F.when(
        F.size("words") >= shingle_words,
        F.sequence(F.lit(0), F.size("words") - shingle_words),
    )
    return tokenized.withColumn("at", F.explode(starts)), [
        F.get("words", F.col("at") + i) for i in range(shingle_words)
    ]


def _prefilter_shingles(
    texts: DataFrame, item_sets: DataFrame, shingle_words: int
) -> DataFrame:
    """Prefilter document shingles with a Bloom filter of item shingles to reduce shuffle size. Allows false positives."""
    exploded, words = _explode_shingles(texts, shingle_words)
    shingles = exploded.select(*DOC_KEY, F.concat_ws(" ", *words).alias("shingle"))
    return split_by_bloom_filter(
        shingles, shingles["shingle"], item_sets.select(F.explode("shingles"))
    )[0]


def _build_item_shingle_sets(items: DataFrame, shingle_words: int) -> DataFrame:
    exploded, words = _explode_shingles(
        items.select(F.xxhash64("item_id", "text").alias("item"), "item_id", "text"),
        shingle_words,
    )
    item_sets = exploded.groupBy("item", "item_id").agg(
        F.collect_set(F.concat_ws(" ", *words)).alias("shingles"),
        F.sort_array(F.collect_set(F.xxhash64(*words))).alias("hashes"),
    )
    return item_sets.withColumn("size", F.size("shingles").cast("long"))


def _build_signatures(
    item_sets: DataFrame, containment: ContainmentConfig
) -> DataFrame:
    """Build an index of each item's smallest hashes, with the minimum hit and shingle counts for a candidate."""
    bucket = F.ceil(F.log2("size")).cast("int")
    length = F.least(
        F.get(F.lit(containment.signature_lengths()), bucket), "size"
    ).cast("int")
    max_missing = F.expr(f"size * {100 - containment.min_percent} div 100")
    min_hits = F.greatest(
        length - max_missing, F.when(length < F.col("size"), containment.min_hits)
    )
    return item_sets.select(
        "item",
        min_hits.alias("min_hits"),
        (F.col("size") - max_missing).alias("min_shingles"),
        F.explode(F.slice("hashes", 1, length)).alias("hash"),
    )


def _find_candidate_pairs(
    texts: DataFrame, index: DataFrame, shingle_words: int
) -> DataFrame:
    """Return the (document, item) pairs where the document matches enough of the item's signature."""
    exploded, words = _explode_shingles(texts, shingle_words)
    probes = exploded.select(
        *DOC_KEY,
        F.xxhash64(*words).alias("hash"),
        (F.size("words") - shingle_words + 1).alias("n_shingles"),
    )
    return (
        probes.join(
            F.broadcast(index) if index.count() <= MAX_BROADCAST_ENTRIES else index,
            "hash",
        )
        .where("n_shingles >= min_shingles")
        .groupBy(*DOC_KEY, "item", "min_hits")
        .agg(F.size(F.collect_set("hash")).alias("hits"))
        .where("hits >= min_hits")
        .select(*DOC_KEY, "item")
    )
