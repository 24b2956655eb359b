"""Queries that run the operators with production settings on a folder of Parquet tables.

The folder contains ``documents``, ``pages``, ``conversations`` and ``benchmark``, each as ``<name>.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.decontamination import flag_contaminated
from martforge.llm.language.identify import identify_language, train_language_model
from martforge.llm.line_dedup import remove_repeated_lines
from martforge.llm.near_dedup.groups import group_near_duplicates
from martforge.llm.near_dedup.sketches import SimilarityConfig
from martforge.llm.packing.pieces import tokenize_and_split
from martforge.llm.packing.sequences import pack_pieces
from martforge.llm.sharding import write_shards
from martforge.llm.suffix_dedup.repeats import remove_repeats
from martforge.llm.warc.archive import find_pages, read_records, write_archive
from martforge.runtime import scratch_folder, spill

SHARD_BYTES = 16 * 2**20
SEQUENCE_TOKENS = 2_048
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 0


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, look each up in the index, and return metadata for the record fetched by a range read."""
    pages = read_table(spark, folder, "pages")
    archive = scratch_folder(spark, "web-archive")
    write_archive(pages, archive)
    records = spill(
        read_records(find_pages(pages, archive), archive).selectExpr(
            "page_id",
            "bigint(length(payload)) AS payload_bytes",
            "payload_digest",
            "record_type",
            "refers_to",
            "url",
        )
    )
    responses = records.where("record_type = 'response'")
    revisits = records.where("record_type = 'revisit'")
    originals = responses.join(
        revisits.select("payload_digest").distinct(), "payload_digest", "left_semi"
    )
    payload_sizes = spill(
        originals.select("payload_digest", "payload_bytes").distinct()
    )
    return responses.unionByName(
        revisits.drop("payload_bytes").join(payload_sizes, "payload_digest", "left")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to shards of at most 16 MiB and return each document's shard assignment."""
    docs = read_table(spark, folder, "documents")
    shards = write_shards(
        docs, scratch_folder(spark, "shards"), ["doc_id"], SHARD_BYTES
    )
    return shards.selectExpr(
        "doc_id",
        "shard",
        "length(shard) - 1 AS depth",
        "n_bytes",
        "crc32(text) AS text_crc32",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard similarity threshold of 85% over three-word shingles."""
    return group_near_duplicates(
        read_table(spark, folder, "documents"),
        SimilarityConfig(shingle_words=3, min_percent=85),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all repeated substrings of at least 400 bytes and return removal statistics per document."""
    return remove_repeats(
        read_table(spark, folder, "documents"), min_bytes=400
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "bigint(coalesce(octet_length(text), 0) - length(kept_bytes)) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, find the benchmark items with at least 80% of their five-word shingles in it."""
    flagged = flag_contaminated(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return flagged.select("doc_id", "contaminated", "item_ids", "containment")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, excluding the third marked ``held_out`` from model training."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", _is_held_out())
    model = train_language_model(docs.where("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each piece's sequence and offset."""
    return packing_plan(read_table(spark, folder, "documents"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate long runs of lines, boilerplate and whole texts; return the remaining text and removal counts."""
    deduplicated = remove_repeated_lines(read_table(spark, folder, "documents"))
    return deduplicated.selectExpr(
        "doc_id",
        "n_removed_lines",
        "bigint(size(removed_runs)) AS n_removed_runs",
        "text",
    )


def packing_plan(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Tokenize and pack documents, replacing each piece's token ids with their CRC-32 checksum.

    ``tokenizer_folder`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_and_split(
        docs, tokenizer_file, SEQUENCE_TOKENS, END_OF_DOCUMENT, by_word=True
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"),
        SEQUENCE_TOKENS,
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
