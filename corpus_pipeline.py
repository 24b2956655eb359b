"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. All
stages except the last preserve the input columns. Every stage accepts an empty DataFrame; other
edge cases are documented on the stage and its underlying operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.decontamination import drop_contaminated
from martforge.llm.language.identify import (
    filter_identified_languages,
    train_language_model,
)
from martforge.llm.line_dedup import drop_repeated_lines
from martforge.llm.near_dedup.groups import drop_near_duplicates
from martforge.llm.queries import packing_plan, read_table
from martforge.runtime import spill, workspace


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents classified as one of the labelled languages with probability above 0.5.

    Rows whose text is null or has no letters are dropped. A null ``lang`` only excludes a row from training.
    """
    return filter_identified_languages(docs, train_language_model(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen lines, drop documents left blank, and recompute ``n_chars``.

    Applies to repeated spans of at least three lines or over 50 words, lines shared by five or more
    documents, and fully duplicated texts.
    """
    deduped = drop_repeated_lines(docs)
    return (
        deduped.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% Jaccard similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a 2,048-token sequence."""
    return packing_plan(docs)


STAGES = [
    ("language_id", filter_by_language),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    *filter_stages, (_, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with workspace(spark, "corpus") as checkpoint:
        for _, stage in filter_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return spill(last_stage(spark, docs, sf_dir))
