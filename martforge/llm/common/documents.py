"""Build document keys that handle null or duplicate ids, and join operator results back to documents.

Results cover a minority of documents but grow with the corpus, so they are never broadcast. A fixed-size
Bloom filter is broadcast instead, which keeps the text of most unmatched documents out of the shuffle.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.operators.combine import quoted
from martforge.runtime import spill

# Provided by ``runtime.workspace``: materializes a DataFrame until the operator finishes and returns the stored copy.
Workspace = Callable[[DataFrame], DataFrame]

# ``doc`` is the id, with nulls sorting last; ``version`` distinguishes different texts with the same id.
DOC_KEY = ["doc", "version"]
_NULL_ID_SENTINEL = 2**63 - 1
# Maximum Bloom filter size in 64-bit words. With more results than bits, it saturates and most documents pass.
FILTER_WORDS = 2**21


def get_keyed_texts(docs_df: DataFrame) -> DataFrame:
    """Return the document key and text of each row, replacing null text with an empty string."""
    doc, version = _doc_key_columns(docs_df)
    return docs_df.select(
        doc.alias("doc"),
        version.alias("version"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def join_doc_results(
    docs_df: DataFrame,
    results_df: DataFrame,
    columns: Mapping[str, Column],
    keep: Column | None = None,
) -> DataFrame:
    """Left join ``results_df`` to ``docs_df``, filter by ``keep`` if given, and add or replace ``columns``.

    ``results_df`` must have at most one row per key. Expressions may reference both DataFrames, as in
    ``results_df["spans"]``. Result columns are null for unmatched documents.
    """
    input_cols = {name.lower(): docs_df[quoted(name)] for name in docs_df.columns}
    added_cols = {name: column.alias(name) for name, column in columns.items()}

    def join_and_select(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        joined_df = left_df.join(
            right_df, _doc_join_condition(docs_df, results_df), "left"
        )
        return (joined_df if keep is None else joined_df.where(keep)).select(
            *(input_cols | added_cols).values()
        )

    candidates_df, unmatched_df = split_by_bloom_filter(
        docs_df, _doc_key_columns(docs_df)[0], results_df.select("doc")
    )
    return join_and_select(candidates_df, results_df.hint("merge")).union(
        join_and_select(unmatched_df, results_df.limit(0))
    )


def split_by_bloom_filter(
    df: DataFrame, value: Column, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose ``value`` may be in single-column ``keys_df`` and the rest."""

    def get_word_and_mask(column: Column) -> tuple[Column, Column]:
        position = F.pmod(F.xxhash64(column), F.lit(64 * FILTER_WORDS))
        return F.shiftright(position, 6), F.call_function(
            "shiftleft", F.expr("1L"), (position % 64).cast("int")
        )

    word, mask = get_word_and_mask(keys_df[0])
    bloom_df = spill(
        keys_df.groupBy(word.alias("word")).agg(F.bit_or(mask).alias("bits"))
    )
    word, mask = get_word_and_mask(value)
    probed_df = df.join(F.broadcast(bloom_df), word == bloom_df["word"], "left")
    is_set = F.zeroifnull(bloom_df["bits"]).bitwiseAND(mask) != 0
    input_cols = [df[quoted(name)] for name in df.columns]
    return probed_df.where(is_set).select(*input_cols), probed_df.where(~is_set).select(
        *input_cols
    )


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is in ``keys_df``. A Bloom filter keeps most other rows out of the shuffle."""
    candidates_df, _ = split_by_bloom_filter(
        df, df[join_keys[0]], keys_df.select(join_keys[0])
    )
    return candidates_df.join(keys_df.hint("merge"), list(join_keys), "left_semi")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def _doc_key_columns(docs_df: DataFrame) -> tuple[Column, Column]:
    return F.coalesce(
        docs_df["doc_id"].cast("long"), F.lit(_NULL_ID_SENTINEL)
    ), F.xxhash64(docs_df["text"])


def _doc_join_condition(docs_df: DataFrame, results_df: DataFrame) -> Column:
    doc, version = _doc_key_columns(docs_df)
    return (doc == results_df["doc"]) & (version == results_df["version"])
