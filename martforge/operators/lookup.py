"""Many-to-one joins that broadcast small lookup tables and otherwise salt hot keys."""

import math
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.operators.skew import HotKeys, fits_broadcast

# Salted keys are hash-partitioned, so an even distribution needs many salts per partition.
SALTS_PER_PARTITION = 16
# Inline up to this many hot keys in the query plan to avoid a broadcast.
MAX_INLINE_KEYS = 100
_SALT = "_salt"
_SALTS = "_salts"
_HASH = "_hot_hash"


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    *,
    spread_by: Sequence[str],
    hot: HotKeys | None = None,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have at most one row per join key.

    The lookup table is broadcast if it fits the session's broadcast threshold. Otherwise this is a
    shuffle join: hot keys are salted across partitions, and only their lookup rows are replicated.
    Adaptive query execution alone is not enough, because it never splits a skewed join whose other
    side comes directly from a deduplication.

    Args:
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        spread_by: Columns of ``df`` that vary within a join key. They are hashed into a deterministic
            salt, so a retried task sends each row to the same partition.
        hot: Hot keys from a cheaper DataFrame with a key distribution similar to ``df``, such as
            its source scan. Defaults to sampling ``df``.
        sized_like: The source of ``lookup_df``, used as a size estimate. ``lookup_df`` must not have more
            or wider rows. Spark estimates a join's size as the product of its inputs, which greatly
            overestimates even small results.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if (sized_like is not None and fits_broadcast(sized_like)) or fits_broadcast(
        lookup_df
    ):
        return df.join(F.broadcast(lookup_df), keys, how)

    sizes = (hot or HotKeys(df)).sizes(keys)
    if not sizes:
        return df.join(lookup_df, keys, how)

    salted = _add_salt_counts(df, keys, sizes).withColumn(
        _SALT, F.pmod(F.xxhash64(*spread_by), _SALTS)
    )
    replicated = _add_salt_counts(lookup_df, keys, sizes).withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), F.col(_SALTS) - 1))
    )
    return (
        salted.drop(_SALTS)
        .join(replicated.drop(_SALTS), [*keys, _SALT], how)
        .drop(_SALT)
    )


def prefilter_lookup(
    lookup_df: DataFrame, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``lookup_df`` to the join keys in ``df`` if they fit in a broadcast; otherwise return it unchanged.

    The broadcast semi join drops unmatched rows during the scan, so they are never shuffled.
    """
    keys_df = df.select(*keys).distinct()
    return (
        lookup_df.join(F.broadcast(keys_df), list(keys), "left_semi")
        if fits_broadcast(keys_df)
        else lookup_df
    )


def _add_salt_counts(
    df: DataFrame, keys: Sequence[str], sizes: Mapping[int, float]
) -> DataFrame:
    """Add the salt count for each row's key: proportional to size for hot keys, and 1 for all others."""
    key_hash = f"xxhash64({', '.join(keys)})"
    salt_counts = {
        hash_value: math.ceil(size * SALTS_PER_PARTITION)
        for hash_value, size in sizes.items()
    }
    if len(salt_counts) <= MAX_INLINE_KEYS:
        hot_keys = ", ".join(f"{hash_value}L" for hash_value in salt_counts)
        map_entries = ", ".join(
            f"{hash_value}L, {count}L" for hash_value, count in salt_counts.items()
        )
        return df.withColumn(
            _SALTS,
            F.expr(
                f"if({key_hash} IN ({hot_keys}), map({map_entries})[{key_hash}], 1)"
            ),
        )
    # Safe to broadcast: there are fewer than two hot keys per shuffle partition, regardless of table size.
    hot_keys = df.sparkSession.createDataFrame(
        pa.table({_HASH: list(salt_counts), _SALTS: list(salt_counts.values())})
    )
    return (
        df.join(F.broadcast(hot_keys), F.expr(f"{key_hash} = {_HASH}"), "left")
        .drop(_HASH)
        .fillna(1, _SALTS)
    )
