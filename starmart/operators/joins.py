"""Many-to-one joins that handle data skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.sources.scratch import materialize

# Keys with more rows than this setting are salted across several tasks.
HOT_KEY_SETTING = "spark.starmart.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 500_000

# Expected number of sampled rows for a key at the hot key threshold.
_SAMPLED_ROWS_PER_HOT_KEY = 100

# Keys with less than 1 / _MAX_HOT_KEYS of all rows are never hot, which bounds the size of the hot key table.
_MAX_HOT_KEYS = 1_000_000

# The key bitmap uses blocks of 64 64-bit words and is capped at 16 MB. Below the cap, its false positive rate is 3%.
_BITS_PER_KEY = 32
_BLOCK_BITS = 64 * 64
_MAX_BLOCKS = 1 << 15


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` that has few rows per key. ``how`` is left, inner, semi or anti.

    The lookup table is broadcast if it fits the session's broadcast threshold. Otherwise both
    sides are shuffled, and the rows of each hot key, including null, are salted by ``spread_by``, a
    column that varies within a key. Either way, the result matches a plain join.

    Detecting hot keys takes an extra scan of the join keys. If ``df`` is expensive to compute, pass
    the materialized DataFrame that its keys come from as ``keys_from``.
    """
    on = list(on)
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), on, how)
    keys_df = (df if keys_from is None else keys_from).select(on)
    if fits_broadcast(keys_df) or (hot_keys := find_hot_keys(keys_df)).isEmpty():
        return df.join(lookup_df, on, how)

    def with_salt_count(side: DataFrame) -> DataFrame:
        # Hashes are type-dependent, and the key types may differ between the two sides.
        key_hash = F.xxhash64(
            *(F.col(name).try_cast(keys_df.schema[name].dataType) for name in on)
        )
        return side.join(
            F.broadcast(hot_keys), key_hash == F.col("_hash"), "left"
        ).drop("_hash")

    salt_count = F.coalesce("_pieces", F.lit(1))
    salted = with_salt_count(df).withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), salt_count)
    )
    replicated = with_salt_count(lookup_df).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return (
        salted.drop("_pieces")
        .join(replicated.drop("_pieces"), [*on, "_salt"], how)
        .drop("_salt")
    )


def split_by_keys(
    df: DataFrame, on: Sequence[Column], keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into possible matches and definite non-matches of the materialized ``keys_df``.

    Only the possible matches then need an exact join or aggregation. Key hashes are stored in a bounded
    bitmap (a single-hash Bloom filter), so a very large key set only adds false positives. Rows with the
    same ``on`` key, including null, land in the same output. Each output rescans ``df``.
    """
    num_blocks = min(keys_df.count() * _BITS_PER_KEY // _BLOCK_BITS + 1, _MAX_BLOCKS)

    def locate_bit(key: Sequence[Column]) -> tuple[Column, Column, Column]:
        bit_index = F.pmod(F.xxhash64(*key), F.lit(num_blocks * _BLOCK_BITS)).cast(
            "int"
        )
        return (
            F.shiftright(bit_index, 12),
            F.shiftright(bit_index, 6) % 64,
            bit_index % 64,
        )

    # Hashes are type-dependent, and the key types may differ between the two sides.
    types = [field.dataType for field in df.select(*on).schema]
    block, word, bit = locate_bit(
        [
            keys_df[name].try_cast(dtype)
            for name, dtype in zip(keys_df.columns, types, strict=True)
        ]
    )
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    words = keys_df.groupBy(block.alias("block"), word.alias("word")).agg(
        F.bit_or(bit_mask).alias("bits")
    )
    sparse = words.groupBy("block").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("words")
    )
    dense = F.transform(
        F.sequence(F.lit(0), F.lit(63)),
        lambda index: F.zeroifnull(F.try_element_at("words", index)),
    )
    bitmap = materialize(
        sparse.select(F.col("block").alias("_block"), dense.alias("_words")),
        "key-bitmap",
    )

    block, word, bit = locate_bit(on)
    joined = df.join(F.broadcast(bitmap), block == bitmap["_block"], "left")
    might_match = F.getbit(F.get(bitmap["_words"], word), bit).eqNullSafe(1)
    return joined.filter(might_match).select(df["*"]), joined.filter(
        ~might_match
    ).select(df["*"])


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within Spark's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, which is derived from the input files."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def find_hot_keys(keys_df: DataFrame) -> DataFrame:
    """Return the ``_hash`` of each hot key and the number of salt buckets it needs as ``_pieces``."""
    threshold = int(
        keys_df.sparkSession.conf.get(HOT_KEY_SETTING, str(_DEFAULT_HOT_KEY_ROWS))
    )
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    counts = (
        keys_df.sample(fraction=fraction, seed=1)
        .groupBy(F.xxhash64(*keys_df.columns).alias("_hash"))
        .count()
    )
    rows_per_salt = F.greatest(
        F.lit(threshold * fraction), counts.agg(F.sum("count")).scalar() / _MAX_HOT_KEYS
    )
    salt_counts = counts.select(
        "_hash", F.ceil(F.col("count") / rows_per_salt).alias("_pieces")
    )
    return materialize(salt_counts.filter(F.col("_pieces") > 1), "hot-keys")
