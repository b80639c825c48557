"""Bloom filter joins that avoid shuffling texts, and salted joins that mitigate key skew."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit, pmod, xxhash64

# Maximum Bloom filter size. It is independent of the number of keys, so the filter is safe to broadcast.
BLOOM_FILTER_SIZE_SETTING = "spark.starmart.filter.megabytes"
DEFAULT_BLOOM_FILTER_MB = 4
_WORDS_PER_BLOCK = 32


def salted_lookup(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: str, how: str = "left"
) -> DataFrame:
    """Join `df` to a lookup table with one row per `key`, using salting to handle skewed keys.

    Rows are salted with a hash of `spread_by`. Each lookup row is replicated once per salt that occurs with its
    key, so a rare key costs one copy and a hot key is spread across all shuffle partitions.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn("salt", pmod(xxhash64(spread_by), lit(n_partitions)))
    replicated_lookup = salted.select(key, "salt").distinct().join(lookup, key)
    return salted.join(replicated_lookup, [key, "salt"], how).drop("salt")


def bloom_semi_join(
    df: DataFrame, keys: DataFrame, key: str, size_mb: int | None = None
) -> DataFrame:
    """Return all rows whose `key` is in `keys`, plus some false positives, without shuffling `df`.

    Follow this with an exact join. Above a million keys per megabyte the filter saturates and the false positive
    rate rises, which costs time but never drops a matching row.
    """
    return _probe_bloom_filter(df, keys, key, size_mb, "semi")


def bloom_anti_join(
    df: DataFrame, keys: DataFrame, key: str, size_mb: int | None = None
) -> DataFrame:
    """Return the rows that `bloom_semi_join` filters out."""
    return _probe_bloom_filter(df, keys, key, size_mb, "anti")


def _probe_bloom_filter(
    df: DataFrame, keys: DataFrame, key: str, size_mb: int | None, how: str
) -> DataFrame:
    """Build and probe a Bloom filter, a table of blocks of 64-bit words. Each key sets three bits in one word."""
    size_mb = size_mb or int(
        df.sparkSession.conf.get(
            BLOOM_FILTER_SIZE_SETTING, str(DEFAULT_BLOOM_FILTER_MB)
        )
    )
    key_hash = f"xxhash64(`{key}`)"
    n_blocks = (size_mb << 20) // (8 * _WORDS_PER_BLOCK)
    block_index = f"pmod({key_hash}, {n_blocks})"
    word_index = f"int(({key_hash} >>> 32) % {_WORDS_PER_BLOCK})"
    mask = " | ".join(
        f"shiftleft(1L, int({key_hash} >>> {shift}))" for shift in (40, 48, 56)
    )

    word_aggs = ", ".join(
        f"bit_or(IF(word = {i}, mask, 0L))" for i in range(_WORDS_PER_BLOCK)
    )
    key_masks = keys.selectExpr(
        f"{block_index} AS filter_block", f"{word_index} AS word", f"{mask} AS mask"
    )
    bloom_filter = key_masks.groupBy("filter_block").agg(
        expr(f"array({word_aggs}) AS filter_words")
    )
    might_contain = expr(
        f"{block_index} = filter_block AND (~filter_words[{word_index}] & ({mask})) = 0"
    )
    return df.join(broadcast(bloom_filter), might_contain, how)
