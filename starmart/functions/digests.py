"""Hashes used in place of wide values to reduce shuffle size and comparison cost."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, lit, xxhash64


def digest(*columns: Column | str) -> list[Column]:
    """Return a 128-bit hash of non-null values as two columns, `high` and `low`.

    The probability of any collision among a trillion distinct values is about one in 10**15.
    """
    return [
        xxhash64(lit(seed), *columns).alias(name)
        for seed, name in enumerate(("high", "low"))
    ]


def row_digest(columns: Sequence[str]) -> list[Column]:
    """Return the `digest` of string columns. Nulls become empty strings, since `xxhash64` would skip them."""
    empty = lit("")
    return digest(*(coalesce(column, empty) for column in columns))


def content_fingerprint(columns: Sequence[str]) -> Column:
    """Return an order-independent aggregate checksum that is equal for groups with the same multiset of rows."""
    return array(
        *(F.sum(hash_col.cast("decimal(38,0)")) for hash_col in row_digest(columns))
    )
