"""Token counting, cached per distinct text and tokenizer version."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    unhex,
)

from starmart.llm.batches import map_texts, valid_text
from starmart.llm.corpus import text_or_empty
from starmart.llm.lookups import bloom_semi_join, salted_lookup
from starmart.llm.shared import SharedBroadcast
from starmart.llm.vocabularies import SLICE_BYTES, TextEncoder
from starmart.scratch import materialize
from starmart.sources.folders import Folder


class TokenCountCache:
    """An append-only Parquet table of `content_digest` and `n_tokens`, partitioned by `tokenizer_digest`."""

    def __init__(self, spark: SparkSession, path: str, tokenizer_digest: str):
        self._folder = Folder(spark, path).child(f"tokenizer_digest={tokenizer_digest}")
        self._folder.create()

    def counts(self) -> DataFrame:
        """Return the cached counts, deduplicated by digest because concurrent jobs may have stored the same text."""
        stored = self._folder.spark.read.schema(
            "content_digest binary, n_tokens long"
        ).parquet(self._folder.path)
        return stored.groupBy("content_digest").agg(F.min("n_tokens").alias("n_tokens"))

    def append(self, counts: DataFrame) -> None:
        counts.write.mode("append").parquet(self._folder.path)


def count_tokens(
    docs: DataFrame,
    vocabulary_path: str,
    cache_path: str,
    normalise: Callable[[Column], Column] = valid_text,
) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes` (UTF-8 text size), `n_tokens` and `cached` (true on a cache hit).

    The SHA-256 of each normalised text is looked up in the cache for this tokenizer version. Only distinct cache
    misses are encoded, and their counts are appended to the cache. `n_tokens` is computed on the normalised text;
    the default maps null to empty (0 tokens) and repairs invalid UTF-8, leaving valid text unchanged. Identical
    texts, including those in duplicate rows, are encoded only once.
    """
    spark = docs.sparkSession
    encoder = TextEncoder(vocabulary_path)
    cache = TokenCountCache(spark, cache_path, encoder.digest)
    n_bytes = octet_length(text_or_empty()).cast("long").alias("n_bytes")
    contents = docs.select(
        "doc_id", n_bytes, text_or_empty(normalise(col("text"))).alias("content")
    )
    contents = contents.withColumn("content_digest", unhex(sha2("content", 256)))

    doc_digests = materialize(
        contents.drop("content").withColumn("row", monotonically_increasing_id())
    )
    misses = materialize(
        doc_digests.select("content_digest")
        .distinct()
        .join(cache.counts(), "content_digest", "anti")
    )
    if not misses.isEmpty():
        candidates = bloom_semi_join(
            contents.select("content_digest", "content"), misses, "content_digest"
        )
        uncached = candidates.dropDuplicates(["content_digest"]).join(
            misses, "content_digest", "semi"
        )
        cache.append(
            uncached.select(
                "content_digest",
                _token_count(SharedBroadcast(spark, encoder), "content").alias(
                    "n_tokens"
                ),
            )
        )

    counts = cache.counts().join(
        misses.withColumn("missed", lit(True)), "content_digest", "left"
    )
    doc_counts = salted_lookup(doc_digests, counts, "content_digest", spread_by="row")
    return doc_counts.select(
        "doc_id", "n_bytes", "n_tokens", col("missed").isNull().alias("cached")
    )


def _token_count(encoder: SharedBroadcast, text_column: str) -> Column:
    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        return encoder.value.encode(texts).value_lengths()

    return map_texts(
        count_batch_tokens, pa.int64(), text_column, slice_bytes=SLICE_BYTES
    )
