"""Pipeline that turns raw documents into a sharded training mixture.

Each stage takes a session, the previous stage's output, and the data directory containing the `labels` and
`benchmark` tables. Every stage except the last preserves its input columns. The first stage drops null and empty
texts and the second drops duplicates; null ids, languages and sources are allowed. Empty input produces no shards.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from starmart.llm.corpus import packed, unpack_rows
from starmart.llm.decontamination import drop_contaminated
from starmart.llm.mixing import assign_cyclic_weights, mix_documents
from starmart.llm.near_duplicates import drop_near_duplicates
from starmart.llm.quality import drop_low_quality, fit_quality_model
from starmart.llm.queries import (
    MIXTURE_CONFIG,
    SHARD_DIMENSIONS,
    NUM_SHARDS,
    SOURCE_WEIGHTS,
)
from starmart.llm.sharding import assign_shards
from starmart.scratch import materialize
from starmart.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return drop_low_quality(
        docs, fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its word budget. Upsampled documents keep their ids."""
    mixed = mix_documents(
        packed(docs, "doc_id", "text", "source"),
        assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        MIXTURE_CONFIG,
    )
    n_chars = when(col("truncated"), length("text")).otherwise(col("row.n_chars"))
    row = col("row").withField("text", col("text")).withField("n_chars", n_chars)
    return unpack_rows(mixed.withColumn("row", row))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row of the mixture a shard and a position within that shard."""
    return assign_shards(docs, SHARD_DIMENSIONS, NUM_SHARDS)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
