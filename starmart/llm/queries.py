"""Corpus operators with production settings, each applied to the `documents` table of a data folder."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    lit,
    size,
    xxhash64,
)

from starmart.functions.digests import content_fingerprint
from starmart.llm.corpus import text_or_empty
from starmart.llm.decontamination import detect_contamination
from starmart.llm.language_id import fit_language_model, identify_languages
from starmart.llm.licenses import extract_license_labels, scan_licenses
from starmart.llm.mixing import MixtureConfig, assign_cyclic_weights, plan_mixture
from starmart.llm.near_duplicates import find_near_duplicates
from starmart.llm.packing import pack_sequences, write_sequences
from starmart.llm.pseudonyms import pseudonymise
from starmart.llm.quality import fit_quality_model, score_quality
from starmart.llm.sharding import assign_shards, stored_size_bytes
from starmart.llm.token_counts import count_tokens
from starmart.llm.vocabularies import vocabulary_path
from starmart.scratch import materialize, scratch_path
from starmart.sources.tables import read_table

TOKEN_LIMIT = 1024
SEQUENCE_LENGTH = 2048
NUM_SHARDS = 16
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
SOURCE_WEIGHTS = (5, 2, 1)
MIXTURE_CONFIG = MixtureConfig(total_share=1.5, max_epochs=2)
# Spark redacts any setting with 'secret' in its name from logs and event logs.
PSEUDONYM_KEY_SETTING = "spark.starmart.pseudonyms.secret"


def token_counts(
    spark: SparkSession, folder: str, cache: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over the token limit. Pass `cache` to persist counts."""
    cache = cache or scratch_path(spark, "token-counts")
    counts = count_tokens(
        _read_documents(spark, folder), vocabulary_path("byte_bpe_50k.json"), cache
    )
    over_limit = col("n_tokens") > TOKEN_LIMIT
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit"), "cached"
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each document's licenses. Base columns cover plain mentions; `labels` adds notices and quoted terms."""
    mentions = F.filter("license_matches", lambda match: match["kind"] == "mention")
    return scan_licenses(
        _read_documents(spark, folder).select("doc_id", "text")
    ).select(
        "doc_id",
        "n_words",
        size(mentions).cast("long").alias("n_base"),
        array_min(mentions["start"]).alias("first_word"),
        array_max(mentions["start"]).alias("last_word"),
        array_join(extract_license_labels(mentions), ",").alias("base_labels"),
        array_join("licenses", ",").alias("labels"),
        col("license_score").alias("score"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics and keep/drop decision, using a tree model fitted to the folder's `labels`."""
    docs = _read_documents(spark, folder).select("doc_id", "text")
    scored = score_quality(
        docs, fit_quality_model(docs, read_table(spark, folder, "labels"))
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored.select(
        "doc_id", *count_columns, "base_failed", "kept", "quality_score"
    )


def pseudonymised_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with PII replaced by pseudonyms, along with their positions.

    The key comes from the `PSEUDONYM_KEY_SETTING` setting. If unset, it falls back to a digest of all original texts,
    so no key is hardcoded and reruns are deterministic; pseudonyms are then only stable for this exact corpus.
    """
    docs = _read_documents(spark, folder).select("doc_id", "text")
    secret = spark.conf.get(PSEUDONYM_KEY_SETTING, None) or str(
        docs.agg(content_fingerprint(["text"])).first()[0]
    )
    return pseudonymise(docs, hashlib.sha256(secret.encode()).digest())


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    return find_near_duplicates(_read_documents(spark, folder))


def shard_places(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot. Shards are balanced by bytes, so adding one has no defined effect."""
    metadata = _read_documents(spark, folder).select(
        "doc_id",
        *SHARD_DIMENSIONS,
        stored_size_bytes().alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        xxhash64("text").alias("text_hash"),
    )
    sharded = assign_shards(
        materialize(metadata),
        SHARD_DIMENSIONS,
        NUM_SHARDS,
        size=col("size"),
        group="text_hash",
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents contaminated by the folder's `benchmark` items, and report the matches and their positions."""
    return detect_contamination(
        _read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the training mixture, including repetitions."""
    docs = _read_documents(spark, folder).select("doc_id", "text", "source")
    mixture = plan_mixture(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIXTURE_CONFIG
    )
    return mixture.select("doc_id", "size", "source_size", "target", "taken", "source")


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A third of the documents are `held_out` from training for evaluation."""
    held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)
    docs = _read_documents(spark, folder).select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = fit_language_model(
        docs.where("NOT held_out"), vocabulary_path("byte_bpe_multi_50k.tiktoken")
    )
    predictions = identify_languages(docs.drop("lang"), model)
    return predictions.select(
        "doc_id", "held_out", "lang_pred", col("lang_score").alias("score")
    )


def packed_sequences(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences, write them to `target` and read them back."""
    sequences = pack_sequences(
        _read_documents(spark, folder),
        vocabulary_path("byte_bpe_50k.tiktoken"),
        SEQUENCE_LENGTH,
    )
    return write_sequences(sequences, target or scratch_path(spark, "sequences"))


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")
