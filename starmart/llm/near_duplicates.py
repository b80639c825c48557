"""Find and remove exact and near-duplicate documents.

Identical texts are deduplicated first. The distinct texts are bucketed by bands of their BagMinHash signatures, and
only those that share a bucket are re-read to verify their similarity. A cluster is a connected component of verified
pairs. Null texts and texts without words are all treated as duplicates of each other.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
)

from starmart.llm.corpus import fingerprint, packed, unpack_rows
from starmart.llm.linking import cluster_near_duplicates, find_shared_buckets
from starmart.llm.lookups import bloom_anti_join, bloom_semi_join, salted_lookup
from starmart.llm.similarity import SimilarityConfig
from starmart.scratch import materialize, materialize_with_cleanup


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, its cluster's `class_id` and `class_size` in rows, and a `keep` flag.

    `keep` is true for one row per cluster: the one with the smallest id (nulls last), which is also the cluster id.
    Repeated rows count as ordinary duplicates. A document without duplicates forms a singleton cluster.
    """
    sketches = _compute_sketches(docs, similarity)
    duplicates = materialize_with_cleanup(
        docs.sparkSession, lambda: _find_duplicate_texts(docs, sketches, similarity)
    )
    return salted_lookup(
        sketches.drop("buckets"), duplicates, "fingerprint", spread_by="node"
    ).select(
        "doc_id",
        coalesce("kept.doc_id", "doc_id").alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
        (col("kept").isNull() | (col("kept.node") == col("node"))).alias("keep"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by `find_near_duplicates`, with all columns. Rows without duplicates are not shuffled."""
    duplicates = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _find_duplicate_texts(
            docs, _compute_sketches(docs, similarity), similarity
        ),
    )
    rows = packed(docs, "doc_id", fingerprint())
    first_row = min_by("row", struct(isnull("doc_id"), "doc_id")).alias("row")
    exact_deduped = (
        bloom_semi_join(rows, duplicates, "fingerprint")
        .groupBy("fingerprint")
        .agg(first_row)
    )
    representatives = exact_deduped.join(
        duplicates.where("fingerprint != kept.fingerprint"), "fingerprint", "anti"
    )
    return unpack_rows(
        bloom_anti_join(rows, duplicates, "fingerprint")
        .select("row")
        .union(representatives.select("row"))
    )


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute all fingerprints and LSH buckets in one pass. `node` is a unique row id, since `doc_id` may repeat."""
    sketches = docs.select(
        "doc_id", fingerprint(), similarity.buckets("text").alias("buckets")
    )
    return materialize(sketches.withColumn("node", monotonically_increasing_id()))


def _find_duplicate_texts(
    docs: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the `fingerprint` of each text in a multi-row cluster, with `class_size` and the `kept` row."""
    sort_key = struct(
        isnull("doc_id").alias("lacks_id"), "doc_id", "fingerprint", "node"
    )
    distinct = sketches.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first"),
        count("*").alias("copies"),
        first("buckets").alias("buckets"),
    )
    distinct = materialize(distinct.withColumn("node", col("first.node")))
    bucket_members = find_shared_buckets(distinct)

    candidate_nodes = bucket_members.groupBy("fingerprint").agg(
        F.min("node").alias("node")
    )
    candidate_docs = bloom_semi_join(
        docs.select(fingerprint(), "text"), bucket_members, "fingerprint"
    )
    texts = materialize(
        candidate_docs.dropDuplicates(["fingerprint"])
        .join(candidate_nodes, "fingerprint")
        .select("node", "text")
    )

    clustered = distinct.drop("buckets").join(
        cluster_near_duplicates(bucket_members, texts, similarity), "node", "left"
    )
    clustered = clustered.where("copies > 1 OR component IS NOT NULL")
    clustered = materialize(
        clustered.withColumn("component", coalesce("component", "node"))
    )
    clusters = clustered.groupBy("component").agg(
        F.min("first").alias("kept"), F.sum("copies").alias("class_size")
    )
    return salted_lookup(clustered, clusters, "component", spread_by="node").select(
        "fingerprint", "kept", "class_size"
    )
