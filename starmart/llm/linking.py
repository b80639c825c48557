"""Cluster near-duplicates from shared MinHash buckets without generating all pairs in each bucket.

1. Each text is verified against a single pivot: the most central text it shares a bucket with. This resolves a
   cluster of any size derived from one original, with one comparison per member.
2. A bucket that still spans several clusters is unresolved. Among the texts of unresolved buckets, prefix and
   position filters (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008) prune nearly
   all pairs with no false negatives.
3. One edge is enough to join a cluster, so for each token a text is first verified against a single member of the
   largest cluster, the one with the most overlap with other texts.
4. The remaining pairs are verified only if they would still merge two clusters and pass a token bitmap filter
   (Sandes et al., "Bitmap filter: speeding up exact set similarity joins with bitwise operations", 2020).

The result is the same as verifying all pairs in every bucket. Hot buckets and tokens are only aggregated, or joined
in a way that lets adaptive query execution split skewed partitions; the lookup of a hot pivot's text is salted.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    floor,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    size,
    struct,
    when,
    xxhash64,
)

from starmart.llm.lookups import bloom_semi_join, salted_lookup
from starmart.llm.similarity import PARITY_WORDS, SimilarityConfig
from starmart.operators.aggregates import aggregate_by_key
from starmart.operators.graph import connected_components
from starmart.scratch import materialize

# Number of pivots per token in the first pass over unresolved buckets, and its growth factor per pass.
FIRST_PIVOTS = 64
_PIVOT_GROWTH = 8
_ROUNDING_SLACK = 1e-6


def find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return one row per `node` and shared `bucket`, with the node's `fingerprint` and bucket size (`population`).

    `centrality` is the sum of a node's bucket sizes. It is highest for the original that others were derived from.
    """
    node_buckets = sketches.select(
        "node", "fingerprint", explode("buckets").alias("bucket")
    )
    shared_buckets = materialize(
        node_buckets.groupBy("bucket")
        .agg(count("*").alias("population"))
        .where("population > 1")
    )
    members = bloom_semi_join(node_buckets, shared_buckets, "bucket").join(
        shared_buckets, "bucket"
    )
    return materialize(
        members.withColumn(
            "centrality", F.sum("population").over(Window.partitionBy("node"))
        )
    )


def cluster_near_duplicates(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return `node` and `component` for texts with a near-duplicate. `texts` holds the `text` of all `members`."""
    checked_pairs = _verify(_select_central_pivots(members), texts, similarity)
    edges = _get_verified_edges(checked_pairs)
    texts = materialize(
        texts.join(_find_unresolved_nodes(members, checked_pairs), "node", "semi")
    )
    entries = _build_prefix_index(texts, similarity)

    n_pivots = FIRST_PIVOTS
    entries = _filter_candidate_entries(
        entries, edges.toDF("node", "component"), n_pivots
    )
    clusters = connected_components(
        edges.union(
            _get_verified_edges(
                _verify(_generate_representative_pairs(entries), texts, similarity)
            )
        )
    )
    while True:
        entries = _filter_candidate_entries(entries, clusters, n_pivots)
        is_pending = ~col("is_pivot") & (col("outsiders") > n_pivots)
        has_pivots, has_pending = entries.agg(
            bool_or("is_pivot"), bool_or(is_pending)
        ).first()
        if has_pivots:
            edges = _get_verified_edges(
                _verify(
                    _generate_pivot_pairs(entries, texts, similarity), texts, similarity
                )
            )
            if not edges.isEmpty():
                clusters = connected_components(edges.union(clusters))
        if not has_pending:
            return clusters
        entries = entries.where(is_pending)
        n_pivots = n_pivots * _PIVOT_GROWTH


def _verify(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Flag each (`node`, `pivot`) pair as `linked` if its exact multiset overlap meets the threshold."""
    with_pivots = salted_lookup(
        pairs, texts.toDF("pivot", "pivot_text"), "pivot", spread_by="node", how="inner"
    )
    is_linked = similarity.between("text", "pivot_text") >= similarity.threshold
    return materialize(
        with_pivots.join(texts, "node").select(
            "node", "pivot", is_linked.alias("linked")
        )
    )


def _get_verified_edges(checked_pairs: DataFrame) -> DataFrame:
    return checked_pairs.where("linked").select(
        col("node").alias("src"), col("pivot").alias("dst")
    )


def _select_central_pivots(members: DataFrame) -> DataFrame:
    bucket_pivots = aggregate_by_key(
        members, "bucket", F.max(struct("centrality", "node")).alias("leader")
    )
    node_pivots = (
        members.join(bucket_pivots, "bucket")
        .groupBy("node")
        .agg(F.max("leader")["node"].alias("pivot"))
    )
    return node_pivots.where(col("node") != col("pivot"))


def _find_unresolved_nodes(members: DataFrame, checked_pairs: DataFrame) -> DataFrame:
    """Return the nodes of buckets that span several clusters, skipping buckets of just one already checked pair."""
    rank = struct("centrality", "node")
    component = when(col("linked"), col("pivot")).otherwise(col("node"))
    is_single_cluster = F.min(component) == F.max(component)
    is_checked_pair = (count("*") == 2) & min_by("pivot", rank).eqNullSafe(
        max_by("node", rank)
    )
    buckets = aggregate_by_key(
        members.join(checked_pairs, "node", "left"),
        "bucket",
        (is_single_cluster | is_checked_pair).alias("settled"),
    )
    return (
        members.join(buckets.where("NOT settled"), "bucket", "semi")
        .select("node")
        .distinct()
    )


def _build_prefix_index(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Index each text by the tokens that could be the rarest one it shares with a near-duplicate.

    The overlap of two texts is limited to their rarest shared token and the tokens after it in frequency order.
    This gives an upper bound on the near-duplicate's `size`, stored as the entry's `reach`.
    """
    tokenized = texts.select("node", similarity.tokens("text").alias("tokens"))
    tokens = tokenized.select(
        "node", size("tokens").alias("size"), explode_outer("tokens").alias("token")
    )
    shared_tokens = aggregate_by_key(
        tokens, "token", count("*").alias("frequency")
    ).where("frequency > 1")

    frequency_window = Window.partitionBy("node").orderBy(desc("frequency"), "token")
    max_overlap = row_number().over(frequency_window)
    threshold = similarity.threshold
    max_match_size = floor(
        max_overlap * (1 + threshold) / threshold + _ROUNDING_SLACK
    ) - col("size")
    entries = tokens.join(shared_tokens, "token").select(
        "token", "node", "size", max_match_size.alias("reach")
    )
    return materialize(
        entries.where(col("reach") + _ROUNDING_SLACK >= threshold * col("size"))
    )


def _filter_candidate_entries(
    entries: DataFrame, clusters: DataFrame, n_pivots: int
) -> DataFrame:
    """Return the index entries that could still merge two clusters, adding `component` and `is_pivot`.

    Any such merge involves an entry outside the token's largest cluster (counted in `outsiders`). About `n_pivots`
    of those entries are sampled as pivots, or all of them if there are at most `n_pivots`.
    """
    entries = entries.select("token", "node", "size", "reach")
    size_bounds = aggregate_by_key(
        entries,
        "token",
        F.min("size").alias("smallest"),
        F.max("reach").alias("farthest"),
    )
    within_bounds = entries.join(size_bounds, "token").where(
        "reach >= smallest AND size <= farthest"
    )
    labelled = within_bounds.join(clusters, "node", "left")
    labelled = materialize(
        labelled.select(
            *entries.columns, coalesce("component", "node").alias("component")
        )
    )

    token_stats = aggregate_by_key(
        labelled.groupBy("token", "component").count(),
        "token",
        F.max(struct("count", "component"))["component"].alias("largest_class"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
    )
    uniform_hash = pmod(xxhash64("node", lit(n_pivots)), lit(1 << 40)) / (1 << 40)
    is_pivot = (col("component") != col("largest_class")) & (
        uniform_hash * col("outsiders") < n_pivots
    )
    candidates = labelled.join(token_stats.where("outsiders > 0"), "token")
    return materialize(candidates.withColumn("is_pivot", is_pivot))


def _generate_representative_pairs(entries: DataFrame) -> DataFrame:
    """Pair the entries outside each token's largest cluster with its member that has the highest `reach / size`."""
    in_largest_cluster = col("component") == col("largest_class")
    rank = struct(col("reach") / col("size"), "node", "size", "reach")
    representatives = aggregate_by_key(
        entries.where(in_largest_cluster), "token", F.max(rank).alias("best")
    )
    pairs = (
        entries.where(~in_largest_cluster)
        .join(representatives, "token")
        .where("size <= best.reach AND best.size <= reach")
    )
    return materialize(pairs.select("node", col("best.node").alias("pivot")).distinct())


def _generate_pivot_pairs(
    entries: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each pivot with texts from other clusters that share a token and pass the size and bitmap filters."""
    bitmaps = texts.join(entries, "node", "semi").select(
        "node", similarity.parities("text").alias("parities")
    )
    entries = materialize(entries.join(bitmaps, "node"))
    hamming_distance = expr(
        " + ".join(
            f"bit_count(own.parities[{n}] ^ other.parities[{n}])"
            for n in range(PARITY_WORDS)
        )
    )
    max_distance = (
        expr("own.size + other.size")
        * (1 - similarity.threshold)
        / (1 + similarity.threshold)
    )
    is_candidate = expr("""own.token = other.token AND own.component != other.component
        AND own.size <= other.reach AND other.size <= own.reach
        AND (NOT other.is_pivot OR own.node < other.node)""")
    passes_bitmap_filter = hamming_distance <= max_distance + _ROUNDING_SLACK
    pairs = (
        entries.where("is_pivot")
        .alias("own")
        .join(entries.alias("other"), is_candidate & passes_bitmap_filter)
    )
    return materialize(
        pairs.select(
            col("other.node").alias("node"), col("own.node").alias("pivot")
        ).distinct()
    )
