"""Fuzzy matching of strings at edit distance 1, without pairwise comparisons."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from starmart.functions.digests import digest
from starmart.scratch import materialize


def find_single_edit_edges(
    df: DataFrame, id_column: str, text_column: str, blocking_keys: Sequence[str] = ()
) -> DataFrame:
    """Return edges (`src`, `dst`) that connect exactly the rows in a block whose strings are at edit distance 1.

    An edit inserts, deletes or substitutes one code point. Strings must be distinct within a block, and the
    blocking keys must not be null. `df` is read twice, so it should be materialized.

    Each string generates the patterns `prefix ? suffix` that it matches, with the wildcard on each character
    and at each insertion point. Two strings are one edit apart if and only if they share a pattern. All rows
    with a pattern therefore match each other, and an edge from each to the smallest id connects them. A
    pattern has at most one row per Unicode character, regardless of block size.
    """
    segments = _pieces(df, id_column, text_column, blocking_keys)
    # A segment can only contain the edit if another string shares its prefix and suffix. This prunes nearly all.
    shared_contexts = materialize(
        segments.groupBy("high", "low").count().where("count > 1")
    )
    candidates = segments.join(shared_contexts, ["high", "low"], "semi")
    positions = candidates.withColumn("place", expr("explode(sequence(0, places - 1))"))
    remaining_text = expr(
        "concat(left(piece, place), substr(piece, place + covers + 1))"
    )
    patterns = positions.select("src", *digest("high", "low", "place", remaining_text))
    min_id = F.min("src").over(Window.partitionBy("high", "low"))
    return patterns.select("src", min_id.alias("dst")).where("src != dst").distinct()


def _pieces(
    df: DataFrame, id_column: str, text_column: str, blocking_keys: Sequence[str]
) -> DataFrame:
    """Split each string into segments, two or on the order of sqrt(length), once per wildcard type.

    `covers` is the wildcard's width (1 on a character, 0 at an insertion point), and `places` is its number of
    positions in the segment (`piece`). The blocking keys and the text around the segment are hashed into a
    128-bit digest (`high`, `low`), so even strings of thousands of characters are compared in full without
    being copied once per character.
    """
    texts = df.select(
        col(id_column).alias("src"),
        *blocking_keys,
        col(text_column).alias("text"),
        expr("explode(array(0, 1)) AS covers")
    )
    segments = (
        texts.withColumn("all_places", expr("length(text) + 1 - covers"))
        .where("all_places > 0")
        .withColumn(
            "step", expr("int(ceil(least(all_places / 2, 2 * sqrt(all_places))))")
        )
        .withColumn("start", expr("explode(sequence(0, all_places - 1, step))"))
        .withColumn("places", expr("least(step, all_places - start)"))
    )
    prefix = expr("left(text, start)")
    suffix = expr("substr(text, start + places + covers)")
    segment = expr("substr(text, start + 1, places - 1 + covers)")
    return segments.select(
        "src",
        "covers",
        "places",
        segment.alias("piece"),
        *digest(*blocking_keys, "all_places", prefix, suffix)
    )
