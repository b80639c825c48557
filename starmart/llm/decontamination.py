"""Detect benchmark items in a corpus, either verbatim or with different numbers, names and units.

Each word window (n-gram) is hashed twice: as case-insensitive text and as a template (`starmart.llm.canonical`). The
hashes are joined to the benchmark's hashes. Windows that match at the same offset form an alignment, whose template
matches count only if its slots are filled consistently: where the item repeats a value, the document must repeat
its substitute. Only DataFrame operations are used, and only windows that pass a Bloom filter are shuffled.

A window counts for every item that contains it. An item's most frequent windows, as many as cannot form a leak on
their own, are compared only with texts that match one of its remaining windows (its anchors). This prevents a short
shared question stem from causing join fan-out.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_max,
    array_min,
    array_remove,
    arrays_zip,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    exists,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from starmart.llm.canonical import canonicalise, is_slot
from starmart.llm.corpus import fingerprint, packed, unpack_rows
from starmart.llm.lookups import bloom_anti_join, bloom_semi_join, salted_lookup
from starmart.scratch import materialize

_TOKEN_COLUMNS = ("words", "template")


@dataclass(frozen=True)
class ContaminationRules:
    """Thresholds for contamination detection.

    A text leaks an item if its matching windows cover at least `conclusive_words` or `conclusive_share` of the item.
    Items shorter than a window are matched whole. Items with fewer than `min_literal_words` words, including null
    and empty ones, are too short to identify a leak. Template matches need that many literal words across the whole
    alignment, not per window, so that a plain list of numbers or names is not flagged.
    `filter_megabytes` sizes the Bloom filter and does not affect results; allow about 10 per million benchmark words.
    """

    window_words: int = 8
    min_literal_words: int = 4
    conclusive_words: int = 13
    conclusive_share: float = 0.8
    filter_megabytes: int = 16


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return `doc_id`, `contaminated` and `leaks` per row of `docs`, checked against `benchmark` (`item_id`, `text`).

    Each leak has the `item_id`, its zero-based span in the document (`first_word`, `end_word`), the number of
    `matched_words`, and `reparameterised`, which is true if a slot has a different value. Wording shared by several
    items counts for each of them. Items with the same words and template are deduplicated, keeping the smallest id.
    Null and empty texts are never contaminated.
    """
    doc_keys = materialize(
        docs.select("doc_id", fingerprint(), monotonically_increasing_id().alias("row"))
    )
    joined = salted_lookup(
        doc_keys,
        _find_contaminated_texts(docs, benchmark, rules),
        "fingerprint",
        spread_by="row",
    )
    leaks = col("leaks")
    return joined.select(
        "doc_id",
        leaks.isNotNull().alias("contaminated"),
        coalesce(leaks, array()).alias("leaks"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return the rows that `detect_contamination` does not flag, preserving all columns."""
    contaminated = _find_contaminated_texts(docs, benchmark, rules).select(
        "fingerprint", lit(True).alias("leaking")
    )
    rows = packed(docs, "doc_id", fingerprint())
    candidates = salted_lookup(
        bloom_semi_join(rows, contaminated, "fingerprint"),
        contaminated,
        "fingerprint",
        "doc_id",
    )
    false_positives = candidates.where(col("leaking").isNull())
    return unpack_rows(
        bloom_anti_join(rows, contaminated, "fingerprint")
        .select("row")
        .union(false_positives.select("row"))
    )


def _find_contaminated_texts(
    docs: DataFrame, benchmark: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Return the `fingerprint` and `leaks` of each distinct contaminated text."""
    matches = _match_windows(
        docs, _with_anchors(_build_benchmark_windows(benchmark, rules), rules), rules
    )
    n_covered = size(array_distinct(flatten(collect_list("covered"))))
    # An item with a repeated phrase also aligns with its exact copy at other offsets, where the slots appear changed.
    best_alignment = F.max(struct(size("covered").alias("size"), "reparameterised"))
    reparameterised = when(
        best_alignment["size"] == n_covered, best_alignment["reparameterised"]
    )
    item_matches = (
        _compute_alignments(matches, rules)
        .groupBy("fingerprint", "item", "needed_words")
        .agg(
            F.min(col("offset") + array_min("covered")).alias("first_word"),
            F.max(col("offset") + array_max("covered") + 1).alias("end_word"),
            n_covered.alias("matched_words"),
            reparameterised.otherwise(bool_or("reparameterised")).alias(
                "reparameterised"
            ),
        )
    )
    leak = struct(
        "item.item_id", "first_word", "end_word", "matched_words", "reparameterised"
    )
    conclusive_matches = item_matches.where("matched_words >= needed_words")
    return materialize(
        conclusive_matches.groupBy("fingerprint").agg(
            sort_array(collect_list(leak)).alias("leaks")
        )
    )


def _match_windows(
    docs: DataFrame, benchmark_windows: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Return all matching windows for each (text, item) pair with at least one matching anchor."""
    lengths = sorted(benchmark_windows.agg(collect_set("length")).first()[0]) or [
        rules.window_words
    ]
    windows = _explode_window_hashes(canonicalise(docs, fingerprint()), lengths)
    prefiltered = bloom_semi_join(
        windows, benchmark_windows, "hash", rules.filter_megabytes
    )
    doc_windows = materialize(
        prefiltered.select(
            "fingerprint", "start", "hash", _window_slice("words", max(lengths))
        ).distinct()
    )
    anchor_matches = doc_windows.join(benchmark_windows.where("anchor"), "hash")
    candidates = anchor_matches.select("fingerprint", "item").distinct()
    non_anchor_matches = candidates.join(
        benchmark_windows.where("NOT anchor"), "item"
    ).join(doc_windows, ["fingerprint", "hash"])
    return anchor_matches.unionByName(non_anchor_matches)


def _explode_window_hashes(texts: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Explode texts to one row per window `start` and `hash`, hashing words and template at each of `lengths`."""
    hashes = [
        _window_hash(token_col, length)
        for token_col in _TOKEN_COLUMNS
        for length in lengths
    ]
    starts = texts.select("*", posexplode_outer("words").alias("start", "first"))
    return starts.withColumn("hash", explode(array(*hashes)))


def _window_hash(token_col: str, length: int) -> Column:
    """Hash the window at `start`. A window that extends past the end of the text hashes as if truncated."""
    return xxhash64(
        *(get(token_col, col("start") + offset) for offset in range(length))
    )


def _window_slice(token_col: str, length: Column | int) -> Column:
    """Return the window at `start` as an array, whose hash equals `_window_hash`."""
    return F.slice(token_col, col("start") + 1, length).alias(token_col)


def _prepare_benchmark_items(
    benchmark: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Canonicalise and deduplicate items, adding `needed_words`, the minimum coverage for a leak."""
    grouped = canonicalise(benchmark, "item_id", fingerprint()).groupBy(*_TOKEN_COLUMNS)
    items = grouped.agg(F.min(struct("item_id", "fingerprint")).alias("item"))
    min_words_by_share = ceil(size("words") * rules.conclusive_share).cast("int")
    return items.withColumn(
        "needed_words", least(lit(rules.conclusive_words), min_words_by_share)
    )


def _build_benchmark_windows(
    benchmark: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Return all windows of each item, with the `hash` of the words if `verbatim` and of the template otherwise."""
    n_words = size("words")
    length = col("length")
    verbatim = col("verbatim")
    n_literal_words = n_words - size(F.filter("template", is_slot))
    windows = (
        materialize(_prepare_benchmark_items(benchmark, rules))
        .withColumn("verbatim", explode(lit([True, False])))
        .where(
            when(verbatim, n_words).otherwise(n_literal_words)
            >= rules.min_literal_words
        )
        .withColumn("length", least(n_words, lit(rules.window_words)))
        .withColumn("start", explode(sequence(lit(0), n_words - length)))
        .withColumns(
            {
                token_col: _window_slice(token_col, length)
                for token_col in _TOKEN_COLUMNS
            }
        )
        .withColumn("slots", transform("template", is_slot))
    )
    return windows.where(verbatim | array_contains("slots", True)).select(
        xxhash64(when(verbatim, col("words")).otherwise(col("template"))).alias("hash"),
        col("start").alias("item_start"),
        col("words").alias("item_words"),
        *("item", "verbatim", "length", "slots", "needed_words"),
    )


def _with_anchors(windows: DataFrame, rules: ContaminationRules) -> DataFrame:
    """Add an `anchor` flag such that every leak of an item matches at least one of its anchor windows.

    An item's windows are ranked by descending frequency, templates with few literal words first. Anchors start at
    the first window where the cumulative coverage reaches both the total and literal word thresholds for a leak.
    """
    hash_counts = windows.groupBy("hash").agg(count("*").alias("uses"))
    n_literal_words = when(col("verbatim"), col("length")).otherwise(
        size(array_remove("slots", True))
    )
    specificity = least(n_literal_words, lit(rules.min_literal_words))
    rank = struct(
        specificity.alias("telling"), (-col("uses")).alias("rarity"), "item_start"
    )
    ranked = windows.join(hash_counts, "hash").withColumn("rank", rank)
    words = ranked.select("*", posexplode("slots").alias("step", "slot"))
    position_ranks = words.groupBy(
        "item", "needed_words", col("item_start") + col("step")
    ).agg(
        F.min("rank").alias("covered_at"),
        F.min(when(col("verbatim") | ~col("slot"), col("rank"))).alias("literal_at"),
    )
    cutoff_rank = greatest(
        _nth_smallest("covered_at", col("needed_words")),
        _nth_smallest("literal_at", lit(rules.min_literal_words)),
    )
    cutoffs = (
        position_ranks.groupBy("item", "needed_words")
        .agg(cutoff_rank.alias("first_anchor"))
        .drop("needed_words")
    )
    flagged = ranked.join(cutoffs, "item").withColumn(
        "anchor", col("rank") >= col("first_anchor")
    )
    return materialize(flagged.drop("rank", "first_anchor"))


def _nth_smallest(column: str, n: Column) -> Column:
    """Return an aggregate for the `n`th smallest value (one-based), ignoring nulls."""
    return get(sort_array(collect_list(column)), greatest(n - 1, lit(0)))


def _compute_alignments(matches: DataFrame, rules: ContaminationRules) -> DataFrame:
    """Return the `covered` item positions per text, item and `offset`, validating slots and literal word counts."""
    aligned = matches.select(
        "fingerprint",
        "item",
        "needed_words",
        "item_start",
        "verbatim",
        (col("start") - col("item_start")).alias("offset"),
        posexplode(arrays_zip("item_words", "words", "slots")).alias("step", "pair"),
    ).where(col("pair.item_words").isNotNull())
    position = col("item_start") + col("step")
    alignments = aligned.groupBy("fingerprint", "item", "needed_words", "offset").agg(
        collect_set(position).alias("as_template"),
        collect_set(when(col("verbatim"), position)).alias("word_for_word"),
        collect_set(when(~col("pair.slots"), position)).alias("real_words"),
        collect_set(when(col("pair.slots"), col("pair"))).alias("fillings"),
    )
    slots_consistent = size("fillings") == size(array_distinct("fillings.item_words"))
    slots_changed = exists(
        "fillings", lambda binding: binding["item_words"] != binding["words"]
    )
    is_template_match = slots_consistent & (
        size("real_words") >= rules.min_literal_words
    )
    covered = when(is_template_match, col("as_template")).otherwise(
        col("word_for_word")
    )
    validated = alignments.withColumns(
        {"covered": covered, "reparameterised": is_template_match & slots_changed}
    )
    return validated.where(size("covered") > 0)
