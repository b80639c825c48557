"""Mix corpus sources according to target weights, with exact word budgets.

Each document gets a hash-based sampling key. A source is repeated for as many full epochs as fit its budget, then
sampled in key order until the cumulative word count reaches the budget. This gives one cutoff per source, so
documents are only compared against the cutoff and their texts are never sorted.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    explode,
    expr,
    get,
    least,
    lit,
    regexp_count,
    sequence,
    split,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from starmart.llm.corpus import packed, unpack_rows, text_or_empty
from starmart.llm.prefix_sums import with_prefix_sums
from starmart.llm.repeats import salt_repeated_keys
from starmart.operators.joins import join_null_safe
from starmart.operators.numbering import build_dimension
from starmart.scratch import materialize

_SPACE = r"[\x20\x09-\x0D]"
_NON_SPACE = r"[^\x20\x09-\x0D]"


@dataclass(frozen=True)
class MixtureConfig:
    """Mixture settings: target `total_share` times the corpus word count, with at most `max_epochs` per source."""

    total_share: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0


def word_count() -> Column:
    """Count the words in the text, delimited by ASCII whitespace."""
    return regexp_count(text_or_empty(), lit(f"{_NON_SPACE}++")).cast("long")


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return `source` and `weight`, assigning `cycle` round-robin to sources in code point order, nulls last."""
    weight = get(
        lit([float(value) for value in cycle]),
        ((col("place") - 1) % len(cycle)).cast("int"),
    )
    return build_dimension(docs, "source", "place").select(
        "source", weight.alias("weight")
    )


def plan_mixture(
    docs: DataFrame,
    weights: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    size: Column | None = None,
) -> DataFrame:
    """Add each row's `size`, its source's `source_size` and `target`, and the amount to sample, `taken`.

    Sizes are word counts unless `size` supplies another measure, such as token counts; nulls count as 0. The total
    is allocated by `weights` (`source`, `weight`), and any shortfall from a source capped at `max_epochs` is
    redistributed to the others. Each source's `taken` sums to its rounded target. Null is treated as a regular
    source, and sources without a positive weight get nothing. Duplicate rows are sampled together in the small
    groups created by `salt_repeated_keys`: if the cutoff falls on such a group, its rows split the remaining budget
    equally, rounded down. The result is independent of the input partitioning.
    """
    size = zeroifnull(word_count() if size is None else size).cast("long")
    sampling_key = xxhash64(lit(config.seed), "doc_id", "text")
    salted = salt_repeated_keys(
        packed(
            docs, "doc_id", "source", size.alias("size"), sampling_key.alias("draw")
        ),
        "draw",
    )
    key_sizes = materialize(
        salted.groupBy("source", "draw").agg(
            F.sum("size").alias("size"), count("*").alias("rows")
        )
    )
    targets = _compute_source_targets(
        key_sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
        weights,
        config,
    )

    partial_epoch_size = (
        when(col("draw") < col("last_draw"), col("size"))
        .when(col("draw") == col("last_draw"), col("last_size"))
        .otherwise(0)
    )
    planned = join_null_safe(
        salted, _compute_sampling_cutoffs(key_sizes, targets), ["source"]
    )
    sampled_size = col("epochs") * col("size") + partial_epoch_size
    return unpack_rows(
        planned.withColumn("taken", sampled_size),
        "size",
        "source_size",
        "target",
        "taken",
    )


def mix_documents(
    docs: DataFrame, weights: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Apply `plan_mixture` by word count, emitting each row once per zero-based `epoch` in which it is sampled.

    The one document per source that crosses the budget is truncated after the last word that fits, and has
    `truncated` set. Documents without words contribute nothing and are dropped.
    """
    planned = plan_mixture(packed(docs, "doc_id", "text", "source"), weights, config)
    epochs = when(
        col("taken") > 0, sequence(lit(0), expr("(taken - 1) div size").cast("int"))
    )
    exploded = planned.withColumn("epoch", explode(epochs))
    remaining_words = col("taken") - col("epoch") * col("size")
    is_truncated = remaining_words < col("size")
    spaced_words = split("text", f"(?<={_NON_SPACE})(?={_SPACE})")
    text = when(
        is_truncated,
        array_join(F.slice(spaced_words, 1, remaining_words.cast("int")), ""),
    ).otherwise(col("text"))
    mixed = exploded.withColumns(
        {"row": col("row").withField("text", text), "truncated": is_truncated}
    )
    return unpack_rows(mixed, "epoch", "truncated")


def _compute_source_targets(
    source_sizes: DataFrame, weights: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Add each source's `target` by water-filling: raise the size per unit weight until no new source is capped."""
    weights = (
        weights.where("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = materialize(
        join_null_safe(source_sizes, weights, ["source"], "left").fillna(
            {"weight": 0.0}
        )
    )
    limit = col("source_size") * float(config.max_epochs)
    weight = col("weight")

    scale = 0.0
    while True:
        is_capped = weight * scale >= limit
        remaining_budget = F.sum("source_size") * config.total_share - F.sum(
            when(is_capped, limit).otherwise(0)
        )
        next_scale = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale * (1 + 1e-12):
            return sources.select(
                "source", "source_size", least(weight * scale, limit).alias("target")
            )
        scale = next_scale


def _compute_sampling_cutoffs(key_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each source's full `epochs`, partial-epoch cutoff key `last_draw`, and per-row `last_size` at that key."""
    budgets = targets.withColumn("budget", F.round("target").cast("long")).selectExpr(
        "*",
        "budget div greatest(source_size, 1) AS epochs",
        "budget % greatest(source_size, 1) AS rest",
    )
    running_totals = with_prefix_sums(key_sizes, "source", ["draw"], "size")
    boundary_rows = join_null_safe(running_totals, budgets, ["source"]).where(
        "before <= rest AND rest < before + size"
    )
    cutoffs = boundary_rows.selectExpr(
        "source", "draw AS last_draw", "(rest - before) div rows AS last_size"
    )
    return materialize(join_null_safe(budgets, cutoffs, ["source"], "left"))
