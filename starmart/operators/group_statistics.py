"""Model statistics aggregated over grouping sets at several levels of granularity.

A model built from these sums trains in a single pass and scores with lookups. With integer sums it is also
deterministic regardless of partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, grouping, lit, min_by, struct

from starmart.operators.aggregates import distinct_members, group_sum
from starmart.operators.joins import join_null_safe
from starmart.scratch import materialize

GroupingSet = tuple[str, ...]


class GroupStatistics:
    """Per-group statistics at each level, where a level is a tuple of feature columns and () is the grand total."""

    def __init__(
        self,
        table: DataFrame,
        levels: Sequence[GroupingSet],
        stat_columns: Sequence[str],
    ):
        self.table = materialize(table)
        self.levels = levels
        self.figures = stat_columns
        self.overall = self._groups(()).first()

    @classmethod
    def of_sums(
        cls, df: DataFrame, levels: Sequence[GroupingSet], **measures: Column | str
    ) -> "GroupStatistics":
        """Sum each named measure per group. `overall` is None if `df` is empty."""
        return cls(
            _sum_by_grouping_sets(df, levels, (), measures), levels, list(measures)
        )

    @classmethod
    def of_votes(
        cls, df: DataFrame, levels: Sequence[GroupingSet], target: str
    ) -> "GroupStatistics":
        """Compute the mode of `target` (`winner`), its frequency (`votes`) and the row count (`rows`) per group.

        Ties go to the smallest value.
        """
        counts = _sum_by_grouping_sets(df, levels, (target,), {"votes": lit(1)})
        modes = counts.groupBy("level", *_get_grouping_columns(levels)).agg(
            min_by(target, struct(-col("votes"), target)).alias("winner"),
            F.max("votes").alias("votes"),
            F.sum("votes").alias("rows"),
        )
        return cls(modes, levels, ["winner", "votes", "rows"])

    def attach(self, df: DataFrame) -> tuple[DataFrame, list[Column]]:
        """Join each row to its group's statistics at every level. `df` is read twice, so it should be materialized.

        The levels are joined to the distinct feature combinations first, so `df` itself is joined only once.
        Returns the enriched DataFrame and one statistics struct per level, null for null or unseen feature values.
        """
        features = _get_grouping_columns(self.levels)
        level_columns = [f"level_{index}" for index in range(len(self.levels))]
        combinations = distinct_members(df, features)
        for name, level in zip(level_columns, self.levels):
            level_stats = self._groups(level).select(
                *level, struct(*self.figures).alias(name)
            )
            combinations = combinations.join(level_stats, list(level), "left")
        return join_null_safe(df, materialize(combinations), features), [
            col(name) for name in level_columns
        ]

    def _groups(self, level: GroupingSet) -> DataFrame:
        grouping_mask = "".join(
            "0" if feature in level else "1"
            for feature in _get_grouping_columns(self.levels)
        )
        return self.table.where(col("level") == grouping_mask)


def _get_grouping_columns(levels: Sequence[GroupingSet]) -> list[str]:
    return sorted({feature for level in levels for feature in level})


def _sum_by_grouping_sets(
    df: DataFrame,
    levels: Sequence[GroupingSet],
    common_keys: GroupingSet,
    measures: dict,
) -> DataFrame:
    # Pre-aggregate at the finest grain so that subtotals, not input rows, are replicated per grouping set.
    features = _get_grouping_columns(levels)
    subtotals = group_sum(df, [*features, *common_keys], **measures)
    grouped = subtotals.groupingSets(
        [[*level, *common_keys] for level in ((), *levels)], *features, *common_keys
    )
    level = concat_ws("", *map(grouping, features)).alias("level")
    return grouped.agg(level, *(F.sum(name).alias(name) for name in measures))
