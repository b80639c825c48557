"""Read access to the warehouse star schema: one fact table and five dimension tables."""

from collections.abc import Callable, Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession

from starmart.operators.aggregates import group_sum
from starmart.operators.joins import join_star
from starmart.operators.labels import normalize_labels
from starmart.operators.pay import add_derived_columns
from starmart.operators.skew import HotKeys
from starmart.schema import (
    DIMENSIONS,
    FACT_BASE_COLUMNS,
    FACT_TABLE,
    STAR_TABLES,
    Dimension,
    to_ddl,
)
from starmart.sources.releases import BUCKET_COLUMN, Release, bucket_id
from starmart.sources.tables import read_table

# Maps each star schema table to its name in a data folder.
FOLDER_NAMES = {
    FACT_TABLE: "wh_fact",
    **{dimension.table: f"wh_{dimension.name}" for dimension in DIMENSIONS},
}
# Release metadata key for the hot employee keys of a fact table that may contain duplicates.
HOT_EMPLOYEES_KEY = "hot_employees"


class Star:
    """A star schema of six tables, each loaded lazily by `table(name)`.

    Only the uniqueness of dimension ids is assumed. Foreign keys may be null or unmatched, fact rows may be
    duplicated, and the same dimension value may appear under several ids.
    """

    def __init__(
        self, table: Callable[[str], DataFrame], release: Release | None = None
    ):
        self.table = cache(table)
        self._release = release

    @classmethod
    def of(cls, tables: Mapping[str, DataFrame]) -> "Star":
        """Create a star from DataFrames keyed by table name (`fact_payroll`, `dim_agency`, etc.)."""
        return cls(tables.__getitem__)

    @classmethod
    def stored_in(cls, release: Release) -> "Star":
        """Create a star backed by the tables of a release."""
        return cls(release.table, release)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Star":
        """Open the latest release in `folder`, falling back to the `wh_` tables of a data folder."""
        release = Release.latest(spark, folder)
        if release.number:
            return cls.stored_in(release)

        def load_table(name: str) -> DataFrame:
            if name == FACT_TABLE:
                return add_derived_columns(
                    read_table(
                        spark, folder, FOLDER_NAMES[name], to_ddl(FACT_BASE_COLUMNS)
                    )
                )
            return read_table(
                spark, folder, FOLDER_NAMES[name], to_ddl(STAR_TABLES[name])
            )

        return cls(load_table)

    @property
    def fact(self) -> DataFrame:
        return self.table(FACT_TABLE)

    @property
    def fact_with_buckets(self) -> DataFrame:
        """The fact table with `BUCKET_COLUMN`, derived from `time_id`. A stored warehouse is partitioned by it."""
        if self._release:
            return self._release.table_with_buckets(FACT_TABLE)
        return self.fact.withColumn(BUCKET_COLUMN, bucket_id("time_id"))

    @property
    def hot_employees(self) -> HotKeys | None:
        """The skewed employee keys that joins must salt, as recorded when the fact was written; None if unknown."""
        return self._release.notes.get(HOT_EMPLOYEES_KEY, []) if self._release else None

    def members(self, dimension: Dimension) -> DataFrame:
        """Return a dimension's ids and values as stored, without normalization."""
        return self.table(dimension.table)

    def labels(self, dimension: Dimension) -> DataFrame:
        """Return a dimension's ids and report labels. Several ids can share a label."""
        if dimension.label in (None, *dimension.keys):
            return self.members(dimension)
        return normalize_labels(
            self.members(dimension), {dimension.keys[0]: dimension.label}
        )

    def with_labels(
        self, df: DataFrame, dimensions: Sequence[Dimension], how: str = "inner"
    ) -> DataFrame:
        """Join the dimensions' labels by id. Unmatched rows are dropped unless `how` is 'left'."""
        return join_star(
            df, {dimension.id: self.labels(dimension) for dimension in dimensions}, how
        )

    def member_sums(
        self,
        dimensions: Sequence[Dimension],
        by: Sequence[Column | str] = (),
        how: str = "inner",
        **measures: Column | str,
    ) -> DataFrame:
        """Sum fact measures grouped by the dimension ids and `by`, then join labels using `with_labels`.

        Aggregating before the join lets the fact scan group by integer keys, and the joins process only one
        row per group, regardless of the number of fact rows.
        """
        sums = group_sum(
            self.fact, [*(dimension.id for dimension in dimensions), *by], **measures
        )
        return self.with_labels(sums, dimensions, how)

    def totals(
        self,
        dimensions: Sequence[Dimension],
        how: str = "inner",
        **measures: Column | str,
    ) -> DataFrame:
        """Sum fact measures grouped by the dimensions' labels."""
        sums = self.member_sums(dimensions, how=how, **measures)
        return group_sum(sums, [dimension.label for dimension in dimensions], *measures)

    def with_fact(self, fact: DataFrame) -> "Star":
        """Return a star with the same dimensions and another fact table, such as a filtered or pre-aggregated one."""
        return Star(lambda name: fact if name == FACT_TABLE else self.table(name))
