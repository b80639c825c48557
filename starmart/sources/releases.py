"""Publish changes to multiple Parquet tables atomically.

Every write goes to a new directory, `<root>/<table>/_writes/write=<id>/`. A release is a small JSON manifest in
`<root>/_releases/` that lists each table's paths, and readers use the latest one. Parquet readers skip names
that start with an underscore, so reading `<root>/<table>` directly finds no data and cannot mix versions.

A job that fails before publishing leaves the tables unchanged. Data is never overwritten, and a run deletes only
the working tables it wrote itself. Only one writer is supported at a time: publishing fails if another job has
published a release in the meantime.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator
from dataclasses import asdict, dataclass, field
from pathlib import PurePosixPath
from posixpath import dirname

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, substring_index
from pyspark.sql.types import StructType

from starmart.sources.folders import Folder
from starmart.sources.tables import empty_table

# Maximum partition directories per write for a table bucketed by an integer column, regardless of its cardinality.
NUM_BUCKETS = 64
BUCKET_COLUMN = "bucket"

_WRITES_FOLDER = "_writes"
_VISIBLE_FILES_GLOB = "[^_.]*"
_WORKING_TABLES_KEY = "working_tables"

# Callbacks that delete the working tables written by this run, keyed by write directory name.
_write_cleanup_callbacks: dict[str, Callable[[], None]] = {}


def bucket_id(column: str) -> Column:
    """Return the bucket ID of each row in a table bucketed by `column`."""
    return pmod(column, lit(NUM_BUCKETS)).cast("int")


@dataclass
class StoredTable:
    """A table's storage metadata. `paths` are directories or files, relative to its `_writes` directory."""

    schema: str
    bucket_by: str | None = None
    sort_by: list[str] = field(default_factory=list)
    options: dict[str, str] = field(default_factory=dict)
    paths: list[str] = field(default_factory=list)

    @property
    def columns(self) -> StructType:
        return StructType.fromJson(json.loads(self.schema))

    @property
    def writes(self) -> set[str]:
        return {path.split("/")[0] for path in self.paths}


@dataclass
class Release:
    """A snapshot of the tables under `root` as of release `number`, plus any unpublished changes."""

    spark: SparkSession
    root: str
    number: int = 0
    tables: dict[str, StoredTable] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    @classmethod
    def latest(cls, spark: SparkSession, root: str) -> "Release":
        """Load the latest published release, or return an empty release numbered 0 if there is none."""
        empty_release = cls(spark, str(root))

        def is_unpublished(number: int) -> bool:
            return not empty_release._index.has(_file_name(number))

        # Release numbers are contiguous, so exponential search finds the latest without listing every manifest.
        upper_bound = 1
        while not is_unpublished(upper_bound):
            upper_bound *= 2
        number = bisect_left(range(1, upper_bound), True, key=is_unpublished)
        return (
            empty_release._read(_file_name(number), number) if number else empty_release
        )

    def table(self, name: str) -> DataFrame:
        return self.table_with_buckets(name).select(*self.tables[name].columns.names)

    def table_with_buckets(self, name: str) -> DataFrame:
        """Read a table with its `BUCKET_COLUMN`, if it has one. Joining on that column allows partition pruning."""
        if name not in self.tables:
            raise LookupError(f"No table {name} has been published under {self.root}")
        return self._scan(name, self.tables[name].paths)

    def create(self, name: str, schema: StructType | str, **layout) -> None:
        """Create an empty table if it does not exist. See `replace` for the `layout` options."""
        if name not in self.tables:
            struct_type = (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
            self.tables[name] = StoredTable(struct_type.json(), **layout)

    def replace(self, name: str, df: DataFrame, **layout) -> None:
        """Replace a table's contents with `df`. Later appends reuse its `bucket_by`, `sort_by` and writer `options`."""
        metadata = StoredTable(df.schema.json(), **layout)
        metadata.paths = self._write(name, metadata, df)
        self.tables[name] = metadata

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table. Column names and types must match the table schema."""
        metadata = self.tables[name]
        if dict(df.dtypes) != {
            column.name: column.dataType.simpleString() for column in metadata.columns
        }:
            raise ValueError(
                f"{name} holds {metadata.columns.simpleString()}, not {df.schema.simpleString()}"
            )
        metadata.paths += self._write(name, metadata, df)

    def working_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write `df` to an intermediate table that is saved in drafts but never published, and read it back.

        If the table was restored from a draft, `df` is not recomputed.
        """
        if name not in self.tables:
            write_dir = _new_write_folder_name()
            target = self._writes(name).child(write_dir)
            _write_cleanup_callbacks[write_dir] = target.reserve()
            df.write.parquet(target.path)
            self.tables[name] = StoredTable(df.schema.json(), paths=[write_dir])
            self.notes.setdefault(_WORKING_TABLES_KEY, []).append(name)
        return self.table(name)

    def take_out_files(
        self, name: str, filter_rows: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Remove files with rows matched by `filter_rows` from the table metadata and return all rows in those files.

        This is a copy-on-write step: the caller appends the rows to retain. Other files are unaffected.
        """
        metadata, matched_files = self.tables[name], set()
        if metadata.paths:
            relative_path = substring_index(
                "_metadata.file_path", f"/{_WRITES_FOLDER}/", -1
            )
            matched_df = filter_rows(
                self.table(name).withColumn("_file", relative_path)
            )
            matched_files = {
                file for (file,) in matched_df.select("_file").distinct().collect()
            }
        affected_dirs = {dirname(file) for file in matched_files}.intersection(
            metadata.paths
        )
        listed_files = {
            f"{folder}/{file}"
            for folder in affected_dirs
            for file in self._writes(name).child(folder).names(_VISIBLE_FILES_GLOB)
        }
        metadata.paths = sorted(
            listed_files.union(metadata.paths) - affected_dirs - matched_files
        )
        return self._scan(name, matched_files).select(*metadata.columns.names)

    def publish(self) -> "Release":
        """Commit all changes atomically. Working tables from earlier runs are not deleted; see `unused_paths`."""
        working_dirs = {
            write_dir
            for name in self.notes.pop(_WORKING_TABLES_KEY, [])
            for write_dir in self.tables.pop(name).writes
        }
        self._index.write_new_text(_file_name(self.number + 1), self._as_json())
        self.number += 1
        for write_dir in working_dirs & _write_cleanup_callbacks.keys():
            _write_cleanup_callbacks.pop(write_dir)()
        return self

    def save_draft(self) -> None:
        """Save unpublished changes as a draft that a later run can resume. Drafts are not visible to readers."""
        self._index.write_new_text(
            _file_name(self.number + 1, f".draft-{uuid.uuid4().hex}"), self._as_json()
        )

    def drafts(self) -> list["Release"]:
        """Return the drafts saved by runs that started from this release."""
        return [
            self._read(name, self.number)
            for name in self._index.names(_file_name(self.number + 1, ".draft-*"))
        ]

    def unused_paths(self) -> list[str]:
        """Return the paths not referenced by this release or its drafts. They can be deleted between jobs."""
        unreferenced_paths = []
        releases = [self, *self.drafts()]
        for name in Folder(self.spark, self.root).names(_VISIBLE_FILES_GLOB):
            referenced_paths = {
                path
                for release in releases
                if name in release.tables
                for path in release.tables[name].paths
            }
            unreferenced_paths += _find_unreferenced_paths(
                self._writes(name), referenced_paths
            )
        return unreferenced_paths

    @property
    def _index(self) -> Folder:
        return Folder(self.spark, self.root).child("_releases")

    def _writes(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.root}/{name}/{_WRITES_FOLDER}")

    def _scan(self, name: str, paths: Collection[str]) -> DataFrame:
        metadata = self.tables[name]
        base_path = self._writes(name).path
        schema = (
            metadata.columns.add(BUCKET_COLUMN, "integer")
            if metadata.bucket_by
            else metadata.columns
        )
        if not paths:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(schema.add("write", "string")).option(
            "basePath", base_path
        )
        df = reader.parquet(*(f"{base_path}/{path}" for path in sorted(paths))).drop(
            "write"
        )
        # This predicate is always true, but lets Spark derive a partition filter from an equality on `bucket_by`.
        return (
            df.where(col(BUCKET_COLUMN).eqNullSafe(bucket_id(metadata.bucket_by)))
            if metadata.bucket_by
            else df
        )

    def _write(self, name: str, metadata: StoredTable, df: DataFrame) -> list[str]:
        write_dir = _new_write_folder_name()
        partition_by = [BUCKET_COLUMN] if metadata.bucket_by else []
        target = self._writes(name).child(write_dir)
        if partition_by:
            df = df.withColumn(BUCKET_COLUMN, bucket_id(metadata.bucket_by))
        if metadata.sort_by:
            df = df.sortWithinPartitions(*partition_by, *metadata.sort_by)
        df.write.options(**metadata.options).parquet(
            target.path, partitionBy=partition_by or None
        )
        return (
            [f"{write_dir}/{folder}" for folder in target.names("*=*")]
            if partition_by
            else [write_dir]
        )

    def _as_json(self) -> str:
        tables = {name: asdict(metadata) for name, metadata in self.tables.items()}
        return json.dumps(
            {"tables": tables, "notes": self.notes}, indent=1, sort_keys=True
        )

    def _read(self, file_name: str, number: int) -> "Release":
        manifest = json.loads(self._index.read_text(file_name))
        tables = {
            name: StoredTable(**metadata)
            for name, metadata in manifest["tables"].items()
        }
        return Release(self.spark, self.root, number, tables, manifest["notes"])


def write_table(df: DataFrame, root: str, name: str, append: bool = False) -> DataFrame:
    """Replace or append to a table under `root`, publish the change and return the full updated table."""
    release = Release.latest(df.sparkSession, root)
    if append:
        release.append(name, df)
    else:
        release.replace(name, df)
    return release.publish().table(name)


def read_published_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the latest published version of a table under `root`."""
    return Release.latest(spark, root).table(name)


def _find_unreferenced_paths(root: Folder, referenced_paths: set[str]) -> Iterator[str]:
    """Yield the topmost directories and files under `root` that contain none of the `referenced_paths`."""
    ancestor_dirs = {
        str(parent)
        for path in referenced_paths
        for parent in PurePosixPath(path).parents
    }
    queue = root.names(_VISIBLE_FILES_GLOB)
    for path in queue:
        if path in ancestor_dirs:
            queue += [
                f"{path}/{name}"
                for name in root.child(path).names(_VISIBLE_FILES_GLOB)
                if path not in referenced_paths
            ]
        elif path not in referenced_paths:
            yield root.child(path).path


def _new_write_folder_name() -> str:
    return f"write={uuid.uuid4().hex}"


def _file_name(number: int, suffix: str = "") -> str:
    return f"{number:010d}{suffix}.json"
