"""Tests for versioned releases, scratch tables and JDBC storage."""

from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, raise_error, when

from starmart import scratch
from starmart.session import run_concurrently, temporary_settings
from starmart.sources.database import SETTINGS_PREFIX, Database, open_database
from starmart.sources.releases import Release, write_table
from tests.made_up import make_dataframe
from tests.support import assert_same_rows, rows


def local_path(uri):
    return Path(urlparse(uri).path)


def test_publish_is_atomic_with_snapshot_isolation(spark, tmp_path):
    writer = Release.latest(spark, tmp_path)
    writer.replace("a", spark.range(1))
    writer.replace("b", spark.range(1))
    old_snapshot = Release.latest(spark, writer.publish().root)
    writer.replace("a", spark.range(2))
    writer.append("b", spark.range(2))
    assert [Release.latest(spark, tmp_path).table(name).count() for name in "ab"] == [
        1,
        1,
    ]
    writer.publish()
    assert [Release.latest(spark, tmp_path).table(name).count() for name in "ab"] == [
        2,
        3,
    ]
    assert [old_snapshot.table(name).count() for name in "ab"] == [1, 1]


def test_latest_returns_most_recent_release(spark, tmp_path):
    writer = Release.latest(spark, tmp_path)
    for version in range(1, 19):
        writer.publish()
        assert Release.latest(spark, tmp_path).number == version


def test_stale_writer_cannot_publish(spark, tmp_path):
    stale_writer = Release.latest(spark, tmp_path)
    Release.latest(spark, tmp_path).publish()
    with pytest.raises(FileExistsError):
        stale_writer.publish()


def test_files_removed_from_release_are_listed_as_unused_but_not_deleted(
    spark, tmp_path
):
    release = Release.latest(spark, tmp_path / "with space")
    df = spark.range(0, 8, numPartitions=2).selectExpr("nullif(id % 2, 0) AS k", "id")
    release.replace("t", df, bucket_by="k")
    files = set(tmp_path.rglob("*.parquet"))
    removed_dfs = [
        release.take_out_files("t", lambda table_df: table_df.where(predicate))
        for predicate in ("id = 1", "k IS NULL", "id = 99")
    ]
    assert [
        sorted(row.id for row in removed_df.collect()) for removed_df in removed_dfs
    ] == [[1, 3], [0, 2, 4, 6], []]
    assert_same_rows(release.publish().table("t"), [(1, 5), (1, 7)])
    unused_dir, unused_file = map(Path, release.unused_paths())
    assert (unused_dir.name, unused_file.parent.name) == (
        "bucket=__HIVE_DEFAULT_PARTITION__",
        "bucket=1",
    )
    assert set(tmp_path.rglob("*.parquet")) == files


def test_direct_parquet_read_cannot_mix_table_versions(spark, tmp_path):
    for _ in range(2):
        assert write_table(spark.range(3), str(tmp_path), "t").count() == 3
    for options in ({}, {"recursiveFileLookup": True}):
        with pytest.raises(AnalysisException, match="UNABLE_TO_INFER_SCHEMA"):
            spark.read.options(**options).parquet(str(tmp_path / "t"))


def test_append_rejects_schema_mismatch(spark, tmp_path):
    release = Release.latest(spark, tmp_path)
    release.create("t", "id int")
    with pytest.raises(ValueError, match="holds"):
        release.append("t", spark.range(1))


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        (inner_df,) = run_concurrently(spark, lambda: scratch.materialize(outer_df))
        inner_file = local_path(inner_df.inputFiles()[0])
        assert inner_file.is_relative_to(local_path(scratch.get_checkpoint_dir(spark)))
    assert not inner_file.exists() and outer_df.count() == 3


def test_materialize_with_cleanup_removes_intermediate_tables(spark):
    intermediate_dfs = []

    def compute():
        intermediate_dfs.append(scratch.materialize(spark.range(3)))
        return intermediate_dfs[0].where("id > 0")

    assert scratch.materialize_with_cleanup(spark, compute).count() == 2
    assert not local_path(intermediate_dfs[0].inputFiles()[0]).exists()


def test_connection_arguments_override_session_settings(spark):
    # These are dummy credentials.
    settings = {
        "url": "jdbc:none",
        "user": "ada",
        "password": "made up",
        "connections": "3",
    }
    with temporary_settings(
        spark, {SETTINGS_PREFIX + name: value for name, value in settings.items()}
    ):
        with open_database(spark, properties={"user": "jo"}) as db:
            assert db == Database(
                spark, "jdbc:none", {"user": "jo", "password": "made up"}, 3
            )


def test_cluster_requires_checkpoint_dir_and_database_url():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(cluster_session)
    with pytest.raises(ValueError, match="database address"), open_database(
        cluster_session
    ):
        pass
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert scratch.get_checkpoint_dir(cluster_session) == "hdfs:///shared"


@pytest.fixture
def database(spark):
    with open_database(spark) as embedded_db:
        yield embedded_db


def list_user_tables(database):
    tables = database.read_jdbc(
        "SELECT tablename FROM sys.systables WHERE tabletype = 'T'"
    )
    return sorted(name for (name,) in rows(tables))


@pytest.mark.parametrize("split_by", [None, "id"])
def test_jdbc_round_trip_preserves_values_with_and_without_partitioning(
    spark, database, split_by
):
    data = [
        (None, None, None, None),
        (2**63 - 1, " Été 😀 ", Decimal("9999999999999999.99"), date(1677, 9, 22)),
    ]
    data += [
        (-(2**63), "x" * 40_000, Decimal("-0.01"), date(2011, 12, 30)),
        *[(5, "", Decimal(0), None)] * 3,
    ]
    database.replace_tables(
        {
            "t": make_dataframe(
                spark, "id bigint, name string, pay decimal(18,2), day date", data
            )
        }
    )
    assert_same_rows(database.read_jdbc("SELECT * FROM t", split_by), data)


def test_failed_load_leaves_all_tables_unchanged(spark, database):
    database.replace_tables({"a": spark.range(1), "b": spark.range(1)})
    failing_df = spark.range(5).select(
        when(col("id") < 4, col("id")).otherwise(raise_error("made up")).alias("id")
    )
    with pytest.raises(Exception, match="made up"):
        database.replace_tables({"a": spark.range(5), "b": failing_df})
    assert list_user_tables(database) == ["A", "B"]
    assert rows(database.read_jdbc("SELECT * FROM a UNION ALL SELECT * FROM b")) == [
        (0,),
        (0,),
    ]


def test_load_recovers_from_duplicate_inserts_on_retry(spark, database, monkeypatch):
    original_write = Database.write_jdbc

    def write_duplicates_once(self, df, table, mode):
        monkeypatch.undo()
        original_write(self, df.union(df), table, mode)

    monkeypatch.setattr(Database, "write_jdbc", write_duplicates_once)
    database.replace_tables({"a": spark.range(3)})
    assert database.read_jdbc("SELECT * FROM a").count() == 3


def test_loading_and_indexing_can_be_rerun(spark, database):
    for n_rows in (3, 2):
        database.replace_tables({"a": spark.range(n_rows)})
        database.create_indexes("a", ["id"])
        database.create_indexes("a", ["id"])
        assert database.indexed_columns("a") == {"id"}
        assert database.read_jdbc("SELECT * FROM a").count() == n_rows
