"""Test versioned tables and the shared workspace directory."""

import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, monotonically_increasing_id, spark_partition_id

from reelstats import workspace
from reelstats.operators.iteration import iterate_until_converged
from reelstats.sources.results import store
from reelstats.sources.versioned import AppendTable, KeyedTable, SnapshotTable
from tests.support import assert_rows, get_executed_plan

SCHEMA = "key int, value int"


def test_keyed_table_applies_upserts_and_deletes_and_reads_compacted_versions(
    spark, tmp_path
):
    rng, expected = random.Random(3), {}
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    for version in range(12):
        changes = {key: None for key in expected if rng.random() < 0.3}
        changes |= dict.fromkeys(rng.sample(range(12), 4), version)
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        changes_df = spark.createDataFrame(list(changes.items()), SCHEMA)
        table.upsert(changes_df, version, is_deletion=col("value").isNull())
        assert_rows(table.read(), expected.items())
    scanned_dirs = {Path(name).parent.name for name in table.read().inputFiles()}
    assert scanned_dirs == {"version=7", "version=11"}
    obsolete_dirs = [Path(name).name for name in table.obsolete_folders()]
    assert obsolete_dirs == [
        f"version={version}" for version in (0, 1, 2, 3, 4, 5, 6, 8)
    ]


def test_writer_expires_its_own_superseded_versions_only(spark, tmp_path):
    def write_versions(table, versions):
        for version in versions:
            table.upsert(spark.sql(f"SELECT {version} AS key, 0 AS value"), version)

    write_versions(KeyedTable(spark, str(tmp_path), SCHEMA, ["key"]), [0])
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.retained_versions = 1
    write_versions(table, range(1, 7))
    assert {path.name for path in tmp_path.iterdir()} == {
        f"version={n}" for n in (0, 3, 5, 6)
    }
    assert table.read().count() == 7 and table.read(5).count() == 6


def test_append_table_uses_single_scan_and_skips_uncommitted_versions(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    for version in range(3):
        table.append(spark.sql(f"SELECT {version} AS key, 0 AS value"), version)
    (tmp_path / "version=2/_COMPLETE").unlink()
    assert_rows(table.read(), [(0, 0), (1, 0)])
    assert "(1 paths)" in get_executed_plan(table.read())


def test_committed_version_is_never_overwritten(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), SCHEMA)
    assert_rows(table.read(), [])
    for value in (1, 2):
        table.publish(spark.createDataFrame([(1, value)], SCHEMA), 0)
    assert_rows(table.read(), [(1, 1)])


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in name for name in workspace.stage(spark.range(3)).inputFiles()
    )
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_release_deletes_only_staged_tables(spark):
    staged_file = Path(urlparse(workspace.stage(spark.range(3)).inputFiles()[0]).path)
    stored_df = store(spark.range(3), workspace.new_folder(spark, "result"))
    assert staged_file.exists()
    workspace.release_staged(spark)
    assert not staged_file.parent.exists() and stored_df.count() == 3


def get_table_dir(table):
    return Path(urlparse(table.inputFiles()[0]).path).parent


def test_staged_context_manager_cleans_up_on_exception(spark):
    other_table = workspace.stage(spark.range(2))
    with pytest.raises(RuntimeError), workspace.staged(spark.range(3)) as table:
        table_dir = get_table_dir(table)
        assert table.count() == 3
        raise RuntimeError
    assert not table_dir.exists() and other_table.count() == 2


@pytest.mark.parametrize("n_tasks", [5, 10])
def test_buckets_are_balanced_avoid_shuffle_and_leave_no_catalog_entry(
    spread_out, n_tasks
):
    df = spread_out.range(100, numPartitions=n_tasks).select(
        monotonically_increasing_id()
    )
    df = df.toDF("row").withColumn(
        "home", workspace.compute_bucket_key(spread_out, "row")
    )
    with workspace.staged_in_buckets(
        df, "home"
    ) as table, workspace.enable_bucketed_joins(spread_out):
        files = [Path(urlparse(name).path) for name in table.inputFiles()]
        assert len(files) == 2 * n_tasks and not spread_out.catalog.listTables(
            "default", "reel*"
        )
        joined = table.join(df, ["home", "row"]).select(
            spark_partition_id().alias("task")
        )
        assert get_executed_plan(joined).split("Initial Plan")[0].count("Exchange") == 1
        assert_rows(joined, [(task,) for task in range(10)] * 10)
    assert not any(path.exists() for path in files)


def test_iteration_deletes_intermediate_states(spark):
    initial_state = workspace.stage(spark.range(1))
    state_dirs = []

    def step(state):
        state_dirs.append(get_table_dir(state))
        return state.withColumn("id", col("id") + 1)

    assert_rows(iterate_until_converged(initial_state, step, col("id") < 3), [(3,)])
    assert [state_dir.exists() for state_dir in state_dirs] == [True, False, False]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
