"""Tests for tables and scratch storage: failure recovery, idempotency and partition rewrites."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from tests.compare import get_executed_plan, count_rows_on_disk, tuples
from tillroll.operators.components import connected_components
from tillroll.sources import catalog, files, scratch
from tillroll.sources.tables import Layout, SchemaMismatchError, Table

KEY_VALUE_SCHEMA = "key string, value bigint"


@pytest.fixture
def table(spark, frame, tmp_path) -> Table:
    partitioned_table = Table(spark, f"{tmp_path}/table", Layout(split_by="key"))
    partitioned_table.append(frame(KEY_VALUE_SCHEMA, [("a", 1), ("b", 2), (None, 3)]))
    return partitioned_table


@pytest.fixture
def keyed(spark, frame, tmp_path) -> Table:
    layout = Layout(["key"], split_by="left(key, 1)", notes={"origin": "string"})
    keyed_table = Table(spark, f"{tmp_path}/keyed table", layout)
    keyed_table.append(
        frame(KEY_VALUE_SCHEMA, [("a1", 1), ("a2", 2), ("b1", 3), (None, 4)])
    )
    return keyed_table


def test_append_adds_rows_and_replace_overwrites(table, frame):
    new_df = frame(KEY_VALUE_SCHEMA, [("a", 1)])
    assert (table.append(new_df), table.count()) == (1, 4)
    assert (table.replace(new_df), table.count()) == (1, 1)
    assert tuples(table.read()) == [("a", 1)]


@pytest.mark.parametrize(
    "schema", ["key string", "key string, value double", f"{KEY_VALUE_SCHEMA}, x int"]
)
def test_append_rejects_schema_mismatch(table, frame, schema):
    with pytest.raises(SchemaMismatchError):
        table.append(frame(schema, []))


def test_failed_write_preserves_existing_rows(table):
    original_rows = tuples(table.read())
    failing_expr = when(col("value") < 3, col("value")).otherwise(
        raise_error("lost disk")
    )
    with pytest.raises(PySparkException, match="lost disk"):
        table.replace(table.read().withColumn("value", failing_expr))
    assert tuples(table.read()) == original_rows


def test_write_with_token_is_idempotent_across_compaction(table, frame):
    df = frame(KEY_VALUE_SCHEMA, [("c", 4)])
    tokens = ["other.0", "feed.0", None, "feed.0", "feed.1"]
    assert [table.append(df, token) for token in tokens] == [1, 1, 1, 0, 1]
    assert (table.compact(), table.append(df, "feed.1")) == (7, 0)


@pytest.mark.parametrize("moves", [0, 1, 2, 3])
def test_replace_is_atomic_when_interrupted_between_moves(spark, table, frame, moves):
    table.append(frame(KEY_VALUE_SCHEMA, [("c", 4)]))
    expected = [("z", 9)] if moves else tuples(table.read())
    failing_move = mock.Mock(
        wraps=files.move, side_effect=[*[mock.DEFAULT] * moves, OSError()]
    )
    with mock.patch.object(files, "move", failing_move), pytest.raises(OSError):
        table.replace(frame(KEY_VALUE_SCHEMA, [("z", 9)]))
    reopened = Table(spark, table.location)
    assert tuples(reopened.read()) == expected
    reopened.append(frame(KEY_VALUE_SCHEMA, [("zz", 0)]))
    parquet_df = spark.read.parquet(table.location).select("key", "value")
    assert tuples(parquet_df) == [*expected, ("zz", 0)]


def test_append_to_keyed_table_upserts_and_deletes(spark, keyed, frame):
    catalog.register_table(keyed, "keyed_pairs")
    assert spark.table("keyed_pairs").count() == 4
    upserts_df = frame(
        f"{KEY_VALUE_SCHEMA}, origin string", [("a1", None, "feed"), ("c1", 5, "feed")]
    )
    keyed.append(upserts_df, removed=frame("key string", [("b1",)]))
    assert count_rows_on_disk(keyed.location) == 4 + 3

    reopened = Table(spark, keyed.location)
    expected = [(None, 4), ("a1", None), ("a2", 2), ("c1", 5)]
    assert tuples(reopened.read()) == tuples(spark.table("keyed_pairs")) == expected
    lookup_keys_df = frame("key string", [("a1",), ("b1",)])
    assert tuples(reopened.look_up(lookup_keys_df)) == [("a1", None, "feed")]
    assert reopened.compact() == 4
    assert tuples(spark.read.parquet(keyed.location).select("key", "value")) == expected
    assert "Exchange" not in get_executed_plan(reopened.read())
    assert catalog.get_table_properties(spark, "keyed_pairs")["partition_key"] == "key"


def test_rewrite_modifies_only_target_partitions(keyed, frame):
    partition_b_files = keyed.read(["b"]).inputFiles()
    partitions = keyed.partitions_of(frame(KEY_VALUE_SCHEMA, [("a", 0), (None, 0)]))
    keyed.rewrite(
        partitions, lambda df: df.filter("value > 1").selectExpr("key", "-value value")
    )
    assert tuples(keyed.read()) == [(None, -4), ("a2", -2), ("b1", 3)]
    assert keyed.read(["b"]).inputFiles() == partition_b_files
    assert count_rows_on_disk(f"{keyed.location}/_replaced") == 3


def test_appends_to_existing_plain_parquet_directory(spark, frame, tmp_path):
    location = f"{tmp_path}/plain"
    frame(KEY_VALUE_SCHEMA, [("a", 1)]).write.parquet(location, partitionBy="key")
    Table(spark, location).append(frame(KEY_VALUE_SCHEMA, [("b", 2)]))
    assert tuples(spark.read.parquet(location).select("key", "value")) == [
        ("a", 1),
        ("b", 2),
    ]


def test_read_reflects_writes_from_another_instance(spark, table, frame):
    Table(spark, table.location).replace(frame(KEY_VALUE_SCHEMA, [("z", 9)]))
    assert tuples(table.read()) == [("z", 9)]


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, f"{tmp_path}/absent").read()


def test_staged_files_use_checkpoint_dir_and_are_deleted_on_exit(spark, frame):
    with scratch.staged(spark, frame(KEY_VALUE_SCHEMA, [("a", 1)])) as staged_df:
        staged_file = Path(staged_df.inputFiles()[0].removeprefix("file://"))
        assert staged_file.is_relative_to(spark.conf.get(scratch.CHECKPOINT_SETTING))
        assert tuples(staged_df) == [("a", 1)]
    assert not staged_file.exists()


def test_iterative_job_retains_only_final_checkpoint_until_released(spark, frame):
    checkpoint_dir = Path(spark.conf.get(scratch.CHECKPOINT_SETTING))
    initial_paths = set(checkpoint_dir.iterdir())
    components_df = connected_components(
        frame("a int, b int", [(n, n + 1) for n in range(12)])
    )
    assert len(set(checkpoint_dir.iterdir()) - initial_paths) == 1
    scratch.release(components_df)
    assert set(checkpoint_dir.iterdir()) == initial_paths


def test_cluster_requires_configured_checkpoint_dir():
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.shared_folder(session)


def test_reads_latest_rows_without_sorting_before_shuffle(spark, keyed, frame):
    keyed.append(
        frame(KEY_VALUE_SCHEMA, [("a1", 5)]),
        removed=frame("key string", [("b1",), (None,)]),
    )
    catalog.register_table(keyed, "sorted_after_shuffle")
    for df in (keyed.read(), spark.table("sorted_after_shuffle")):
        assert tuples(df) == [("a1", 5), ("a2", 2)]
        plan = get_executed_plan(df)
        assert plan.count("Exchange ") == 1
        assert "Sort " not in plan.partition("Exchange ")[2]
    spark.sql("DROP VIEW sorted_after_shuffle")
