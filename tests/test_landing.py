"""Tests for reading and writing landing files. All contents, valid or malformed, are synthetic."""

import gzip
import itertools
import math
import os
from unittest import mock

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.compare import assert_same_rows, get_executed_plan, run_sql, tuples
from tillroll.session import settings, get_shuffle_partitions
from tillroll.sources import deliveries, landing
from tillroll.sources.datasets import SCHEMAS, load
from tillroll.sources.duckdb_sql import EXPORTED_RECORDS, LANDING_RECORDS

PARAMETRIZE_READ_MODES = pytest.mark.parametrize(
    "whole_bytes", [landing.MAX_WHOLE_FILE_BYTES, 0]
)
SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": 2000,
    "spark.sql.files.openCostInBytes": 0,
}


def ids_in_load_order(raw_df) -> list[str]:
    return [
        transaction_id
        for _, transaction_id in tuples(raw_df.select("seq", "transaction_id"))
    ]


@PARAMETRIZE_READ_MODES
def test_read_records_maps_fields_by_position_without_filtering(
    spark, tmp_path, whole_bytes
):
    text = (
        b'b,a\r\nT1, c ,1.5,day,"A, B",extra\r\n \r\n\r\nT2,,n/a\r\nb,a\nT\xff,,,,last'
    )
    (tmp_path / "batch_7.csv").write_bytes(text)
    (tmp_path / "batch_8.csv").write_bytes(b"")
    raw_df = landing.read_records(spark, str(tmp_path), whole_bytes=whole_bytes)
    assert tuples(landing.select_fields_with_position(raw_df)) == [
        (7, 1, "T1", " c ", 1.5, "day", "A, B"),
        (7, 2, "T2", None, None, None, None),
        (7, 3, "b", "a", None, None, None),
        (7, 4, "T\ufffd", None, None, None, "last"),
    ]


@pytest.mark.parametrize("short_list", [landing.SHORT_LIST_FILES, 0])
def test_files_load_oldest_first_then_by_batch_number(
    spark, tmp_path, monkeypatch, short_list
):
    monkeypatch.setattr(landing, "SHORT_LIST_FILES", short_list)
    names = ["z.csv", "a b.csv", "batch_9.csv.gz", "batch_10.csv", "batch_70000.csv"]
    for name, mtime in zip(names, [1000, 2000, 900, 800, 700]):
        text = f"header\n{name} 1\n{name} 2\n".encode()
        (tmp_path / name).write_bytes(
            gzip.compress(text) if name.endswith(".gz") else text
        )
        os.utime(tmp_path / name, (mtime, mtime))
    raw_df = landing.read_records(
        spark, str(tmp_path), landing.Load(run_id=4, after_seq=500)
    )
    assert ids_in_load_order(raw_df) == [
        f"{name} {line}" for name in names for line in (1, 2)
    ]
    assert tuples(raw_df.select("seq", "run_id"))[0] == (501, 4)


@pytest.mark.parametrize("whole_bytes", [0, 5000])
def test_record_order_is_preserved_across_file_splits(
    spark, awkward_dir, tmp_path, whole_bytes
):
    deliveries.restore_files(load(spark, awkward_dir, "landing_lines"), str(tmp_path))
    with settings(spark, SMALL_SPLITS_CONF):
        raw_df = landing.read_records(spark, str(tmp_path), whole_bytes=whole_bytes)
    assert_same_rows(
        landing.select_fields_with_position(raw_df),
        run_sql(awkward_dir, LANDING_RECORDS),
    )
    seqs = [seq for _, _, seq in tuples(raw_df.select("batch_id", "record_no", "seq"))]
    assert seqs == sorted(set(seqs))


@PARAMETRIZE_READ_MODES
def test_lines_round_trip_through_files(spark, awkward_dir, tmp_path, whole_bytes):
    lines_df = load(spark, awkward_dir, "landing_lines").drop("run_id")
    deliveries.restore_files(lines_df, str(tmp_path))
    result_df = landing.read_lines(spark, str(tmp_path), whole_bytes)
    assert tuples(result_df.filter("line != ''")) == tuples(
        lines_df.filter("line != ''")
    )


def test_delivery_adds_one_file_per_batch_and_preserves_existing_files(
    spark, small_dir, tmp_path
):
    df = load(spark, small_dir, "bronze_transactions").withColumnRenamed(
        "batch_id", "file_id"
    )
    deliveries.write_batches(df, str(tmp_path), ["seq"])
    original_files = {path: path.read_text() for path in tmp_path.rglob("*.csv")}
    deliveries.write_batches(df, str(tmp_path), ["seq"])

    assert len(original_files) == df.select("file_id").distinct().count()
    assert len(list(tmp_path.rglob("*.csv"))) == 2 * len(original_files)
    for path, text in original_files.items():
        assert text.startswith("transaction_id,customer_id,amount,timestamp,merchant\n")
        assert path.read_text() == text


def test_batches_round_trip_on_remote_filesystem(spark, awkward_dir, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.far.link./data", tmp_path.as_uri()
    )
    df = load(spark, awkward_dir, "bronze_transactions").withColumnRenamed(
        "batch_id", "file_id"
    )
    delivery = deliveries.write_batches(df, "viewfs://far/data/landing", ["seq"])
    result_df = deliveries.read_batches(spark, delivery)
    expected = run_sql(awkward_dir, EXPORTED_RECORDS)
    assert_same_rows(result_df.withColumnRenamed("file_id", "batch_id"), expected)


def test_quotes_commas_and_line_breaks_round_trip(spark, frame, tmp_path, caplog):
    texts = [
        'say "hi"',
        '"',
        '""',
        '",',
        'a\\"',
        "back\\",
        " ",
        " a ",
        "#",
        "a,b",
        "\t",
        "\0",
        "É",
    ]
    texts += ['A\nB"', "\r\n", "\x10n", "\x10\n\x10e"]
    amounts = itertools.cycle([1e-9, 1e300, -math.inf, 0.1 + 0.2, None])
    rows = [
        (1, n, text, text, next(amounts), None, text)
        for n, text in enumerate(texts, start=1)
    ]
    export_df = frame(
        f"file_id bigint, record_no bigint, {SCHEMAS['served_transactions']}", rows
    )
    delivery = deliveries.write_batches(export_df, str(tmp_path), ["record_no"])
    assert tuples(deliveries.read_batches(spark, delivery)) == rows
    assert "4 records" in caplog.text


def test_local_write_matches_remote_without_per_batch_directories(
    spark, frame, tmp_path
):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.twin.link./data", tmp_path.as_uri()
    )
    texts = itertools.cycle(['say "hi"', " a ", "", None, "#", "a,b", "É\n"])
    rows = [
        (n % 50 - 1, n, t, t, n / 7 if t else None, t, t)
        for n, t in zip(range(400), texts)
    ]
    export_df = frame(
        f"file_id bigint, seq bigint, {SCHEMAS['served_transactions']}", rows
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 5}):
        deliveries.write_batches(export_df, f"{tmp_path}/on disk", ["seq"])
    deliveries.write_batches(export_df, "viewfs://twin/data/far", ["seq"])

    local_files, remote_files = (
        list((tmp_path / name).rglob("*.csv")) for name in ("on disk", "far")
    )
    assert len(local_files) == 50
    assert {
        path.stem.removeprefix("batch_"): path.read_bytes() for path in local_files
    } == {
        path.parent.name.removeprefix("file_id="): path.read_bytes()
        for path in remote_files
    }
    assert len({path.parent for path in local_files}) <= get_shuffle_partitions(spark)


def test_small_batches_share_partitions_and_large_batches_do_not(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    large_ids = range(4)
    small_ids = range(4, 4 + 20 * cores)
    for file_id in (*large_ids, *small_ids):
        merchant = "M" * (600_000 if file_id in large_ids else 1)
        (tmp_path / f"batch_{file_id}.csv").write_text(
            f"header\nT{file_id},,,,{merchant}\n"
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        records_df = deliveries.read_batches(spark, str(tmp_path))
        assignments = tuples(records_df.select("file_id", spark_partition_id()))
    assert [file_id for file_id, _ in assignments] == [*large_ids, *small_ids]
    assert len(
        {partition for file_id, partition in assignments if file_id in large_ids}
    ) == len(large_ids)
    assert (
        len({partition for file_id, partition in assignments if file_id in small_ids})
        == cores
    )


@pytest.mark.parametrize("suffix", ["", ".gz"])
def test_read_batches_avoids_separate_file_listing_scan(spark, tmp_path, suffix):
    text = b"header\nT1,C1,1\nT1,C1,1\n\n,,,,\n,C2\n"
    (tmp_path / f"batch_1.csv{suffix}").write_bytes(
        gzip.compress(text) if suffix else text
    )
    for name, content in {
        "unnumbered": text,
        "batch_2": b"header\n",
        "batch_3": b"",
    }.items():
        (tmp_path / f"{name}.csv").write_bytes(content)
    result_df = deliveries.read_batches(spark, str(tmp_path))
    expected_df = landing.select_fields_with_position(
        landing.read_records(spark, str(tmp_path))
    )
    assert_same_rows(result_df, expected_df)
    assert result_df.count() == 8
    assert get_executed_plan(result_df).count("FileScan binaryFile") == 1


def test_failed_delivery_leaves_no_partial_files(spark, small_dir, tmp_path):
    df = load(spark, small_dir, "bronze_transactions").withColumnRenamed(
        "batch_id", "file_id"
    )
    with mock.patch("tillroll.sources.files.move", side_effect=OSError), pytest.raises(
        OSError
    ):
        deliveries.write_batches(df, str(tmp_path), ["seq"])
    assert not any(tmp_path.iterdir())


@PARAMETRIZE_READ_MODES
def test_bare_carriage_return_terminates_line(spark, tmp_path, whole_bytes):
    (tmp_path / "batch_1.csv").write_bytes(b"header\rT1,C1\r\rT2,C2\r")
    raw_df = landing.read_records(spark, str(tmp_path), whole_bytes=whole_bytes)
    assert tuples(raw_df.select("record_no", "customer_id")) == [(1, "C1"), (2, "C2")]
