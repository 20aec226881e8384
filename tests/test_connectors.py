"""Test the jobs' calls to the Delta and Cassandra connectors.

Neither connector is installed in the test environment. Both are faked with Parquet directories,
so these tests cover only how the jobs call them, not the connectors themselves.
"""

from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from tests.compare import assert_same_rows, to_records, run_sql
from tillroll.functions.duckdb_sql import (
    FIELDS,
    RECORDS,
    daily_totals,
    deduplicate_by_id,
)
from tillroll.plans import etl, lookups, serving
from tillroll.plans.warehouse import SERVED_TOTALS, SERVED_TRANSACTIONS, Warehouse
from tillroll.session import settings
from tillroll.sources import connectors
from tillroll.sources.connectors import CASSANDRA_FORMAT, CASSANDRA_HOST, ConnectorError
from tillroll.sources.datasets import SCHEMAS, restored_landing_folder


@pytest.fixture
def writes(monkeypatch, frame, tmp_path) -> list[tuple]:
    """Redirect Delta and Cassandra I/O to Parquet, and record each write's format and mode."""
    recorded_writes = []

    def resolve_path(path: str | None, options: dict) -> str:
        return path or f"{tmp_path}/{options['keyspace']}/{options['table']}"

    def fake_load(
        reader, path=None, format=None, original=DataFrameReader.load, **options
    ):
        if format not in ("delta", CASSANDRA_FORMAT):
            return original(reader, path, format, **options)
        return reader.parquet(resolve_path(path, options))

    def fake_save(
        writer,
        path=None,
        format=None,
        mode=None,
        original=DataFrameWriter.save,
        **options,
    ):
        if format not in ("delta", CASSANDRA_FORMAT):
            return original(writer, path, format, mode, **options)
        writer.parquet(resolve_path(path, options), mode)
        Path(resolve_path(path, options), "_delta_log").mkdir(exist_ok=True)
        return recorded_writes.append((format, mode))

    monkeypatch.setattr(connectors, "has_class", lambda spark, name: True)
    monkeypatch.setattr(connectors, "DELTA_SETTINGS", {})
    monkeypatch.setattr(DataFrameReader, "load", fake_load)
    monkeypatch.setattr(DataFrameWriter, "save", fake_save)
    frame(SCHEMAS["served_transactions"], []).write.parquet(
        f"{tmp_path}/dev/{SERVED_TRANSACTIONS}"
    )
    frame(SCHEMAS["served_totals"], []).write.parquet(f"{tmp_path}/dev/{SERVED_TOTALS}")
    return recorded_writes


def test_etl_upserts_one_row_per_key_to_cassandra(spark, awkward_dir, tmp_path, writes):
    warehouse = Warehouse(f"{tmp_path}/lake", uses_delta=True, uses_cassandra=True)
    with settings(spark, {CASSANDRA_HOST: "store.invalid"}):
        etl.run_etl(spark, restored_landing_folder(spark, awkward_dir), warehouse)
        row = to_records(
            serving.read_served(spark, warehouse, SERVED_TRANSACTIONS).dropna()
        )[0]
        transaction_id = row["transaction_id"]
        transaction_df = lookups.find_transaction(
            spark, warehouse.served_transactions, transaction_id
        )
        total_row = to_records(serving.read_served(spark, warehouse, SERVED_TOTALS))[0]
        history_df = lookups.find_totals(
            spark, warehouse.served_totals, total_row["customer_id"]
        )
    assert to_records(transaction_df) == [row] and total_row in to_records(history_df)
    upsert = (CASSANDRA_FORMAT, "append")
    assert writes == [("delta", "overwrite"), upsert, ("delta", "append"), upsert]

    latest_rows_sql = deduplicate_by_id(RECORDS, "seq DESC")
    expected_sql = {
        SERVED_TRANSACTIONS: f"SELECT {FIELDS} FROM {latest_rows_sql} WHERE transaction_id IS NOT NULL",
        SERVED_TOTALS: f"FROM {daily_totals(RECORDS)} WHERE transaction_date IS NOT NULL",
    }
    for name, sql in expected_sql.items():
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/dev/{name}"), run_sql(awkward_dir, sql)
        )


@pytest.mark.parametrize(
    ("store", "is_installed", "complaint"),
    [
        ("uses_delta", False, "delta-spark"),
        ("uses_delta", True, "spark.sql.extensions"),
        ("uses_cassandra", False, "spark-cassandra-connector"),
        ("uses_cassandra", True, CASSANDRA_HOST),
    ],
)
def test_etl_fails_before_writing_when_package_or_config_is_missing(
    spark, tmp_path, monkeypatch, store, is_installed, complaint
):
    assert connectors.has_class(spark, "org.apache.spark.sql.SparkSession")
    if is_installed:
        monkeypatch.setattr(connectors, "has_class", lambda spark, name: True)
    with pytest.raises(ConnectorError, match=complaint):
        etl.run_etl(
            spark, str(tmp_path), Warehouse(f"{tmp_path}/lake", **{store: True})
        )
    assert not any(tmp_path.iterdir())


def test_serving_cql_defines_primary_keys_and_clustering_order():
    keyspace_cql, transactions_cql, totals_cql = serving.serving_cql("shop", replicas=2)
    assert all(
        "IF NOT EXISTS shop" in statement
        for statement in (keyspace_cql, transactions_cql, totals_cql)
    )
    assert transactions_cql.endswith("merchant text, PRIMARY KEY ((transaction_id)));")
    assert "PRIMARY KEY ((customer_id), transaction_date)" in totals_cql
    assert totals_cql.endswith("CLUSTERING ORDER BY (transaction_date DESC);")
