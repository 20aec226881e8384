"""Create and upsert into the two keyed serving tables.

Both are partitioned by month. These jobs upsert full tables, so they rewrite the affected
partitions with one row per key. Streams and backfills append only the changed keys.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll.functions.columns import all_of
from tillroll.operators.upsert import (
    replace_known_fields,
    replace_rows,
    replace_rows_gathered,
)
from tillroll.plans.reports import StageReport
from tillroll.plans.warehouse import SERVED_TOTALS, SERVED_TRANSACTIONS, Warehouse
from tillroll.schemas import (
    TOTALS_KEY,
    TOTALS_SCHEMA,
    TRANSACTION_KEY,
    TRANSACTION_SCHEMA,
)
from tillroll.session import create_literal_df
from tillroll.sources import catalog, files
from tillroll.sources.connectors import (
    CASSANDRA_PREFIX,
    CassandraTable,
    build_create_table_cql,
    read_table,
)
from tillroll.sources.tables import Layout, Table

# Ids are prefixed with their issue month (yyyyMM). Ids without that prefix share one partition.
TRANSACTIONS_LAYOUT = Layout(
    partition_key=TRANSACTION_KEY,
    split_by=(
        "CASE WHEN transaction_id RLIKE '^20[0-9][0-9](0[1-9]|1[0-2])'"
        " THEN int(left(transaction_id, 6)) END"
    ),
    notes={"source_seq": "long"},
)
TOTALS_LAYOUT = Layout(
    partition_key=["customer_id"],
    newest_first=["transaction_date"],
    split_by="trunc(transaction_date, 'month')",
)

# Keep the latest run's total. A retried run may have written two, so break ties by the larger.
LATEST_TOTAL_ORDER = ["run_id", "daily_total"]


class NullKeyError(ValueError):
    """Raised when rows for a keyed table have null keys and no quarantine is configured."""


def get_or_create_transactions_table(spark: SparkSession, location: str) -> Table:
    """Return the Parquet table keyed by transaction id, creating it if needed."""
    return Table(spark, location, TRANSACTIONS_LAYOUT).create(TRANSACTION_SCHEMA)


def get_or_create_totals_table(spark: SparkSession, location: str) -> Table:
    """Return the Parquet table keyed by customer and day (descending), creating it if needed."""
    return Table(spark, location, TOTALS_LAYOUT).create(TOTALS_SCHEMA)


def set_up_serving(spark: SparkSession, warehouse: Warehouse) -> dict[str, Table]:
    """Create the namespace and both serving tables if they do not exist. Idempotent.

    The tables can then be queried in SQL by name, such as ``dev.daily_customer_totals``.
    """
    if warehouse.uses_cassandra:
        raise ValueError(
            "a CQL store is set up by running the statements of serving_cql in it"
        )
    tables = {
        SERVED_TRANSACTIONS: get_or_create_transactions_table(
            spark, warehouse.served_transactions
        ),
        SERVED_TOTALS: get_or_create_totals_table(spark, warehouse.served_totals),
    }
    if warehouse.in_catalog:
        database = catalog.sql_name(warehouse.namespace)
        quoted_path = catalog.quote_sql_string(
            files.qualify_path(spark, warehouse.serving)
        )
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {quoted_path}")
        for name, table in tables.items():
            catalog.register_table(table, catalog.sql_name(warehouse.namespace, name))
    return tables


def read_served(spark: SparkSession, warehouse: Warehouse, name: str) -> DataFrame:
    """Read a serving table by namespace and name from the CQL store or the Spark catalog."""
    if warehouse.uses_cassandra:
        return read_table(spark, f"{CASSANDRA_PREFIX}{warehouse.namespace}.{name}")
    return spark.table(catalog.sql_name(warehouse.namespace, name))


def serving_cql(keyspace: str, replicas: int = 3) -> list[str]:
    """Return the CQL statements that create the keyspace and both serving tables."""
    replication = (
        f"{{'class': 'NetworkTopologyStrategy', 'replication_factor': {replicas}}}"
    )
    return [
        f"CREATE KEYSPACE IF NOT EXISTS {keyspace} WITH replication = {replication};",
        build_create_table_cql(
            f"{keyspace}.{SERVED_TRANSACTIONS}", TRANSACTION_SCHEMA, TRANSACTIONS_LAYOUT
        ),
        build_create_table_cql(
            f"{keyspace}.{SERVED_TOTALS}", TOTALS_SCHEMA, TOTALS_LAYOUT
        ),
    ]


def describe_serving(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Return one row of Spark catalog metadata per column of each serving table."""
    column_metadata = []
    for name in (SERVED_TRANSACTIONS, SERVED_TOTALS):
        df = read_served(spark, warehouse, name)
        properties = catalog.get_table_properties(
            spark, catalog.sql_name(warehouse.namespace, name)
        )
        key_roles = dict.fromkeys(properties["partition_key"].split(","), "partition")
        key_roles |= dict.fromkeys(
            properties["newest_first"].split(","), "clustering_desc"
        )
        row_count = df.count()
        for position, (column, data_type) in enumerate(df.dtypes, start=1):
            key_role = key_roles.get(column, "none")
            column_metadata.append(
                (name, column, position, data_type, key_role, row_count)
            )
    return create_literal_df(
        spark,
        column_metadata,
        "table_name string, column_name string, column_position int, data_type string,"
        " key_role string, row_count bigint",
    )


class ChangeSet(NamedTuple):
    """Validated rows to upsert into a keyed table, and their partitions if known."""

    rows: DataFrame
    partitions: list[str] | None
    sent: int
    set_aside: int

    def report(self, stage: str, rows_stored: int) -> StageReport:
        """Log and return the row counts for the stage that applied these changes."""
        rows_read = self.sent + self.set_aside
        return StageReport(
            stage, rows_read, self.sent, self.set_aside, rows_stored
        ).logged()


def check_keys(
    df: DataFrame,
    layout: Layout,
    quarantine: str | None,
    token: str | None = None,
    row_count: int | None = None,
) -> ChangeSet:
    """Quarantine rows with a null key before anything is written to a keyed table.

    Raises :class:`NullKeyError` if there are such rows and no ``quarantine`` table. Without a
    ``token``, the input is a full load and its null-key rows overwrite the quarantine. With one,
    it is an incremental batch and only rows not already quarantined are appended.

    A full load with a quarantine and a known ``row_count`` is not recounted, which leaves its
    partitions unknown.
    """
    has_key = all_of(col(name).isNotNull() for name in layout.key)
    if quarantine and not token and row_count is not None:
        null_key_count = Table(df.sparkSession, quarantine).replace(df.filter(~has_key))
        return ChangeSet(
            df.filter(has_key), None, row_count - null_key_count, null_key_count
        )

    partition_counts = layout.count_by_partition(df, has_key.alias("has_key")).collect()
    valid_counts = {
        row["part"]: row["count"] for row in partition_counts if row["has_key"]
    }
    null_key_count = sum(row["count"] for row in partition_counts if not row["has_key"])

    if quarantine:
        table = Table(df.sparkSession, quarantine)
        null_key_df = df.filter(~has_key) if null_key_count else df.limit(0)
        if token:
            table.append(null_key_df.subtract(table.create(df.schema).read()), token)
        else:
            table.replace(null_key_df)
    elif null_key_count:
        raise NullKeyError(f"{null_key_count} rows lack one of {layout.key}")
    return ChangeSet(
        df.filter(has_key),
        list(valid_counts),
        sum(valid_counts.values()),
        null_key_count,
    )


def _count_stored_rows(
    target: Table | CassandraTable, changes: ChangeSet, rows_written: int | None
) -> int:
    """Return the table's row count after a rewrite, without rescanning rows counted on write."""
    if rows_written is None:
        return target.count()
    if changes.partitions is None:
        return rows_written
    return rows_written + target.count(
        target.partitions().difference(changes.partitions)
    )


def serve_transactions(
    spark: SparkSession,
    bronze: str,
    served: str,
    quarantine: str | None = None,
    keep_known_fields: bool = False,
    raw_rows: int | None = None,
) -> StageReport:
    """Upsert uncleaned bronze rows into the serving table keyed by transaction id.

    The latest row per id replaces the existing row. With ``keep_known_fields``, rows are merged
    field by field, so a null in a resent record never overwrites a value. Passing ``raw_rows``,
    the bronze row count, skips a scan of its ids unless one is needed to find the existing monthly
    partitions that are unaffected.
    """
    if served.startswith(CASSANDRA_PREFIX):
        target = CassandraTable(spark, served, TRANSACTIONS_LAYOUT, keep_known_fields)
    else:
        target = get_or_create_transactions_table(spark, served)
    row_count = None if isinstance(target, Table) and target.partitions() else raw_rows
    changes = check_keys(
        read_table(spark, bronze), target.layout, quarantine, row_count=row_count
    )
    merge = replace_known_fields if keep_known_fields else replace_rows
    # Rebuilding bronze reassigns seq, so a stream could not compare against these rows' seq values.
    updates_df = target.layout.with_notes(changes.rows)
    rows_written = target.rewrite(
        changes.partitions,
        lambda existing_df: merge(existing_df, updates_df, TRANSACTION_KEY, ["seq"]),
    )
    return changes.report(
        "serve_transactions", _count_stored_rows(target, changes, rows_written)
    )


def serve_totals(
    spark: SparkSession,
    silver: str,
    served: str,
    quarantine: str | None = None,
    from_run: int | None = None,
) -> StageReport:
    """Upsert silver into the serving table keyed by customer and day.

    The latest total replaces the existing one; it is never added to it. If all earlier runs have
    been served, ``from_run`` produces the same result without rereading them.
    """
    if served.startswith(CASSANDRA_PREFIX):
        target = CassandraTable(spark, served, TOTALS_LAYOUT)
    else:
        target = get_or_create_totals_table(spark, served)
    silver_df = read_table(spark, silver)
    if from_run is not None:
        silver_df = silver_df.filter(col("run_id") >= from_run)
    changes = check_keys(silver_df, target.layout, quarantine)
    rows_written = target.rewrite(
        changes.partitions,
        lambda existing_df: replace_rows_gathered(
            existing_df, changes.rows, TOTALS_KEY, LATEST_TOTAL_ORDER
        ),
        is_gathered=True,
    )
    return changes.report(
        "serve_totals", _count_stored_rows(target, changes, rows_written)
    )
