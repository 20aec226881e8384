"""Batch job entry points that run against the tables in a data directory.

Each function takes ``(spark, data_dir)``. The data directory is read-only: jobs write to a new
warehouse in the session's scratch space, and the result is read back from there.
"""

import datetime
import uuid
from collections.abc import Mapping
from contextlib import suppress
from functools import partial, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from tillroll.operators.cleaning import clean_with_day
from tillroll.operators.joins import join_lookup
from tillroll.operators.upsert import replace_rows
from tillroll.plans import (
    bronze,
    erasure,
    etl,
    lookups,
    maintenance,
    retraction,
    serving,
    silver,
)
from tillroll.plans.reports import StageReport, reports_to_dataframe
from tillroll.plans.warehouse import SERVED_TOTALS, SERVED_TRANSACTIONS, Warehouse
from tillroll.schemas import (
    TOTALS_COLUMNS,
    TOTALS_KEY,
    TRANSACTION_COLUMNS,
    TRANSACTION_KEY,
)
from tillroll.session import run_concurrently
from tillroll.sources import deliveries, landing
from tillroll.sources.catalog import quote_sql_string
from tillroll.sources.datasets import load, location, restored_landing_folder
from tillroll.sources.files import OwnFolder, qualify_path
from tillroll.sources.scratch import materialize, create_scratch_folder
from tillroll.sources.tables import Table

BACKFILL_DAYS = (datetime.date(2024, 3, 1), datetime.date(2024, 3, 7))
ARCHIVE_CUTOFF = datetime.date(2024, 2, 1)
RETRACTED_DAY = datetime.date(2024, 3, 1)
RETENTION_CUTOFF = datetime.date(2024, 3, 18)
GENERATION_SEED = 42

_LAYOUTS = {
    "silver_totals": silver.SILVER_LAYOUT,
    "served_transactions": serving.TRANSACTIONS_LAYOUT,
    "served_totals": serving.TOTALS_LAYOUT,
}


class SimulatedFailure(RuntimeError):
    """Raised deliberately to simulate a mid-run failure."""


def _create_empty_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(create_scratch_folder(spark, "warehouse"), in_catalog=False)


def _create_catalog_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the default namespace, or a unique one if that is taken."""
    warehouse = Warehouse(create_scratch_folder(spark, "warehouse"))
    quoted_path = quote_sql_string(qualify_path(spark, warehouse.serving))
    try:
        spark.sql(f"CREATE DATABASE {warehouse.namespace} LOCATION {quoted_path}")
    except AnalysisException as error:
        if error.getCondition() != "SCHEMA_ALREADY_EXISTS":
            raise
        return Warehouse(
            warehouse.root, f"{warehouse.namespace}_{uuid.uuid4().hex[:12]}"
        )
    return warehouse


def _create_seeded_warehouse(
    spark: SparkSession, data_dir: str, *names: str
) -> Warehouse:
    """Create a warehouse seeded with copies of the named tables from the data directory."""
    warehouse = _create_empty_warehouse(spark)

    def copy_table(name: str) -> None:
        Table(spark, warehouse.tables[name], _LAYOUTS.get(name)).append(
            load(spark, data_dir, name)
        )

    run_concurrently(spark, *[partial(copy_table, name) for name in names])
    return warehouse


def _prepare_etl_inputs(spark: SparkSession, data_dir: str) -> list:
    """Return the restored landing directory and a warehouse seeded with both serving tables."""
    return run_concurrently(
        spark,
        partial(restored_landing_folder, spark, data_dir),
        partial(
            _create_seeded_warehouse,
            spark,
            data_dir,
            "served_transactions",
            "served_totals",
        ),
    )


def _simulate_failure_after(
    name: str, stages: Mapping[str, etl.Stage], journal: etl.Journal
) -> None:
    """Simulate the worst case: fail after the named stage runs, before the journal records it."""

    def run_stage_then_fail() -> StageReport:
        stages[name]()
        raise SimulatedFailure(f"stopped after {name}")

    with suppress(SimulatedFailure):
        etl.run_stages({**stages, name: run_stage_then_fail}, journal)


def _join_served_totals(totals: DataFrame, warehouse: Warehouse) -> DataFrame:
    served_df = Table(totals.sparkSession, warehouse.served_totals).read()
    served_df = served_df.withColumnRenamed("daily_total", "served_total")
    return totals.join(served_df, TOTALS_KEY, "left").select(
        *totals.columns, "served_total"
    )


def create_serving_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load both serving tables, rerun the setup, and describe the stored tables."""
    warehouse = _create_catalog_warehouse(spark)
    tables = serving.set_up_serving(spark, warehouse)
    tables[SERVED_TRANSACTIONS].append(load(spark, data_dir, "served_transactions"))
    tables[SERVED_TOTALS].append(load(spark, data_dir, "served_totals"))
    serving.set_up_serving(spark, warehouse)
    return serving.describe_serving(spark, warehouse)


def ingest_landing_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all landing files and return bronze with each record's source file and position."""
    warehouse = _create_empty_warehouse(spark)
    bronze.rebuild_bronze(
        spark, restored_landing_folder(spark, data_dir), warehouse.bronze
    )
    return landing.select_fields_with_position(Table(spark, warehouse.bronze).read())


def _serve_transactions(
    spark: SparkSession, data_dir: str, keep_known_fields: bool
) -> DataFrame:
    warehouse = _create_seeded_warehouse(spark, data_dir, "served_transactions")
    serving.serve_transactions(
        spark,
        location(data_dir, "bronze_transactions"),
        warehouse.served_transactions,
        warehouse.quarantine(SERVED_TRANSACTIONS),
        keep_known_fields,
    )
    return Table(spark, warehouse.served_transactions).read()


def serve_raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest bronze row per id and return the served transactions."""
    return _serve_transactions(spark, data_dir, keep_known_fields=False)


def upsert_keep_known_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest non-null value of each field and return the served transactions."""
    return _serve_transactions(spark, data_dir, keep_known_fields=True)


def daily_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each customer's daily spend to silver and return the totals."""
    table = Table(spark, _create_empty_warehouse(spark).silver)
    silver.append_daily_totals(
        spark, location(data_dir, "bronze_transactions"), table.location
    )
    return table.read().select(*TOTALS_COLUMNS)


def silver_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append totals from bronze as the next run and return silver, including earlier runs."""
    table = Table(spark, _create_empty_warehouse(spark).silver, silver.SILVER_LAYOUT)
    table.append(load(spark, data_dir, "silver_totals"))
    silver.append_daily_totals(
        spark, location(data_dir, "bronze_transactions"), table.location
    )
    return table.read().drop("run_at")


def serve_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest silver total per key and return the served totals."""
    warehouse = _create_seeded_warehouse(spark, data_dir, "served_totals")
    serving.serve_totals(
        spark,
        location(data_dir, "silver_totals"),
        warehouse.served_totals,
        warehouse.quarantine(SERVED_TOTALS),
    )
    return Table(spark, warehouse.served_totals).read()


def upsert_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview :func:`serve_raw_transactions` without writing anything."""
    updates_df = load(spark, data_dir, "bronze_transactions").dropna(
        subset=TRANSACTION_KEY
    )
    existing_df = load(spark, data_dir, "served_transactions")
    return replace_rows(existing_df, updates_df, TRANSACTION_KEY, ["seq"])


def upsert_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview :func:`serve_daily_totals` without writing anything."""
    updates_df = load(spark, data_dir, "silver_totals").dropna(subset=TOTALS_KEY)
    existing_df = load(spark, data_dir, "served_totals")
    return replace_rows(existing_df, updates_df, TOTALS_KEY, serving.LATEST_TOTAL_ORDER)


def etl_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full ETL over the landing files and return the served totals."""
    landing_dir, warehouse = _prepare_etl_inputs(spark, data_dir)
    etl.run_etl(spark, landing_dir, warehouse)
    return Table(spark, warehouse.served_totals).read()


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full ETL and return each stage's read, sent, quarantined and stored row counts."""
    landing_dir, warehouse = _prepare_etl_inputs(spark, data_dir)
    return reports_to_dataframe(spark, etl.run_etl(spark, landing_dir, warehouse))


def etl_rerun_with_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ETL before and after the last delivery and return silver joined to served totals.

    If that delivery extends a file, the first run sees the partial file and the second all of it.
    """
    warehouse = _create_empty_warehouse(spark)
    landing_dir = create_scratch_folder(spark, "landing")
    lines_df = load(spark, data_dir, "landing_lines")
    is_last_delivery = col("run_id") == lines_df.agg(F.max("run_id")).first()[0]
    last_files_df = materialize(
        lines_df.filter(is_last_delivery).select("file_id").distinct()
    )
    early_df, late_df = (
        join_lookup(lines_df, last_files_df, ["file_id"], how)
        for how in ("anti", "semi")
    )

    partial_files_dir = OwnFolder(spark, landing_dir, "unfinished")
    deliveries.restore_files(late_df.filter(~is_last_delivery), partial_files_dir.path)
    deliveries.restore_files(early_df, landing_dir)
    etl.run_etl(spark, landing_dir, warehouse)

    partial_files_dir.remove()
    deliveries.restore_files(late_df, landing_dir)
    etl.run_etl(spark, landing_dir, warehouse)

    silver_df = Table(spark, warehouse.silver).read()
    run_no = col("run_id").cast("int").alias("run_no")
    return _join_served_totals(silver_df.select(run_no, *TOTALS_COLUMNS), warehouse)


def etl_restart_after_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart a run that failed after the silver append; return silver joined to served totals."""
    warehouse = _create_empty_warehouse(spark)
    landing_dir = restored_landing_folder(spark, data_dir)
    journal = etl.Journal.current(spark, warehouse)
    _simulate_failure_after(
        "silver",
        etl.build_etl_stages(spark, landing_dir, warehouse, journal.run_id),
        journal,
    )
    etl.run_etl(spark, landing_dir, warehouse)

    grouped = Table(spark, warehouse.silver).read().groupBy(*TOTALS_KEY)
    totals_df = grouped.agg(
        count("*").alias("silver_rows"), F.max("daily_total").alias("daily_total")
    )
    return _join_served_totals(totals_df, warehouse)


def etl_generate_to_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each generated row with its served values, after a mid-run failure and restart."""
    warehouse = _create_empty_warehouse(spark)
    landing_dir = create_scratch_folder(spark, "landing")
    generation_config = etl.GenerationConfig(
        load(spark, data_dir, "landing_files"), GENERATION_SEED
    )
    journal = etl.Journal.current(spark, warehouse)
    stages = etl.build_etl_stages(
        spark, landing_dir, warehouse, journal.run_id, generation_config
    )
    _simulate_failure_after("generate", stages, journal)
    etl.run_etl(spark, landing_dir, warehouse, generation=generation_config)

    bronze_df = Table(spark, warehouse.bronze).read()
    cleaned_df = clean_with_day(bronze_df).withColumnRenamed("seq", "counted_seq")
    served_df = Table(spark, warehouse.served_transactions).read()
    amounts_df = served_df.select(
        *TRANSACTION_KEY, col("amount").alias("served_amount")
    )
    # Both sides have one row per id. Joining them first shuffles the bronze rows only once, and
    # the cleaned rows not at all, because cleaning has already partitioned them by id.
    per_id_df = amounts_df.join(cleaned_df, TRANSACTION_KEY, "full")
    # Ids dropped by cleaning have no date, so match no total. Fill their null keys to avoid skew.
    per_id_df = per_id_df.withColumn(
        "customer_id", coalesce("customer_id", "transaction_id")
    )
    per_id_df = _join_served_totals(per_id_df, warehouse).drop(*TOTALS_KEY, "amount")
    is_counted = col("seq").eqNullSafe(col("counted_seq"))
    return join_lookup(bronze_df, per_id_df, TRANSACTION_KEY, "left").select(
        col("batch_id").alias("file_id"),
        (col("record_no") - 1).cast("int").alias("row_index"),
        *TRANSACTION_COLUMNS,
        is_counted.alias("counted"),
        "served_amount",
        when(is_counted, col("served_total")).alias("served_total"),
    )


def _populate_silver_and_serving(
    spark: SparkSession, raw: str, warehouse: Warehouse
) -> None:
    """Populate silver and both serving tables from a bronze table."""
    warehouse.check_connectors(spark)
    serving.set_up_serving(spark, warehouse)
    transactions_quarantine, totals_quarantine = map(
        warehouse.quarantine, (SERVED_TRANSACTIONS, SERVED_TOTALS)
    )
    serving.serve_transactions(
        spark, raw, warehouse.served_transactions, transactions_quarantine
    )
    silver.append_daily_totals(spark, raw, warehouse.silver)
    serving.serve_totals(
        spark, warehouse.silver, warehouse.served_totals, totals_quarantine
    )


def trace_purchase_to_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the serving tables and return each requested transaction with its customer's totals."""
    warehouse = _create_catalog_warehouse(spark)
    _populate_silver_and_serving(
        spark, location(data_dir, "bronze_transactions"), warehouse
    )
    return lookups.trace_purchases(
        load(spark, data_dir, "lookup_requests"),
        serving.read_served(spark, warehouse, SERVED_TRANSACTIONS),
        serving.read_served(spark, warehouse, SERVED_TOTALS),
    )


def retract_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retract rows that landed on :data:`RETRACTED_DAY` and return the affected served totals."""
    warehouse = _create_seeded_warehouse(spark, data_dir, "bronze_transactions")
    _populate_silver_and_serving(spark, warehouse.bronze, warehouse)
    return retraction.retract_landing_day(spark, warehouse, RETRACTED_DAY)


def erase_inactive_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase inactive customers and return before and after row counts per table and customer."""
    warehouse = _create_seeded_warehouse(
        spark, data_dir, "bronze_transactions", *_LAYOUTS
    )
    erasure.erase_inactive(spark, RETENTION_CUTOFF, *warehouse.tables.values())
    snapshots = [
        df.select(
            lit(name).alias("table_name"), "customer_id", lit(after).alias("is_after")
        )
        for name, path in warehouse.tables.items()
        for after, df in (
            (False, load(spark, data_dir, name)),
            (True, Table(spark, path).read()),
        )
    ]
    grouped = reduce(DataFrame.union, snapshots).groupBy("table_name", "customer_id")
    is_after = col("is_after")
    return grouped.agg(
        count_if(~is_after).alias("rows_before"), count_if(is_after).alias("rows_after")
    )


def incremental_bronze_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one landing record per new transaction id to bronze and return the appended rows."""
    warehouse = _create_seeded_warehouse(spark, data_dir, "bronze_transactions")
    landing_dir = restored_landing_folder(spark, data_dir)
    quarantine = warehouse.quarantine("bronze")
    report = bronze.append_new_transactions(
        spark, landing_dir, warehouse.bronze, quarantine
    )
    appended_df = (
        Table(spark, warehouse.bronze).read().filter(col("run_id") == report.run_id)
    )
    return appended_df.select(*TRANSACTION_COLUMNS, col("batch_id").alias("file_id"))


def incremental_totals_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the landing records to bronze and return the running totals that changed."""
    warehouse = _create_seeded_warehouse(spark, data_dir, "bronze_transactions")
    lines_df = load(spark, data_dir, "landing_lines")
    bronze_path = warehouse.bronze
    totals_path = warehouse.derived("running_totals")
    silver.refresh_totals(spark, bronze_path, totals_path)
    bronze.append_records(
        landing.parse_archived_lines(lines_df, bronze.next_load(spark, bronze_path)),
        bronze_path,
    )
    return silver.refresh_totals(spark, bronze_path, totals_path)


def transaction_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the served transaction, if any, for each lookup request."""
    return lookups.look_up_transactions(
        load(spark, data_dir, "lookup_requests"),
        load(spark, data_dir, "served_transactions"),
    )


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the served totals for each history request, newest first."""
    return lookups.look_up_history(
        load(spark, data_dir, "history_requests"),
        load(spark, data_dir, "served_totals"),
    )


def customer_spend_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point-in-time and current spend for each history request."""
    return lookups.spend_as_of(
        load(spark, data_dir, "history_requests"),
        load(spark, data_dir, "silver_totals"),
    )


def cluster_totals_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the served totals by customer and return each row with its file and position."""
    target_path = create_scratch_folder(spark, "clustered")
    return maintenance.cluster_totals(
        spark, location(data_dir, "served_totals"), target_path
    )


def compact_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact silver in place to the latest row per customer and day, and return it."""
    table = Table(spark, _create_empty_warehouse(spark).silver, silver.SILVER_LAYOUT)
    table.append(load(spark, data_dir, "silver_totals"))
    return maintenance.compact_totals(spark, table.location).drop("run_at")


def totals_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each silver total across runs."""
    target_path = create_scratch_folder(spark, "history")
    return maintenance.write_total_history(
        spark, location(data_dir, "silver_totals"), target_path
    )


def backfill_totals_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute :data:`BACKFILL_DAYS` from bronze and return the served totals."""
    served_path = _create_seeded_warehouse(
        spark, data_dir, "served_totals"
    ).served_totals
    bronze_path = location(data_dir, "bronze_transactions")
    return maintenance.backfill_totals(spark, bronze_path, served_path, *BACKFILL_DAYS)


def archive_old_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the served totals and the monthly archive of those before :data:`ARCHIVE_CUTOFF`."""
    warehouse = _create_seeded_warehouse(spark, data_dir, "served_totals")
    archive_path = warehouse.derived("archive")
    return maintenance.archive_totals(
        spark, warehouse.served_totals, archive_path, ARCHIVE_CUTOFF
    )
