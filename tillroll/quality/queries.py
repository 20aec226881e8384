"""Data quality queries over the tables in a data directory. Outputs go to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.quality import (
    amounts,
    landing,
    merchants,
    profile,
    reconcile,
    repairs,
    rows,
    timing,
)
from tillroll.schemas import TRANSACTION_COLUMNS
from tillroll.sources.datasets import load
from tillroll.sources.scratch import create_scratch_folder
from tillroll.sources.tables import Table

SEED = 42


def landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landing records quarantined by a strict load, with their raw line and reason."""
    scratch_dir = create_scratch_folder(spark, "strict-load")
    output_path = f"{scratch_dir}/loaded"
    quarantine_path = f"{scratch_dir}/quarantine"
    landing.load_with_quarantine(
        load(spark, data_dir, "landing_lines"), output_path, quarantine_path
    )
    return Table(spark, quarantine_path).read()


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for missing, unlisted or truncated landing files and unexpected headers."""
    return landing.audit_files(
        load(spark, data_dir, "landing_lines"), load(spark, data_dir, "landing_files")
    )


def resent_file_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect landing files that were fully or partially redelivered."""
    return landing.find_resent_files(load(spark, data_dir, "landing_lines"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, min and max of the five raw transaction columns, per batch and overall."""
    raw_df = load(spark, data_dir, "bronze_transactions")
    return profile.profile_columns(raw_df, TRANSACTION_COLUMNS, by="batch_id")


def stratified_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible, weighted 1% sample of the raw rows, stratified by run."""
    sample_df = profile.sample_for_audit(
        load(spark, data_dir, "bronze_transactions"), SEED
    )
    return sample_df.select("seq", "run_id", *TRANSACTION_COLUMNS, "weight")


def rejected_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw row excluded from the served totals, with its rejection reason."""
    raw_df = load(spark, data_dir, "bronze_transactions")
    return rows.quarantine_rejected_rows(
        raw_df, create_scratch_folder(spark, "rejected")
    )


def batch_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's defect counts and whether it was published or quarantined."""
    raw_df = load(spark, data_dir, "bronze_transactions")
    scratch_dir = create_scratch_folder(spark, "gate")
    return rows.apply_batch_quality_gate(
        raw_df, f"{scratch_dir}/published", f"{scratch_dir}/quarantine"
    )


def duplicate_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate transaction ids and the columns in which their rows differ."""
    return rows.find_id_conflicts(load(spark, data_dir, "bronze_transactions"))


def dedup_survivor_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily totals that differ between keep-first and keep-last deduplication."""
    return rows.compare_dedup_strategies(load(spark, data_dir, "bronze_transactions"))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the arrival lag of each run's purchases and how many earlier totals they restate."""
    return timing.summarize_late_arrivals(load(spark, data_dir, "bronze_transactions"))


def normalize_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each raw row's UTC event time from its timestamp string, falling back to its id."""
    return timing.derive_event_times(load(spark, data_dir, "bronze_transactions"))


def amount_drift_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift in the amount distribution between consecutive runs."""
    return amounts.compute_drift_by_run(load(spark, data_dir, "bronze_transactions"))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned rows whose amount is an outlier for their customer."""
    return amounts.find_customer_outliers(load(spark, data_dir, "bronze_transactions"))


def clipped_amount_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant's expected amount range by sigma clipping."""
    return amounts.compute_merchant_limits(
        load(spark, data_dir, "bronze_transactions"),
        load(spark, data_dir, "known_merchants"),
    )


def repair_merchant_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw merchant value to a known name where the match is unambiguous."""
    return merchants.repair_names(
        load(spark, data_dir, "bronze_transactions"),
        load(spark, data_dir, "known_merchants"),
    )


def reconcile_served_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids for which the served transactions do not match the raw table."""
    return reconcile.reconcile_transactions(
        load(spark, data_dir, "bronze_transactions"),
        load(spark, data_dir, "served_transactions"),
    )


def reconcile_served_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys for which the served totals do not match the silver table."""
    return reconcile.reconcile_totals(
        load(spark, data_dir, "silver_totals"), load(spark, data_dir, "served_totals")
    )


def run_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's row count and total amount by outcome (counted or rejection reason)."""
    return rows.compute_control_totals(load(spark, data_dir, "bronze_transactions"))


def recovered_landing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover records affected by reordered columns, a missing header or amount formatting."""
    return repairs.recover_records(load(spark, data_dir, "landing_lines"))


def misdated_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned rows with an implausible or missing date, plus the cause and likely date."""
    return repairs.find_misdated_purchases(load(spark, data_dir, "bronze_transactions"))


def misspelt_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spend that is aggregated separately because of a customer id's case or padding."""
    return repairs.find_malformed_customer_ids(
        load(spark, data_dir, "bronze_transactions")
    )
