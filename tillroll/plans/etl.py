"""End-to-end ETL: load bronze, serve transactions, append to silver, then serve totals."""

import datetime
import logging
import time
from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.bronze import rebuild_bronze
from tillroll.plans.reports import StageReport
from tillroll.plans.serving import serve_totals, serve_transactions, set_up_serving
from tillroll.plans.silver import SILVER_LAYOUT, append_daily_totals, get_latest_run_id
from tillroll.plans.warehouse import SERVED_TOTALS, SERVED_TRANSACTIONS, Warehouse
from tillroll.sources import deliveries, files
from tillroll.sources.connectors import open_lake_table
from tillroll.synthetic.generator import BATCH_SIZE, land_batches

logger = logging.getLogger(__name__)

Stage = Callable[[], StageReport]

_FINAL_STAGE = "serve_totals"


class GenerationConfig(NamedTuple):
    """Synthetic batches to generate before loading, each with a ``file_id`` and ``landed_at``."""

    batches: DataFrame
    seed: int
    batch_size: int = BATCH_SIZE


class Journal:
    """Checkpoints a run's start time and the report of each completed stage as JSON files."""

    def __init__(self, spark: SparkSession, warehouse: Warehouse, run_id: int):
        self.run_id = run_id
        self._spark = spark
        self._folder = f"{warehouse.journals}/{run_id}"
        start_path = f"{self._folder}/start.json"
        if not files.exists(spark, start_path):
            now = datetime.datetime.now(datetime.timezone.utc)
            files.write_json_atomically(spark, start_path, {"at": now.isoformat()})
        self.started_at = datetime.datetime.fromisoformat(
            files.read_json(spark, start_path)["at"]
        )

    @classmethod
    def current(cls, spark: SparkSession, warehouse: Warehouse) -> "Journal":
        """Return the latest run's journal if it is incomplete, otherwise create one for a new run.

        Other jobs also append to silver, so a new run ID must be greater than theirs too.
        """
        run_id = max(map(int, files.list_names(spark, warehouse.journals)), default=0)
        if not run_id or cls(spark, warehouse, run_id).report(_FINAL_STAGE):
            run_id = (
                max(
                    run_id,
                    get_latest_run_id(
                        open_lake_table(spark, warehouse.silver, SILVER_LAYOUT)
                    ),
                )
                + 1
            )
        return cls(spark, warehouse, run_id)

    def report(self, stage: str) -> StageReport | None:
        """Return the stage's report, or ``None`` if the stage has not completed."""
        path = f"{self._folder}/{stage}.json"
        if not files.exists(self._spark, path):
            return None
        return StageReport(**files.read_json(self._spark, path))

    def record(self, stage: str, report: StageReport) -> None:
        """Mark the stage as completed by saving its report."""
        files.write_json_atomically(
            self._spark, f"{self._folder}/{stage}.json", report._asdict()
        )


def _run_generate_stage(
    generation: GenerationConfig, landing_folder: str, name: str
) -> StageReport:
    batches_df, seed, batch_size = generation
    spark = batches_df.sparkSession
    delivery_folder = deliveries.get_delivery_folder(landing_folder, name)
    if not files.exists(spark, delivery_folder):
        land_batches(batches_df, landing_folder, seed, batch_size, name=name)
    # Cache the count in a sidecar file that loaders ignore, so a retry does not rescan the data.
    receipt_path = f"{delivery_folder}/_receipt.json"
    if not files.exists(spark, receipt_path):
        record_count = deliveries.read_batches(spark, delivery_folder).count()
        files.write_json_atomically(spark, receipt_path, {"records": record_count})
    record_count = files.read_json(spark, receipt_path)["records"]
    return StageReport("generate", 0, record_count, 0, record_count).logged()


def build_etl_stages(
    spark: SparkSession,
    landing_folder: str,
    warehouse: Warehouse,
    run_id: int,
    generation: GenerationConfig | None = None,
) -> dict[str, Stage]:
    """Build the stages of a run in execution order. Each stage is idempotent."""
    bronze, silver, quarantine = (
        warehouse.bronze,
        warehouse.silver,
        warehouse.quarantine,
    )
    started_at, stages = Journal(spark, warehouse, run_id).started_at, {}
    if generation:
        delivery_name = f"{started_at:%Y%m%d%H%M%S%f}"
        stages["generate"] = partial(
            _run_generate_stage, generation, landing_folder, delivery_name
        )
    # Only trust a bronze row count set by these stages: one from before a restart may be stale.
    bronze_row_count = None

    def load_bronze() -> StageReport:
        nonlocal bronze_row_count
        report = rebuild_bronze(spark, landing_folder, bronze, run_id)
        bronze_row_count = report.rows_stored
        return report

    return stages | {
        "bronze": load_bronze,
        "serve_transactions": lambda: serve_transactions(
            spark,
            bronze,
            warehouse.served_transactions,
            quarantine(SERVED_TRANSACTIONS),
            raw_rows=bronze_row_count,
        ),
        "silver": lambda: append_daily_totals(
            spark, bronze, silver, run_id, started_at, bronze_row_count
        ),
        _FINAL_STAGE: partial(
            serve_totals,
            spark,
            silver,
            warehouse.served_totals,
            quarantine(SERVED_TOTALS),
            run_id,
        ),
    }


def _run_with_retry(name: str, stage: Stage, retry_seconds: int) -> StageReport:
    try:
        return stage()
    except Exception as error:
        logger.warning(
            "%s failed and is tried again in %d s: %s", name, retry_seconds, error
        )
    time.sleep(retry_seconds)
    return stage()


def run_stages(
    stages: Mapping[str, Stage], journal: Journal, retry_seconds: int = 0
) -> list[StageReport]:
    """Run pending stages in order with one retry each. A second failure raises and aborts the run."""
    reports = []
    for name, stage in stages.items():
        report = journal.report(name)
        if report:
            logger.info(
                "%s is skipped: run %d has already finished it", name, journal.run_id
            )
        else:
            report = _run_with_retry(name, stage, retry_seconds)
            journal.record(name, report)
        reports.append(report)
    return reports


def run_etl(
    spark: SparkSession,
    landing_folder: str,
    warehouse: Warehouse,
    retry_seconds: int = 0,
    generation: GenerationConfig | None = None,
) -> list[StageReport]:
    """Start a new run, or resume the latest one if it is incomplete.

    Storage connectors are checked before anything is written. Returns every stage's row counts.
    """
    warehouse.check_connectors(spark)
    if not warehouse.uses_cassandra:
        set_up_serving(spark, warehouse)
    journal = Journal.current(spark, warehouse)
    stages = build_etl_stages(
        spark, landing_folder, warehouse, journal.run_id, generation
    )
    return run_stages(stages, journal, retry_seconds)
