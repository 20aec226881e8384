"""Single-source streaming jobs, configured with their standard warehouse paths.

``bronze`` ingests from a landing folder. The other streams consume the raw table that it writes.
"""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillroll.plans.warehouse import Warehouse
from tillroll.sources import files
from tillroll.sources.tables import Table
from tillroll.streaming import loading, monitor, spend
from tillroll.streaming.increments import StreamConfig
from tillroll.streaming.seen import SeenIds

# Stream name -> (job function, path getter for its quarantine or state table, if any).
_BRONZE_CONSUMERS = {
    "clean": (loading.load_clean_rows, None),
    "transactions": (loading.serve_rows, Warehouse.quarantine),
    "totals": (spend.keep_daily_totals, Warehouse.quarantine),
    "alerts": (spend.raise_limit_alerts, Warehouse.state),
    "sessions": (spend.keep_sessions, None),
    "defects": (monitor.monitor_defects, None),
}

STREAMS = ("bronze", *_BRONZE_CONSUMERS)


def get_output_table(name: str, warehouse: Warehouse) -> str:
    """Return the path of a stream's output table: a serving table or its own derived table."""
    serving_paths = {
        "transactions": warehouse.served_transactions,
        "totals": warehouse.served_totals,
    }
    return serving_paths.get(name, warehouse.derived(name))


def start_stream(
    spark: SparkSession,
    name: str,
    source_path: str,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Start or resume one of :data:`STREAMS`. ``max_files`` limits a ``bronze`` micro-batch."""
    if max_files is not None and name != "bronze":
        raise ValueError(
            "only bronze takes max_files: raw rows keep their order in whole runs"
        )
    if warehouse.uses_cassandra:
        raise ValueError("streams keep Parquet serving tables only")
    output_path = get_output_table(name, warehouse)
    config = StreamConfig(warehouse.checkpoint(name), trigger_interval)
    if name == "bronze":
        return loading.load_landing_files(
            spark, source_path, output_path, config, max_files
        )
    job, get_aux_path = _BRONZE_CONSUMERS[name]
    table_paths = (
        [output_path, get_aux_path(warehouse, name)] if get_aux_path else [output_path]
    )
    return job(loading.stream_bronze(spark, source_path), *table_paths, config)


def compact_stream_tables(spark: SparkSession, warehouse: Warehouse) -> dict[str, int]:
    """Compact the streams' keyed tables and seen-id tables, and return the row counts by path.

    Run this while the streams are stopped; they resume from their checkpoints afterwards.
    """
    running_totals_path = spend.get_running_totals_path(
        StreamConfig(warehouse.checkpoint("totals"))
    )
    table_paths = [running_totals_path, warehouse.state("alerts")]
    table_paths += [get_output_table(name, warehouse) for name in _BRONZE_CONSUMERS]
    tables = [Table(spark, path) for path in table_paths]
    row_counts = {
        table.location: table.compact() for table in tables if table.layout.key
    }
    for name in _BRONZE_CONSUMERS:
        seen_ids_path = StreamConfig(warehouse.checkpoint(name)).seen_ids
        if files.list_names(spark, seen_ids_path):
            row_counts[seen_ids_path] = SeenIds(spark, seen_ids_path).compact()
    return row_counts
