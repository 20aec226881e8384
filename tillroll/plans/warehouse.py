"""Table locations for a single deployment."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from tillroll.sources.connectors import (
    CASSANDRA_PREFIX,
    DELTA_PREFIX,
    read_table,
    require_cassandra,
    require_delta,
)
from tillroll.sources.datasets import location

SERVED_TRANSACTIONS = "customer_transactions"
SERVED_TOTALS = "daily_customer_totals"


@dataclass(frozen=True)
class Warehouse:
    """Standard storage locations under one root directory.

    Attributes:
        root: A directory accessible to all executors.
        namespace: The database and directory name, or keyspace, of both serving tables.
        uses_delta: Whether bronze and silver use Delta Lake instead of Parquet.
        uses_cassandra: Whether the serving tables are in a CQL-compatible store.
        in_catalog: Whether Parquet serving tables are registered in the Spark catalog.
    """

    root: str
    namespace: str = "dev"
    uses_delta: bool = False
    uses_cassandra: bool = False
    in_catalog: bool = True

    def check_connectors(self, spark: SparkSession) -> None:
        """Raise if the session lacks the packages or settings the configured stores require."""
        if self.uses_delta:
            require_delta(spark)
        if self.uses_cassandra:
            require_cassandra(spark)

    @property
    def bronze(self) -> str:
        """Location of the bronze table of raw transactions."""
        return self._in_lake("bronze")

    @property
    def silver(self) -> str:
        """Location of the silver table, which holds the totals from every run."""
        return self._in_lake("silver")

    @property
    def serving(self) -> str:
        """Directory of the serving namespace."""
        return f"{self.root}/{self.namespace}"

    @property
    def served_transactions(self) -> str:
        """Location of the serving table of raw rows keyed by transaction id."""
        return self._served(SERVED_TRANSACTIONS)

    @property
    def served_totals(self) -> str:
        """Location of the serving table of totals keyed by customer and day."""
        return self._served(SERVED_TOTALS)

    @property
    def tables(self) -> dict[str, str]:
        """Locations of the four tables above, keyed by their names in a data directory."""
        return {
            "bronze_transactions": self.bronze,
            "silver_totals": self.silver,
            "served_transactions": self.served_transactions,
            "served_totals": self.served_totals,
        }

    @property
    def journals(self) -> str:
        """Directory where each run records its completed stages."""
        return f"{self.root}/runs"

    def derived(self, name: str) -> str:
        """Return the location of a derived table, such as an archive or a stream's output."""
        return f"{self.root}/derived/{name}"

    def quarantine(self, name: str) -> str:
        """Return the location of a quarantine table."""
        return f"{self.root}/quarantine/{name}"

    def state(self, name: str) -> str:
        """Return the location of a stream's internal state table."""
        return f"{self.root}/state/{name}"

    def checkpoint(self, name: str) -> str:
        """Return a stream's checkpoint directory."""
        return f"{self.root}/checkpoints/{name}"

    def _in_lake(self, name: str) -> str:
        return f"{DELTA_PREFIX if self.uses_delta else ''}{self.root}/{name}"

    def _served(self, name: str) -> str:
        if self.uses_cassandra:
            return f"{CASSANDRA_PREFIX}{self.namespace}.{name}"
        return f"{self.serving}/{name}"


def export(spark: SparkSession, warehouse: Warehouse, data_dir: str) -> None:
    """Export a warehouse's four tables to a new data directory for the built-in queries."""
    for name, source in warehouse.tables.items():
        read_table(spark, source).write.parquet(location(data_dir, name))
