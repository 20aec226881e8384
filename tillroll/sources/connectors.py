"""Tables backed by optional Spark connector packages.

The batch jobs accept ``delta:<path>`` for the bronze and silver tables, and
``cassandra:<keyspace>.<table>`` for a serving table in any CQL-compatible store. Hosts and
credentials come from the connectors' session settings, which are checked when a table is opened.
"""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.sources import files
from tillroll.sources.tables import Layout, Table, validate_schema

DELTA_PREFIX = "delta:"
CASSANDRA_PREFIX = "cassandra:"
CASSANDRA_FORMAT = "org.apache.spark.sql.cassandra"
CASSANDRA_HOST = "spark.cassandra.connection.host"

# Settings that Delta Lake requires at session startup.
DELTA_SETTINGS = {
    "spark.sql.extensions": "io.delta.sql.DeltaSparkSessionExtension",
    "spark.sql.catalog.spark_catalog": "org.apache.spark.sql.delta.catalog.DeltaCatalog",
}
_DELTA_CLASS = DELTA_SETTINGS["spark.sql.extensions"]
_CASSANDRA_CLASS = f"{CASSANDRA_FORMAT}.DefaultSource"


class ConnectorError(RuntimeError):
    """Raised when the session is missing a connector package or a required setting."""


def has_class(spark: SparkSession, name: str) -> bool:
    """Return whether a JVM class is on the session's classpath."""
    return getattr(spark._jvm, "org.apache.spark.util.Utils").classIsLoadable(name)


def require_delta(spark: SparkSession) -> None:
    """Raise :class:`ConnectorError` unless the session can use Delta Lake."""
    if not has_class(spark, _DELTA_CLASS):
        raise ConnectorError("add the delta-spark package to the session")
    for name, value in DELTA_SETTINGS.items():
        if value not in (spark.conf.get(name, None) or ""):
            raise ConnectorError(f"start the session with {name}={value}")


def require_cassandra(spark: SparkSession) -> None:
    """Raise :class:`ConnectorError` unless the session has the Cassandra connector and a host."""
    if not has_class(spark, _CASSANDRA_CLASS):
        raise ConnectorError("add the spark-cassandra-connector package to the session")
    if not spark.conf.get(CASSANDRA_HOST, None):
        raise ConnectorError(f"set {CASSANDRA_HOST} to the store's hosts")


class DeltaTable:
    """A Delta Lake table implementing the subset of :class:`Table` used by the batch jobs."""

    def __init__(self, spark: SparkSession, location: str, layout: Layout = Layout()):
        require_delta(spark)
        self.spark = spark
        self.location = location
        self.layout = layout
        self._path = location.removeprefix(DELTA_PREFIX)

    def exists(self) -> bool:
        """Return whether the table's Delta transaction log exists."""
        return files.exists(self.spark, f"{self._path}/_delta_log")

    def read(self, with_notes: bool = False) -> DataFrame:
        """Read the current snapshot, including metadata columns if ``with_notes`` is set."""
        df = self.spark.read.load(self._path, format="delta")
        return self.layout.with_notes(df) if with_notes else df.drop(*self.layout.notes)

    def count(self) -> int:
        """Return the row count, which Delta reads from its transaction log."""
        return self.read().count() if self.exists() else 0

    def append(self, df: DataFrame) -> int:
        """Append rows, creating the table if needed, and return the number written."""
        previous_count = self.count()
        return self._write(df, "append") - previous_count

    def replace(self, df: DataFrame) -> int:
        """Overwrite all rows in a new table version and return the number written."""
        return self._write(df, "overwrite")

    def _write(self, df: DataFrame, mode: str) -> int:
        if self.exists():
            validate_schema(
                self.layout.own_columns(df.schema), self.read().schema, self.location
            )
        # After schema validation, mergeSchema can only add metadata columns (layout.notes).
        df.write.save(self._path, format="delta", mode=mode, mergeSchema=True)
        return self.count()


class CassandraTable:
    """A Cassandra table. The store upserts by primary key, so only changes are written.

    With ``keeps_known_fields``, nulls are skipped on write and the stored values are preserved.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        layout: Layout,
        keeps_known_fields: bool = False,
    ):
        keyspace, _, table = location.removeprefix(CASSANDRA_PREFIX).partition(".")
        if not (keyspace and table):
            raise ValueError(
                f"expected {CASSANDRA_PREFIX}<keyspace>.<table>, not {location}"
            )
        require_cassandra(spark)
        self.spark = spark
        self.location = location
        self.layout = layout
        self._names = {"keyspace": keyspace, "table": table}
        self._on_write = {"spark.cassandra.output.ignoreNulls": keeps_known_fields}

    def read(self) -> DataFrame:
        """Read the current rows."""
        return self.spark.read.load(format=CASSANDRA_FORMAT, **self._names)

    def count(self) -> int:
        """Return the row count."""
        return self.read().count()

    def rewrite(
        self,
        partitions: Collection[str] | None,
        transform: Callable[[DataFrame], DataFrame],
        is_gathered: bool = False,
    ) -> None:
        """Apply ``transform`` to an empty DataFrame and upsert the result. This is idempotent."""
        updates_df = transform(self.read().limit(0))
        updates_df.write.save(
            format=CASSANDRA_FORMAT, mode="append", **self._names, **self._on_write
        )


def open_lake_table(
    spark: SparkSession, location: str, layout: Layout | None = None
) -> Table | DeltaTable:
    """Open a Delta table for a ``delta:`` location, or a Parquet table otherwise."""
    if location.startswith(DELTA_PREFIX):
        return DeltaTable(spark, location, layout or Layout())
    return Table(spark, location, layout)


def read_table(spark: SparkSession, location: str) -> DataFrame:
    """Read the current rows of a Cassandra, Delta or Parquet table."""
    if location.startswith(CASSANDRA_PREFIX):
        return CassandraTable(spark, location, Layout()).read()
    return open_lake_table(spark, location).read()


def build_create_table_cql(name: str, schema: StructType, layout: Layout) -> str:
    """Build the CQL ``CREATE TABLE IF NOT EXISTS`` statement for a keyed table."""
    columns = [
        f"{column.name} {column.dataType.simpleString().replace('string', 'text')}"
        for column in schema
    ]
    primary_key = ", ".join(
        [f"({', '.join(layout.partition_key)})", *layout.newest_first]
    )
    statement = f"CREATE TABLE IF NOT EXISTS {name} ({', '.join(columns)}, PRIMARY KEY ({primary_key}))"
    order_by = ", ".join(f"{column} DESC" for column in layout.newest_first)
    return (
        f"{statement} WITH CLUSTERING ORDER BY ({order_by});"
        if order_by
        else f"{statement};"
    )
