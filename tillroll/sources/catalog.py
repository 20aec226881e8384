"""Register keyed tables in the Spark catalog for access by name from SQL and ``spark.table``.

Each table is registered as a view of the latest row per key in its Parquet directory. Unlike a
partitioned table, a view needs no repair or refresh when another application adds an increment.
"""

import logging

from pyspark.sql import SparkSession

from tillroll.sources import files
from tillroll.sources.tables import INCREMENT, REMOVED, Table

logger = logging.getLogger(__name__)


def sql_name(*parts: str) -> str:
    """Build a backtick-quoted SQL identifier from one or more name parts."""
    return ".".join("`{}`".format(part.replace("`", "``")) for part in parts)


def quote_sql_string(value: str) -> str:
    """Escape and quote a value as a SQL string literal."""
    return "'{}'".format(value.replace("\\", "\\\\").replace("'", "\\'"))


def get_table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    """Return a table's properties from the catalog."""
    return dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())


def register_table(table: Table, name: str) -> None:
    """Register a keyed table as a view, storing its key columns in the view's properties.

    Does nothing if ``name`` already points to the table's location.
    """
    spark, layout = table.spark, table.layout
    location = files.qualify_path(spark, table.location)
    if spark.catalog.tableExists(name):
        old_location = get_table_properties(spark, name).get("folder")
        if old_location == location:
            return
        if old_location is None:
            raise FileExistsError(
                f"the catalog has something else under the name {name}"
            )
        logger.warning(
            "%s now stands for %s, and no longer for %s", name, location, old_location
        )
    properties = {
        "folder": location,
        "partition_key": ",".join(layout.partition_key),
        "newest_first": ",".join(layout.newest_first),
    }
    properties_sql = ", ".join(
        f"{key} = {quote_sql_string(value)}" for key, value in properties.items()
    )
    columns, key = (
        ", ".join(map(sql_name, names)) for names in (table.schema.names, layout.key)
    )
    spark.sql(f"""CREATE OR REPLACE VIEW {name} TBLPROPERTIES ({properties_sql}) AS
        SELECT {columns} FROM (
            SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {INCREMENT} DESC) AS newness
            FROM (SELECT * FROM {sql_name("parquet", location)} DISTRIBUTE BY {key})
        ) WHERE newness = 1 AND {REMOVED} IS NULL""")
