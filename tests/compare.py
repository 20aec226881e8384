"""Helpers for comparing results with each other and with DuckDB, ignoring row order."""

import contextlib
import io
import math
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tillroll.sources.datasets import SCHEMAS, location

# Ratios and fitted values depend on summation order. All other doubles must match exactly.
INEXACT_COLUMNS = {
    "cumulative_share",
    "day_share",
    "intercept",
    "lift",
    "max_share_gap",
    "residual_rms",
    "slope",
}


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{location(data_dir, name)}'")
        return connection.sql(sql).to_arrow_table()


def to_records(rows: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries."""
    return rows.toArrow().to_pylist()


def tuples(rows: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    values = [tuple(row.values()) for row in to_records(rows)]
    return sorted(values, key=lambda row: list(map(_sort_key, row)))


def count_rows_on_disk(directory: str | Path) -> int:
    """Count the rows in all Parquet files under a directory, including stale ones."""
    return sum(
        pq.read_metadata(file).num_rows for file in Path(directory).rglob("*.parquet")
    )


def get_executed_plan(rows: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    rows.toArrow()
    with contextlib.redirect_stdout(io.StringIO()) as output:
        rows.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


def rows_per_shuffle(rows: DataFrame) -> list[float]:
    """Execute the query and return each shuffle's actual row count, to three significant digits."""
    rows.toArrow()
    with contextlib.redirect_stdout(io.StringIO()) as output:
        rows.explain("formatted")
    counts = re.findall(r"ShuffleQueryStage .*rowCount=([\d.E+]+)", output.getvalue())
    return [float(count) for count in counts]


def _type_name(data_type: pa.DataType) -> str:
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, float) and math.isnan(value):
        return (2,)
    return (1, value)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return sorted(zip(*[map(_sort_key, column.to_pylist()) for column in columns]))


def _values_match(name: str, left: tuple, right: tuple) -> bool:
    if name in INEXACT_COLUMNS and len(left) == len(right) == 2:
        return math.isclose(left[1], right[1], rel_tol=1e-9, abs_tol=1e-7)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both results have the same columns, types and rows, ignoring row order."""
    actual, expected = (
        rows.toArrow() if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert list(map(_type_name, actual.schema.types)) == list(
        map(_type_name, expected.schema.types)
    )
    for left, right in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert left == right or all(
            map(_values_match, actual.column_names, left, right)
        ), (left, right)
    assert actual.num_rows == expected.num_rows
