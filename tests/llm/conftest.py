"""Fixtures for the corpus operators."""

from collections.abc import Callable

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


@pytest.fixture(scope="session")
def frame(spark: SparkSession) -> Callable[[str, list[tuple]], DataFrame]:
    """Return a factory that builds a DataFrame from a DDL schema and rows.

    Nested types are supported. The result is coalesced to at most two partitions.
    """

    def create_df(schema: str, rows: list[tuple]) -> DataFrame:
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        table = pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
        return spark.createDataFrame(table).coalesce(2)

    return create_df
