"""Row count metrics reported by pipeline stages."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import create_literal_df

logger = logging.getLogger(__name__)


class StageReport(NamedTuple):
    """Row counts for one stage: read, sent to the target, quarantined, and final target size."""

    stage: str
    rows_read: int
    rows_sent: int
    rows_set_aside: int
    rows_stored: int

    def logged(self) -> "StageReport":
        """Log the report and return it."""
        logger.info("%s: %d rows read, %d sent, %d set aside, %d stored", *self)
        return self


def reports_to_dataframe(
    spark: SparkSession, reports: Sequence[StageReport]
) -> DataFrame:
    """Return a DataFrame with one row per report."""
    count_columns_ddl = ", ".join(f"{name} bigint" for name in StageReport._fields[1:])
    return create_literal_df(spark, reports, f"stage string, {count_columns_ddl}")
