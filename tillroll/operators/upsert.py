"""Upsert operators for keyed rows. Rows are reduced map-side before every shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when

from tillroll.operators.dedup import keep_last


def _union_changes(
    stored: DataFrame, changes: DataFrame, order: Sequence[str]
) -> DataFrame:
    required_columns = dict.fromkeys([*stored.columns, *order])
    return stored.withColumn("_is_change", lit(False)).unionByName(
        changes.select(*required_columns, lit(True).alias("_is_change")),
        allowMissingColumns=True,
    )


def replace_rows(
    stored: DataFrame, changes: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Upsert the latest change per key by ``order``, overwriting every column, even with nulls."""
    combined_df = _union_changes(stored, changes, order)
    return keep_last(combined_df, keys, ["_is_change", *order]).select(*stored.columns)


def replace_rows_gathered(
    stored: DataFrame, changes: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Upsert like :func:`replace_rows`, partitioning the result by the first key column.

    The changes are deduplicated separately so that the stored rows are shuffled only once.
    """
    combined_df = _union_changes(
        stored, keep_last(changes, keys, order), order=[]
    ).repartition(keys[0])
    return keep_last(combined_df, keys, ["_is_change"]).select(*stored.columns)


def upsert_if_newer(
    stored: DataFrame, changes: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Upsert changes, replacing a stored row only if the change is newer by ``order``.

    Stored rows must also have the ``order`` columns. The upsert is idempotent, and changes can be
    applied in any order.
    """
    return keep_last(stored.unionByName(changes.select(*stored.columns)), keys, order)


def replace_known_fields(
    stored: DataFrame, changes: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Upsert the latest non-null value of each column, so nulls never overwrite existing values."""
    order_key = struct(*order) if len(order) > 1 else col(order[0])
    update_aliases = {
        name: f"_new_{name}" for name in stored.columns if name not in keys
    }
    updates_df = changes.groupBy(*keys).agg(
        *[
            max_by(name, when(col(name).isNotNull(), order_key)).alias(alias)
            for name, alias in update_aliases.items()
        ]
    )
    merged_columns = {
        name: coalesce(alias, name) for name, alias in update_aliases.items()
    }
    return (
        stored.join(updates_df, list(keys), "full")
        .withColumns(merged_columns)
        .select(*stored.columns)
    )
