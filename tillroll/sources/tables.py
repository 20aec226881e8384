"""Tables stored as plain partitioned Parquet, with writes staged and then moved into place.

Each write is committed atomically as one ``increment=N`` folder. A failed job therefore leaves
existing rows readable, and a job can read the table that it overwrites. Superseded data is moved
to ``_replaced``, which readers ignore and a retention policy may purge.

In a keyed table, an append is a merge-on-read upsert: each key resolves to its row in the highest
increment. Write cost is thus proportional to the changed rows, and :meth:`Table.compact` merges
the increments when reads become slow. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lit, when
from pyspark.sql.types import StructField, StructType

from tillroll.operators.dedup import keep_last
from tillroll.operators.joins import broadcast_if_small, join_lookup, prefilter_by_keys
from tillroll.sources import files

# The version column that orders a key's rows, and the tombstone flag that marks it as deleted.
INCREMENT, REMOVED = "increment", "is_removed"

# Spark's folder name for a null partition value, and the placeholder partition for empty writes.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_NO_ROWS = "__NO_ROWS__"
_LAYOUT_PROPERTY = "tillroll.layout"

# Values in these columns rarely repeat, so dictionary encoding only slows down writes.
_HIGH_CARDINALITY_COLUMNS = {
    ("seq", "bigint"),
    ("source_seq", "bigint"),
    ("transaction_id", "string"),
    ("transaction_date", "string"),
    ("amount", "double"),
    ("daily_total", "double"),
}


class SchemaMismatchError(ValueError):
    """Raised when the data to be written does not match the table's column names and types."""


@dataclass(frozen=True)
class Layout:
    """A table's key and physical layout, stored in the schema metadata of its files.

    Attributes:
        partition_key: Columns used to co-locate rows with equal values.
        newest_first: The remaining key columns, sorted descending within a partition key.
        split_by: Low-cardinality SQL expression, such as a month. Each value defines a *partition*
            that can be read independently. In a keyed table it may reference only key columns.
        notes: Names and types of optional metadata columns, used only by some writers and readers.
    """

    partition_key: Sequence[str] = ()
    newest_first: Sequence[str] = ()
    split_by: str | None = None
    notes: Mapping[str, str] = field(default_factory=dict)

    @property
    def key(self) -> list[str]:
        """The primary key columns."""
        return [*self.partition_key, *self.newest_first]

    def as_json(self) -> str:
        """Serialize the layout to the JSON stored in the schema metadata."""
        return json.dumps(asdict(self))

    def own_columns(self, schema: StructType) -> StructType:
        """Return the schema without the metadata columns and the tombstone flag."""
        data_fields = [f for f in schema if f.name not in (*self.notes, REMOVED)]
        return StructType([StructField(f.name, f.dataType) for f in data_fields])

    def with_notes(self, df: DataFrame) -> DataFrame:
        """Add any missing metadata columns as typed nulls."""
        missing_columns = [name for name in self.notes if name not in df.columns]
        return df.withColumns(
            {name: lit(None).cast(self.notes[name]) for name in missing_columns}
        )

    def count_by_partition(self, df: DataFrame, *extra_group_by: Column) -> DataFrame:
        """Return the row ``count`` per partition, with the partition name in ``part``."""
        counts_df = df.groupBy(
            expr(self.split_by or "null").alias("part"), *extra_group_by
        ).count()
        partition_name = coalesce(col("part").cast("string"), lit(_NULL_PARTITION))
        return counts_df.withColumn("part", partition_name)


def tombstone_when(condition: Column) -> Column:
    """Build a tombstone flag: matching rows delete their key when appended to a keyed table."""
    return when(condition, True).alias(REMOVED)


def validate_schema(actual: StructType, expected: StructType, location: str) -> None:
    """Raise :class:`SchemaMismatchError` unless both schemas have the same column names and types."""
    actual_types, expected_types = (
        {f.name: f.dataType.simpleString() for f in schema}
        for schema in (actual, expected)
    )
    if actual_types != expected_types:
        raise SchemaMismatchError(
            f"{location} holds {expected.simpleString()}, not {actual.simpleString()}"
        )


class Table:
    """A Parquet table at a location, using the given layout or, by default, its stored layout.

    Any Parquet files can be read as a table. The first write migrates them to the layout.
    """

    def __init__(
        self, spark: SparkSession, location: str, layout: Layout | None = None
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self._layout = layout
        self._stored: tuple[StructType, Layout | None] | None = None
        self._replacement = f"{self.location}/_replacement"

    @property
    def layout(self) -> Layout:
        """The table's key and physical layout."""
        return self._layout or (self.exists() and self._as_stored()[1]) or Layout()

    @property
    def schema(self) -> StructType:
        """The table's schema, excluding the metadata columns and the tombstone flag."""
        return self.layout.own_columns(self._as_stored()[0])

    def exists(self) -> bool:
        """Return whether the table exists and can be read."""
        return bool(self._stored or files.list_names(self.spark, self._root()))

    def create(self, schema: StructType) -> Table:
        """Create the table, or only validate the schema if it already exists."""
        if self.exists():
            validate_schema(self.layout.own_columns(schema), self.schema, self.location)
        else:
            self.append(_no_rows(self.spark, schema))
        return self

    def read(
        self,
        partitions: Collection[str] | None = None,
        keys_df: DataFrame | None = None,
        with_notes: bool = False,
        screen: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current rows, pruning to ``partitions`` where the stored layout allows it.

        ``keys_df`` holds a subset of the key columns. It is semi-joined before deduplication, so
        only matching rows are sorted and returned. ``screen`` holds full keys and is an approximate
        prefilter: it allows a few false positives, but drops the other rows without shuffling them.
        The result remains valid until rows are replaced.
        """
        is_keyed = bool((self._as_stored()[1] or Layout()).key)
        folders = self._folders(partitions)
        needs_dedup = is_keyed and len(folders) > len(set(folders.values()))
        df = self._scan(list(folders), needs_dedup)
        if screen is not None:
            df = prefilter_by_keys(df, screen, self.layout.key)
        if keys_df is not None:
            df = join_lookup(df, keys_df, keys_df.columns, "left_semi")
        if needs_dedup:
            # A key has at most one row per increment, so there is no skew. Map-side deduplication
            # would save little and make each task sort all the files that it scans.
            key_columns = self._as_stored()[1].key
            df = keep_last(df.repartition(*key_columns), key_columns, [INCREMENT])
        if is_keyed:
            df = df.filter(col(REMOVED).isNull())
        return df.select(*self.schema.names, *(self.layout.notes if with_notes else ()))

    def look_up(self, df: DataFrame) -> DataFrame:
        """Return the stored rows whose key appears in ``df``, including metadata columns."""
        row_counts = self.partitions_of(df)
        keys_df = broadcast_if_small(
            df.select(*self.layout.key).distinct(), sum(row_counts.values())
        )
        return self.read(row_counts, keys_df, with_notes=True)

    def count(self, partitions: Collection[str] | None = None) -> int:
        """Count the rows that :meth:`read` returns."""
        return self.read(partitions).count() if self._folders(partitions) else 0

    def partitions(self) -> set[str]:
        """Return the names of the stored partitions."""
        return set(self._folders().values()) - {None}

    def partitions_of(self, df: DataFrame) -> dict[str, int]:
        """Count the rows of ``df`` per table partition."""
        return dict(self.layout.count_by_partition(df).collect())

    def last_token(self) -> str | None:
        """Return the most recently committed idempotency token, if any."""
        return self._last_marked()[1]

    def written_with_last_token(self) -> DataFrame:
        """Return the rows written with the most recent idempotency token."""
        return self._scan([self._last_marked()[0]]).select(*self.schema.names)

    def append(
        self, df: DataFrame, token: str | None = None, removed: DataFrame | None = None
    ) -> int:
        """Append rows, creating the table if needed. Return the number of rows written.

        For a keyed table, ``df`` must have one row per key. Keys in ``removed`` are deleted and
        must not also appear in ``df``. The write is a no-op if ``token`` equals :meth:`last_token`,
        which makes retries idempotent.
        """
        if token and token == self.last_token():
            return 0
        if removed is not None:
            tombstones_df = removed.select(*self.layout.key, lit(True).alias(REMOVED))
            df = df.unionByName(tombstones_df, allowMissingColumns=True)
        self._adopt_layout()
        return self._write(df, token)

    def replace(self, df: DataFrame, token: str | None = None) -> int:
        """Overwrite the table, creating it if needed. Return the number of rows written."""
        return self._write(df, token, replaces=self.exists())

    def rewrite(
        self,
        partitions: Collection[str] | None,
        transform: Callable[[DataFrame], DataFrame],
        is_gathered: bool = False,
    ) -> int:
        """Overwrite partitions of a keyed table with ``transform`` applied to their current rows.

        The rows include the metadata columns. Pass None as ``partitions`` to rewrite all of them.
        Set ``is_gathered`` if the result is already repartitioned by the layout's partition key.
        Return the number of rows written.
        """
        self._adopt_layout()
        superseded_folders = self._folders(partitions)
        transformed_df = transform(self.read(partitions, with_notes=True))
        rows_written = self._write(transformed_df, is_gathered=is_gathered)
        # Archive the oldest folders first, so that a partial failure cannot restore deleted keys.
        self._set_aside(superseded_folders)
        return rows_written

    def compact(self) -> int:
        """Rewrite the current rows as a single increment and return the row count."""
        return self.replace(self.read(with_notes=True), self.last_token())

    def superseded(self) -> list[str]:
        """List the folders that no reader uses: replaced data and staging folders of killed jobs."""
        return files.glob_paths(self.spark, f"{self.location}/{{_replaced,_draft-*}}")

    def _root(self) -> str:
        """Return the data root, which is ``_replacement`` if an overwrite stopped mid-commit."""
        return (
            self._replacement
            if files.list_names(self.spark, self._replacement)
            else self.location
        )

    def _increments(self) -> list[str]:
        return files.glob_paths(self.spark, f"{self._root()}/{INCREMENT}=*")

    def _last_marked(self) -> Sequence[str | None]:
        """Return the folder and token of the latest write that has an idempotency token."""
        for folder in reversed(self._increments()):
            for marker_path in files.glob_paths(self.spark, f"{folder}/_token-*"):
                return marker_path.rsplit("/_token-", 1)
        return None, None

    def _all_folders(self) -> dict[str, str | None]:
        """Map each data folder, oldest first, to its partition name, or None if unpartitioned."""
        root = self._root()
        partition_folders = files.glob_paths(self.spark, f"{root}/{INCREMENT}=*/part=*")
        if partition_folders:
            return {
                folder: folder.rpartition("/part=")[2] for folder in partition_folders
            }
        return dict.fromkeys(self._increments() or [root])

    def _folders(
        self, partitions: Collection[str] | None = None
    ) -> dict[str, str | None]:
        return {
            folder: name
            for folder, name in self._all_folders().items()
            if name != _NO_ROWS
            and (partitions is None or name is None or name in partitions)
        }

    def _as_stored(self) -> tuple[StructType, Layout | None]:
        if not self.exists():
            raise FileNotFoundError(f"there is no table at {self.location}")
        if not self._stored:
            schema = self.spark.read.parquet(next(reversed(self._all_folders()))).schema
            layout_json = schema[0].metadata.get(_LAYOUT_PROPERTY)
            self._stored = schema, layout_json and Layout(**json.loads(layout_json))
        return self._stored

    def _scan(self, folders: list[str], with_increment: bool = False) -> DataFrame:
        schema = self.schema.add(REMOVED, "boolean")
        for name, data_type in self.layout.notes.items():
            schema.add(name, data_type)
        if not folders:
            return _no_rows(self.spark, schema)
        if with_increment:
            reader = self.spark.read.schema(schema.add(INCREMENT, "long"))
            return reader.option("basePath", self._root()).parquet(*folders)
        if folders == [self.location]:
            return self.spark.read.schema(schema).parquet(self.location)
        return self.spark.read.schema(schema).parquet(
            *folders, recursiveFileLookup=True
        )

    def _adopt_layout(self) -> None:
        self._finish_replacing()
        if self.exists():
            stored_layout = self._as_stored()[1]
            if not stored_layout or stored_layout.as_json() != self.layout.as_json():
                self.compact()

    def _write(
        self,
        df: DataFrame,
        token: str | None = None,
        replaces: bool = False,
        is_gathered: bool = False,
    ) -> int:
        layout = self.layout
        schema = layout.own_columns(df.schema)
        if self.exists():
            validate_schema(schema, self.schema, self.location)
            schema = self.schema
        increments = self._increments()
        name = f"{INCREMENT}={int(increments[-1].rpartition('=')[2]) + 1 if increments else 0:010d}"
        staging = files.OwnFolder(self.spark, self.location, "_draft")
        try:
            rows_written = _write_files(
                df, schema, layout, f"{staging.path}/{name}", is_gathered
            )
            if token:
                files.touch(self.spark, f"{staging.path}/{name}/_token-{token}")
            self._finish_replacing()
            target = self._replacement if replaces else self.location
            files.move(self.spark, f"{staging.path}/{name}", f"{target}/{name}")
        finally:
            staging.remove()
        self._stored = schema, layout
        if replaces:
            self._finish_replacing()
        return rows_written

    def _finish_replacing(self) -> None:
        for name in files.list_names(self.spark, self._replacement):
            old_names = files.list_names(self.spark, self.location)
            self._set_aside([f"{self.location}/{name}" for name in old_names])
            files.move(
                self.spark, f"{self._replacement}/{name}", f"{self.location}/{name}"
            )

    def _set_aside(self, paths: Collection[str]) -> None:
        archive_folder = f"{self.location}/_replaced/{uuid.uuid4().hex}"
        for index, path in enumerate(paths):
            files.move(
                self.spark, path, f"{archive_folder}/{index}-{path.rpartition('/')[2]}"
            )


def _no_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    null_columns = [lit(None).cast(f.dataType).alias(f.name) for f in schema]
    return spark.range(0).select(*null_columns).limit(0)


def _write_files(
    df: DataFrame, schema: StructType, layout: Layout, folder: str, is_gathered: bool
) -> int:
    if layout.newest_first and not is_gathered:
        df = df.repartition(*layout.partition_key)
    first_column, *other_columns = schema.names
    columns = [
        col(first_column).alias(
            first_column, metadata={_LAYOUT_PROPERTY: layout.as_json()}
        )
    ]
    columns += [*other_columns, *layout.notes]
    if layout.key:
        columns += [
            REMOVED if REMOVED in df.columns else expr(f"boolean(NULL) AS {REMOVED}")
        ]
    projected_df = df = layout.with_notes(df).select(*columns)

    partition_columns = ["part"] if layout.split_by else []
    if partition_columns:
        df = df.select("*", expr(layout.split_by).alias("part"))
    observation = Observation()
    df = df.observe(observation, F.count("*").alias("rows"))
    if layout.key:
        descending_columns = map(desc, layout.newest_first)
        df = df.sortWithinPartitions(
            *partition_columns, *layout.partition_key, *descending_columns
        )
    writer = df.write.partitionBy(*partition_columns).option("maxRecordsPerFile", 0)
    for name, _ in _HIGH_CARDINALITY_COLUMNS.intersection(df.dtypes):
        writer = writer.option(f"parquet.enable.dictionary#{name}", False)
    writer.parquet(folder)
    if partition_columns and not observation.get["rows"]:
        # An empty partitioned write creates no partitions, so add a placeholder to keep the schema.
        projected_df.limit(0).write.parquet(f"{folder}/part={_NO_ROWS}")
    return observation.get["rows"]
