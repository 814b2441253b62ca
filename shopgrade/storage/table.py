"""Append-only tables stored as plain Parquet.

Each write is one ordinary Spark write of the changed rows to a new directory, `<table>/batch=<n>`. The current row for
a key is the one in the latest batch, unless it is a tombstone (marked `deleted`). Write cost is therefore proportional
to the size of the change, and any reader can merge on read with one window function. Files are never overwritten or
deleted, so a DataFrame that was read earlier can still be recomputed after an executor is lost.
"""

import json
import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, fields
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull, lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType, TimestampType

from shopgrade.functions.arrays import build_struct
from shopgrade.functions.dates import month_start, utc_day
from shopgrade.operators.relational import empty_frame, latest_by, prefilter, union_all
from shopgrade.storage.location import NO_SIDECAR_FILE_OPTIONS, Location
from shopgrade.storage.scratch import materialize

_SPEC_FILE_NAME = "_table.json"
_BATCH_PREFIX = "batch="

# Row count per partition date. Dates are strings because Python dates only cover the years 1 to 9999. An unpartitioned
# table counts all its rows under None.
RowCounts = Mapping[str | None, int]


@dataclass(frozen=True)
class Partitioning:
    """A partition column, `column`, holding the UTC day or month of the date or timestamp key column `source`."""

    column: str
    source: str
    monthly: bool = False

    def value(self, rows: DataFrame) -> Column:
        """Return the partition date of each row."""
        day = F.col(self.source)
        if isinstance(rows.schema[self.source].dataType, TimestampType):
            day = utc_day(day)
        return month_start(day) if self.monthly else day

    def within(self, dates: Collection[str | None]) -> Column:
        """Return a partition filter that matches the given dates."""
        literals = ", ".join(f"DATE '{day}'" for day in dates if day is not None)
        return expr(f"{self.column} IN ({literals or 'NULL'})") | (
            isnull(self.column) & lit(None in dates)
        )


@dataclass(frozen=True)
class TableSpec:
    """A table definition. For an existing table, `columns` and `key` must match; other fields keep their stored values.

    Attributes:
        columns: The schema as a DDL string.
        key: The primary key columns. Files are sorted by them so that their statistics allow data skipping.
        partitioning: The date partitioning, if any.
        variant: The load strategy that the table was created for.
        rows_per_file: The approximate number of rows that one task writes.
    """

    columns: str
    key: tuple[str, ...]
    partitioning: Partitioning | None = None
    variant: str = ""
    rows_per_file: int = 5_000_000

    @property
    def folders(self) -> list[str]:
        """The partition column names: the date column, or none if the table is unpartitioned."""
        return [self.partitioning.column] if self.partitioning else []

    def count_by_date(self, rows: DataFrame) -> RowCounts:
        """Count rows per partition. The collected result is bounded by the number of distinct dates."""
        day = self.partitioning.value(rows) if self.partitioning else lit(None)
        return dict(rows.groupBy(day.cast("string").alias("day")).count().collect())

    def write(
        self,
        rows: DataFrame,
        counts: RowCounts,
        path: str,
        mode: str,
        *precedence: Column,
    ) -> None:
        """Write one row per key: the highest by `precedence`, or an arbitrary one if no precedence is given.

        `counts` is an upper bound on the rows per date. A single shuffle serves both deduplication and file layout.
        Large date partitions are split into hash buckets to spread them across tasks.
        """
        if self.partitioning:
            rows = rows.withColumn(
                self.partitioning.column, self.partitioning.value(rows)
            )
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        num_tasks = max(
            min(parallelism, len(counts)),
            math.ceil(sum(counts.values()) / self.rows_per_file),
        )
        bucket = pmod(
            xxhash64(*self.key),
            lit(math.ceil(max(counts.values()) / self.rows_per_file)),
        )
        shuffled = rows.withColumn("_piece", bucket).repartition(
            num_tasks, *self.folders, "_piece"
        )
        ordering = list(dict.fromkeys([*self.folders, *self.key, "_piece"]))
        latest = (
            latest_by(shuffled, ordering, *precedence or ["_piece"])
            .sortWithinPartitions(*ordering)
            .drop("_piece")
        )
        latest.write.options(**NO_SIDECAR_FILE_OPTIONS).parquet(
            path, mode, partitionBy=self.folders
        )


def read_table_spec(spark: SparkSession, path: str) -> TableSpec | None:
    """Read the spec of the table at `path`, or return None if the table does not exist."""
    spec_file = Location(spark, path) / _SPEC_FILE_NAME
    if not spec_file.exists():
        return None
    metadata = json.loads(spec_file.read_text())
    if metadata.keys() != {field.name for field in fields(TableSpec)}:
        raise ValueError(
            f"{path} holds a table of an earlier layout, which has to be loaded again"
        )
    partitioning = metadata["partitioning"] and Partitioning(**metadata["partitioning"])
    return TableSpec(
        **metadata | {"key": tuple(metadata["key"]), "partitioning": partitioning}
    )


class _BatchTable:
    """Base class that creates a table and reads and appends its batches."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec) -> None:
        self.spark = spark
        self.schema = StructType.fromDDL(spec.columns)
        self.spec = read_table_spec(spark, path) or spec
        self._root = Location(spark, path)
        if (self.spec.columns, self.spec.key) != (spec.columns, spec.key):
            raise ValueError(f"{path} holds a different table: {self.spec}")

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return (self._root / _SPEC_FILE_NAME).exists()

    def create(self) -> Self:
        """Write the table spec if it does not already exist."""
        if not self.exists():
            (self._root / _SPEC_FILE_NAME).write_text(
                json.dumps(asdict(self.spec), indent=2)
            )
        return self

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table does not exist.

        `near` prefilters on a subset of the key columns. The result includes every row that matches it on those
        columns, and may include a few false positives.
        """
        if near is None or not self._batches():
            return self._current(self._scan())
        near = self._conform(
            near, [name for name in self.spec.key if name in near.columns]
        )
        can_prune = (
            self.spec.partitioning and self.spec.partitioning.source in near.columns
        )
        stored = self._scan(self.spec.count_by_date(near) if can_prune else None)
        return prefilter(self._current(stored), near, near.columns)

    def query(self, files: str | None = None) -> str:
        """Build standard SQL for the current rows. `files` is an engine-specific file reference, Spark's by default."""
        files = files or f"parquet.`{self._root.qualified().replace('`', '``')}`"
        types = {field.name: field.dataType.simpleString() for field in self.schema}
        columns = [
            f"CAST({name} AS {dtype}) AS {name}"
            for name, dtype in (types | self._folder_types).items()
        ]
        return f"SELECT {', '.join(columns)} FROM {self._current_in(files)}"

    def register(self, name: str) -> None:
        """Register the table in the Spark catalog as a view over `query`, so it stays up to date automatically."""
        self.create()
        # Batch 0 is an empty file that lets readers infer the schema before any data is written.
        seed = self._root / "/".join(
            [
                f"{_BATCH_PREFIX}0",
                *(f"{column}=1970-01-01" for column in self.spec.folders),
            ]
        )
        if not seed.names("part-"):
            empty_df = empty_frame(
                self.spark, f"{self.spec.columns}, deleted boolean"
            ).drop(*self.spec.folders)
            empty_df.write.options(**NO_SIDECAR_FILE_OPTIONS).parquet(
                str(seed), "append"
            )
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {self.query()}")

    def copy_to(self, path: str) -> Self:
        """Copy the current rows to a new table, dropping superseded rows and compacting small files."""
        if Location(self.spark, path).names(""):
            raise FileExistsError(f"{path} is not empty")
        target = type(self)(self.spark, path, self.spec).create()
        rows = self.read()
        target._add(rows, self.spec.count_by_date(rows))
        return target

    def _current(self, stored: DataFrame) -> DataFrame:
        return stored.select(self.schema.names)

    def _current_in(self, files: str) -> str:
        return files

    @property
    def _folder_types(self) -> dict[str, str]:
        return {
            name: "date" for name in self.spec.folders if name not in self.schema.names
        }

    def _batches(self) -> list[int]:
        return sorted(
            {
                int(name.removeprefix(_BATCH_PREFIX))
                for name in self._root.names(_BATCH_PREFIX)
            }
            - {0}
        )

    def _scan(self, dates: Collection[str | None] | None = None) -> DataFrame:
        metadata_types = {"deleted": "boolean", "batch": "bigint"} | self._folder_types
        schema_ddl = ", ".join(
            [
                self.spec.columns,
                *(f"{name} {dtype}" for name, dtype in metadata_types.items()),
            ]
        )
        paths = [
            f"{self._root}/{_BATCH_PREFIX}{batch_id}" for batch_id in self._batches()
        ]
        if not paths:
            return empty_frame(self.spark, schema_ddl)
        stored = (
            self.spark.read.schema(schema_ddl)
            .option("basePath", str(self._root))
            .parquet(*paths)
        )
        return (
            stored.filter(self.spec.partitioning.within(dates))
            if dates is not None and self.spec.folders
            else stored
        )

    def _conform(
        self, rows: DataFrame, names: Sequence[str] | None = None
    ) -> DataFrame:
        target_fields = (
            self.schema if names is None else [self.schema[name] for name in names]
        )
        return rows.selectExpr(
            [
                f"CAST({field.name} AS {field.dataType.simpleString()})"
                for field in target_fields
            ]
        )

    def _add(self, rows: DataFrame, counts: RowCounts, *precedence: Column) -> None:
        """Write the next batch, unless there are no rows."""
        if counts:
            rows = (
                rows
                if "deleted" in rows.columns
                else rows.withColumn("deleted", lit(False))
            )
            batch_id = max(self._batches(), default=0) + 1
            self.spec.write(
                rows,
                counts,
                f"{self._root}/{_BATCH_PREFIX}{batch_id}",
                "errorifexists",
                *precedence,
            )

    def _add_unless_held(self, rows: DataFrame, precedence: Sequence[Column]) -> int:
        """Write rows that have a new key or higher precedence than the stored row, and return the input row count.

        Only the key and precedence columns of the stored rows are read.
        """
        self.create()
        rows = self._conform(rows)
        input_counts = counts = self.spec.count_by_date(rows)
        if counts and self._batches():
            key = struct(*self.spec.key)
            rank = build_struct(**{f"by{i}": col for i, col in enumerate(precedence)})
            stored = prefilter(
                self._current(self._scan(counts)), rows, self.spec.key[:1]
            )
            existing = stored.select(key.alias("_key"), rank.alias("_rank"))
            rows = materialize(
                rows.join(
                    existing,
                    (key == F.col("_key")) & (rank <= F.col("_rank")),
                    "left_anti",
                )
            )
            counts = self.spec.count_by_date(rows)
        self._add(rows, counts, *precedence)
        return sum(input_counts.values())

    def append(self, rows: DataFrame) -> None:
        """Insert only rows with new keys, which makes the append idempotent."""
        self._add_unless_held(rows, precedence=())


class LogTable(_BatchTable):
    """A table of immutable rows, whose directory can be read like any other Parquet dataset."""


class KeyedTable(_BatchTable):
    """A table with one current row per key. Key comparison is null-safe, and empty input writes no batch.

    Writes evaluate their input more than once, mostly for the keys alone, so it must not change between evaluations.
    """

    def upsert(self, rows: DataFrame, precedence: Sequence[Column] = ()) -> int:
        """Update rows with matching keys, insert the rest, and return the input row count.

        Without `precedence`, input rows that share a key must be identical, and no stored data is read. With it, the
        highest-ranked row per key by those columns becomes current, and ties keep the stored row.
        """
        if precedence:
            return self._add_unless_held(rows, precedence)
        rows = self._conform(rows)
        counts = self.spec.count_by_date(rows)
        self.create()._add(rows, counts)
        return sum(counts.values())

    def delete(self, keys: DataFrame) -> None:
        """Delete the rows with the given keys."""
        self.replace(
            keys.select(*self.spec.key), empty_frame(self.spark, self.spec.columns)
        )

    def replace(self, old: DataFrame, new: DataFrame) -> None:
        """Replace `old`, a subset of the current rows, with `new`, writing only the differences in a single batch."""
        new = self._conform(new)
        key = struct(*self.spec.key)
        old = self._conform(union_all([old, new.limit(0)]))
        deletes = old.select(*self.spec.key).join(
            new.select(key.alias("_key")), key == F.col("_key"), "left_anti"
        )
        deltas = [
            new.subtract(old).withColumn("deleted", lit(False)),
            deletes.withColumn("deleted", lit(True)),
        ]
        changes = materialize(union_all(deltas))
        self.create()._add(changes, self.spec.count_by_date(changes))

    @property
    def _merge_key(self) -> list[str]:
        """The key columns plus the partition column.

        The partition date is derived from the key. Including it lets Spark push date filters below the window and
        prune partitions.
        """
        return list(dict.fromkeys([*self.spec.key, *self.spec.folders]))

    def _current(self, stored: DataFrame) -> DataFrame:
        # Keys are unique within a batch, so a single batch needs no deduplication.
        merged = (
            latest_by(stored, self._merge_key, "batch")
            if len(self._batches()) > 1
            else stored
        )
        return merged.filter(~F.col("deleted")).select(self.schema.names)

    def _current_in(self, files: str) -> str:
        row_number = f"row_number() OVER (PARTITION BY {', '.join(self._merge_key)} ORDER BY batch DESC)"
        return f"(SELECT *, {row_number} AS recency FROM {files}) AS versions WHERE recency = 1 AND NOT deleted"
