"""Base class for streaming jobs."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shopgrade.storage.scratch import materialize, temporary_results
from shopgrade.storage.table import KeyedTable, TableSpec


@dataclass(frozen=True)
class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under `path`.

    After a stop or a failure, Spark replays the unfinished micro-batch. Every `store` implementation uses upserts, so
    the replay is idempotent.
    """

    spark: SparkSession
    path: str

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint. Process the available data and stop, or keep triggering at interval `every`."""

        def store_batch(batch: DataFrame, _: int) -> None:
            with temporary_results():
                self.store(batch)

        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.updates(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(store_batch)
        )
        return (
            writer.option("checkpointLocation", f"{self.path}/progress")
            .trigger(**trigger)
            .start()
        )

    def table(self, name: str, spec: TableSpec) -> KeyedTable:
        """Return the table `name` under the job's path."""
        return KeyedTable(self.spark, f"{self.path}/{name}", spec)

    def book(
        self,
        entries: DataFrame,
        ledger_spec: TableSpec,
        totals_spec: TableSpec,
        *aggs: Column,
    ) -> None:
        """Upsert entries into the `ledger` table, then recompute the affected keys of the `totals` table from it.

        A redelivered entry, however late, only overwrites itself. Duplicates within a batch are removed before they
        are shuffled. The key of `totals_spec` must be a subset of the key of `ledger_spec`.
        """
        entries = materialize(entries.distinct())
        ledger = self.table("ledger", ledger_spec)
        ledger.upsert(entries)
        affected = ledger.read(near=entries.select(*totals_spec.key))
        self.table("totals", totals_spec).upsert(
            materialize(affected.groupBy(*totals_spec.key).agg(*aggs))
        )

    @abstractmethod
    def updates(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame of the rows changed by each micro-batch."""

    @abstractmethod
    def store(self, batch: DataFrame) -> None:
        """Apply one micro-batch of updates to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current result from the stored tables."""
