"""Streaming jobs over the snapshot store."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    lag,
    timestamp_micros,
    unix_micros,
    when,
)

from shopgrade.config import ScoringOptions
from shopgrade.functions.dates import MICROS_PER_HOUR, time_bucket, utc_day
from shopgrade.gold import StoredGold
from shopgrade.jobs.score import read_signals
from shopgrade.jobs.transform import load_snapshots, upsert_digests
from shopgrade.jobs.web import WebRollup
from shopgrade.operators.digest import digest, is_accepted
from shopgrade.operators.scoring import score_selected_clients
from shopgrade.operators.signals import scoring_tables
from shopgrade.platforms import PLATFORM_CODES, PLATFORMS
from shopgrade.sources.snapshots import VERSION_KEY, select_snapshots
from shopgrade.storage.location import Location
from shopgrade.storage.schemas import VERSIONS
from shopgrade.storage.scratch import materialize
from shopgrade.storage.table import LogTable, Partitioning, TableSpec
from shopgrade.streaming.base import StreamJob

_SESSION_GAP_MICROS = 6 * MICROS_PER_HOUR

_BY_UPLOAD_MONTH = Partitioning("month", "upload_date", monthly=True)
_BY_SLOT_MONTH = Partitioning("month", "slot", monthly=True)

_VALIDATION_RESULTS_SPEC = TableSpec(
    "upload_date date, platform string, client_key string, folder string, generation bigint, reason string, "
    "n_bytes bigint",
    key=("upload_date", "platform", *VERSION_KEY),
    partitioning=_BY_UPLOAD_MONTH,
)
_HEALTH_SPEC = TableSpec(
    "upload_date date, platform string, snapshots bigint, rejected bigint, reject_rate double, n_bytes bigint",
    key=("upload_date", "platform"),
)
_UPLOADS_SPEC = TableSpec(
    "client_key string, slot timestamp, folder string, generation bigint, platform string, updated_at timestamp",
    key=("client_key", "slot", "folder", "generation"),
    partitioning=_BY_SLOT_MONTH,
)
_SLOTS_SPEC = TableSpec(
    "client_key string, slot timestamp, first_at timestamp, last_at timestamp, snapshots bigint, platform_bits bigint",
    key=("client_key", "slot"),
    partitioning=_BY_SLOT_MONTH,
)
_CLIENT_SCORES_SPEC = TableSpec(
    "client_key string, snapshots bigint, status string, score bigint",
    key=("client_key",),
)


class GoldLoads(StreamJob):
    """Maintains all eight gold tables in `<path>/gold`. A late-arriving older version only inserts new keys."""

    @property
    def gold(self) -> StoredGold:
        """The gold tables."""
        return StoredGold(self.spark, f"{self.path}/gold")

    def updates(self, objects: DataFrame) -> DataFrame:
        return objects

    def store(self, batch: DataFrame) -> None:
        load_snapshots(batch, self.gold)

    def result(self) -> DataFrame:
        """Return the row count and a control total for each gold table and client."""
        return self.gold.control_totals()


@dataclass(frozen=True)
class Rescoring(StreamJob):
    """Rescores a merchant on its full snapshot history whenever one of its snapshots is accepted.

    Web traffic comes from a monthly rollup, so each batch reads only the changes to the daily table.
    """

    options: ScoringOptions
    web_daily_path: str | None = None

    def updates(self, objects: DataFrame) -> DataFrame:
        return objects

    def store(self, batch: DataFrame) -> None:
        has_web_daily = (
            bool(self.web_daily_path)
            and Location(self.spark, self.web_daily_path).exists()
        )
        tables = scoring_tables(has_web_daily)
        gold = StoredGold(self.spark, f"{self.path}/gold").create(tables, monthly=True)
        tables = gold.as_created(tables)
        digests = digest(
            batch,
            [table.extract for table in tables],
            PLATFORMS,
            keep_rejected_bodies=True,
        )
        upsert_digests(digests, gold, tables)

        accepted = digests.filter(is_accepted())
        loaded_versions = LogTable(self.spark, f"{self.path}/loaded", VERSIONS)
        loaded_versions.append(accepted)
        clients = accepted.select("client_key")
        snapshot_counts = (
            loaded_versions.read(near=clients)
            .groupBy("client_key")
            .agg(count("*").alias("snapshots"))
        )
        web_path = self._current_web_rollup() if has_web_daily else None
        signals = read_signals(
            replace(gold, clients=clients), web_path, self.options.lookback_start
        )
        scores = score_selected_clients(signals, self.options, clients).select(
            "client_key", "status", "score"
        )
        self.table("standings", _CLIENT_SCORES_SPEC).upsert(
            materialize(snapshot_counts.join(scores, "client_key"))
        )

    def _current_web_rollup(self) -> str:
        rollup = WebRollup(self.spark, self.web_daily_path, f"{self.path}/web_rollup")
        rollup.update()
        return rollup.totals_path

    def result(self) -> DataFrame:
        """Return each client's accepted snapshot count with its latest status and score."""
        return self.table("standings", _CLIENT_SCORES_SPEC).read()


class IngestHealth(StreamJob):
    """Monitors each platform's daily upload volume and rejection rate, counting every version once."""

    def updates(self, objects: DataFrame) -> DataFrame:
        return objects

    def store(self, batch: DataFrame) -> None:
        self.book(
            digest(batch).withColumn("upload_date", utc_day(col("updated_at"))),
            _VALIDATION_RESULTS_SPEC,
            _HEALTH_SPEC,
            count("*").alias("snapshots"),
            count("reason").alias("rejected"),
            (count("reason") / count("*")).alias("reject_rate"),
            F.sum("n_bytes").alias("n_bytes"),
        )

    def result(self) -> DataFrame:
        return self.table("totals", _HEALTH_SPEC).read()


class UploadSessions(StreamJob):
    """Sessionizes each merchant's uploads, allowing gaps of at most six hours within a session.

    Uploads are pre-aggregated into six-hour tumbling windows (slots). All uploads in a slot share a session, so
    sessions are built by merging slots. A late upload that bridges two sessions therefore updates one stored row and
    needs no retraction, and a high-volume merchant's uploads are distributed across its slots.
    """

    def updates(self, objects: DataFrame) -> DataFrame:
        slot = timestamp_micros(
            time_bucket(col("updated_at"), _SESSION_GAP_MICROS) * _SESSION_GAP_MICROS
        )
        return select_snapshots(objects).drop("body").withColumn("slot", slot)

    def store(self, batch: DataFrame) -> None:
        bitmask = coalesce(
            *[
                when(col("platform") == code, 1 << i)
                for i, code in enumerate(PLATFORM_CODES)
            ]
        )
        self.book(
            batch,
            _UPLOADS_SPEC,
            _SLOTS_SPEC,
            F.min("updated_at").alias("first_at"),
            F.max("updated_at").alias("last_at"),
            count("*").alias("snapshots"),
            bit_or(bitmask).alias("platform_bits"),
        )

    def result(self) -> DataFrame:
        window = Window.partitionBy("client_key").orderBy("slot")
        gap_micros = unix_micros("first_at") - unix_micros(lag("last_at").over(window))
        slots = (
            self.table("totals", _SLOTS_SPEC)
            .read()
            .withColumn("opens", gap_micros > _SESSION_GAP_MICROS)
        )
        sessions = slots.withColumn("session", count_if("opens").over(window)).groupBy(
            "client_key", "session"
        )
        return sessions.agg(
            F.min("first_at").alias("started_at"),
            F.max("last_at").alias("ended_at"),
            F.sum("snapshots").alias("snapshots"),
            bit_count(bit_or("platform_bits")).cast("bigint").alias("platforms"),
        ).drop("session")
