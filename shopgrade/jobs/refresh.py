"""Incrementally load changed snapshots and rescore only the affected merchants."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    current_timestamp,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    when,
)

from shopgrade.config import ScoringOptions
from shopgrade.gold import GOLD_TABLES, GoldTable, StoredGold, get_platform_tables
from shopgrade.jobs.score import store_scores, read_signals
from shopgrade.jobs.transform import build_load_digests, upsert_digests
from shopgrade.operators.digest import digest, is_accepted, validation_results
from shopgrade.operators.manifest import (
    SOURCE_KEY,
    is_platform_requested,
    compare_with_cursor,
    snapshot_manifest,
)
from shopgrade.operators.relational import (
    empty_frame,
    latest_by,
    salted_join,
    union_all,
)
from shopgrade.operators.scoring import score_selected_clients, score_requests
from shopgrade.sources.listing import FILE_ID
from shopgrade.sources.snapshots import (
    SNAPSHOT_FILE_NAME,
    VERSION_KEY,
    filter_by_keys,
    select_snapshots,
    snapshot_path,
)
from shopgrade.storage.schemas import CURSOR, SCORES
from shopgrade.storage.scratch import materialize
from shopgrade.storage.table import KeyedTable

_OUTCOMES = ("unchanged", "loaded", "failed")
_REQUEST_COLUMNS = (
    "client_key",
    "request_id",
    "platforms",
    "months_back",
    "aggregate_last_n",
)


def _filter_loaded(outcomes: DataFrame) -> DataFrame:
    return outcomes.filter(col("outcome") == "loaded")


@dataclass(frozen=True)
class IncrementalRefresh:
    """An incremental refresh of gold tables and scores from a snapshot store.

    Writes gold rows, then scores, then the cursor. Every write is an upsert and the cursor is updated last, so the job
    is idempotent: a run that fails at any point can be retried without losing or duplicating data.

    Attributes:
        objects: The snapshot store.
        gold_path: Directory of the gold tables and the quarantine.
        cursor_path: Path to the table that tracks the last loaded generation for each client and platform.
        score_path: Path to the score table.
        options: The scoring date and parameters.
        web_daily_path: Optional path to the daily web table.
    """

    objects: DataFrame
    gold_path: str
    cursor_path: str
    score_path: str
    options: ScoringOptions
    web_daily_path: str | None = None

    @property
    def gold(self) -> StoredGold:
        """The gold tables."""
        return StoredGold(self.objects.sparkSession, self.gold_path)

    @property
    def cursor(self) -> KeyedTable:
        """The cursor table."""
        return KeyedTable(self.objects.sparkSession, self.cursor_path, CURSOR)

    @property
    def _located(self) -> list[str]:
        """A list with the file ID column if the snapshot store has one, otherwise an empty list."""
        return [FILE_ID] if FILE_ID in self.objects.columns else []

    def adopt(self, cursor: DataFrame, digests: DataFrame | None = None) -> None:
        """Migrate from a legacy system by loading the versions its cursor marks as loaded and storing that cursor.

        Invalid versions are not quarantined, since the legacy system was responsible for reporting them. Pass the
        store's `digests` for all gold tables, e.g. from a full load elsewhere, to avoid parsing the snapshots again.
        """
        last_generation = (
            regexp_extract("last_generation", r"^-?\d+\z", 0)
            .try_cast("decimal(38, 0)")
            .alias("reached")
        )
        watermarks = compare_with_cursor(
            snapshot_manifest(self.objects), cursor
        ).select("client_key", "folder", last_generation)
        versions = select_snapshots(self.objects).select(*VERSION_KEY, *self._located)
        joined_df = salted_join(
            versions, watermarks, ["client_key", "folder"], spread_by="generation"
        )
        loaded_versions = materialize(
            joined_df.filter(col("generation") <= col("reached"))
        )
        if digests is None:
            digests = digest(
                filter_by_keys(self.objects, loaded_versions),
                [table.extract for table in GOLD_TABLES],
                versions=loaded_versions,
            )
        else:
            digests = materialize(
                digests.drop("rejected_body").join(
                    loaded_versions, list(VERSION_KEY), "left_semi"
                )
            )
        upsert_digests(digests, self.gold)
        self.cursor.upsert(cursor)

    def _load(
        self, changed_versions: DataFrame, tables: Sequence[GoldTable]
    ) -> DataFrame:
        """Load the changed versions and return their digests.

        Previously failed versions are retried from the quarantine and removed from it once accepted. The snapshot
        store is therefore scanned only for new versions, no matter how old the failed ones are.
        """
        quarantine = self.gold.quarantine()
        upload_key = [*VERSION_KEY, "updated_at"]
        quarantined_df = quarantine.read(near=changed_versions).filter(
            col("path") == snapshot_path()
        )
        retry_df = quarantined_df.select(
            *upload_key, lit(SNAPSHOT_FILE_NAME).alias("file_name"), "body"
        )
        new_df = filter_by_keys(
            self.objects,
            materialize(changed_versions.join(quarantined_df, upload_key, "left_anti")),
        )
        digests = build_load_digests(
            union_all([new_df, retry_df]), tables, versions=changed_versions
        )
        upsert_digests(digests, self.gold.create(), tables, keep_newer=False)
        recovered_keys = quarantined_df.select(*quarantine.spec.key).join(
            digests.filter(is_accepted()), upload_key, "left_semi"
        )
        if not recovered_keys.isEmpty():
            quarantine.delete(recovered_keys)
        return digests

    def load_changes(self, requests: DataFrame | None = None) -> DataFrame:
        """Load the current version of each changed snapshot and return the `outcome` for each manifest row.

        If `requests` is given (one per client), only those clients and their requested `platforms` are considered.
        """
        manifest = snapshot_manifest(self.objects, *self._located)
        if requests is not None:
            requested_df = manifest.join(
                requests.select("client_key", "platforms"), "client_key"
            )
            manifest = requested_df.filter(
                is_platform_requested(col("platforms"), col("platform"))
            ).drop("platforms")
        comparison_df = materialize(compare_with_cursor(manifest, self.cursor.read()))
        changed_versions = comparison_df.filter(isnotnull("change"))
        tables = self.gold.as_created(
            get_platform_tables(
                changed_versions.agg(collect_set("platform")).first()[0]
            )
        )
        if not tables:
            return comparison_df.select(
                *SOURCE_KEY, "generation", lit("unchanged").alias("outcome")
            )
        digests = self._load(changed_versions, tables)

        outcome = (
            when(isnull("change"), "unchanged")
            .when(col("accepted"), "loaded")
            .otherwise("failed")
        )
        validated_df = comparison_df.join(
            validation_results(digests), [*VERSION_KEY, "platform"], "left"
        )
        existing_df = validated_df.filter(isnull("change") | isnotnull("accepted"))
        return materialize(
            existing_df.select(*SOURCE_KEY, "generation", outcome.alias("outcome"))
        )

    def rescore(
        self, outcomes: DataFrame, requests: DataFrame | None = None
    ) -> DataFrame:
        """Score every client with a loaded snapshot, even one that produced no rows, and store the scores."""
        affected_clients = _filter_loaded(outcomes).select("client_key")
        gold = replace(self.gold, clients=affected_clients)
        if affected_clients.isEmpty():
            scores = empty_frame(
                affected_clients.sparkSession,
                "client_key string, status string, score bigint",
            )
        elif requests is None:
            signals = read_signals(
                gold, self.web_daily_path, self.options.lookback_start
            )
            scores = score_selected_clients(signals, self.options, affected_clients)
        else:
            signals = read_signals(gold, self.web_daily_path)
            scores = score_requests(
                signals,
                requests.join(affected_clients, "client_key", "left_semi"),
                self.options,
            )
        return store_scores(
            scores.select("client_key", "status", "score"), self.score_path
        )

    def advance_cursor(self, outcomes: DataFrame) -> None:
        """Record the loaded generations. Failed snapshots keep their previous cursor and are retried next run."""
        cursor_columns = {
            "last_generation": col("generation").cast("string"),
            "last_updated": current_timestamp(),
        }
        self.cursor.upsert(_filter_loaded(outcomes).withColumns(cursor_columns))

    def progress(self) -> DataFrame:
        """Return each client's `stored_score` and the highest `generation` across its cursors."""
        scores = KeyedTable(self.objects.sparkSession, self.score_path, SCORES).read()
        max_generation = F.max(col("last_generation").try_cast("bigint")).alias(
            "generation"
        )
        cursors = self.cursor.read().groupBy("client_key").agg(max_generation)
        return scores.withColumnRenamed("score", "stored_score").join(
            cursors, "client_key", "full"
        )

    def run(self, requests: DataFrame | None = None) -> DataFrame:
        """Refresh every client in the store or, if `requests` is given, each requester using its latest request.

        A request specifies `platforms`, `months_back` and `aggregate_last_n`. Returns one row per client with its
        counts of `unchanged`, `loaded` and `failed` platforms, its scoring `status` and its `score`. Clients with
        nothing loaded get the status `skipped` and a score of 0.
        """
        if requests is not None:
            latest_requests = latest_by(
                requests, ["client_key"], "requested_at", "request_id"
            )
            requests = materialize(latest_requests.select(*_REQUEST_COLUMNS))
        outcomes = self.load_changes(requests)
        scores = self.rescore(outcomes, requests)
        self.advance_cursor(outcomes)

        outcome_counts = [
            count_if(col("outcome") == outcome).alias(outcome) for outcome in _OUTCOMES
        ]
        report = outcomes.groupBy("client_key").agg(*outcome_counts)
        if requests is not None:
            report = (
                requests.select("client_key", "request_id")
                .join(report, "client_key", "left")
                .fillna(0, _OUTCOMES)
            )
        is_skipped = col("loaded") == 0
        return report.join(scores, "client_key", "left").withColumns(
            {
                "status": when(is_skipped, "skipped").otherwise(col("status")),
                "score": when(is_skipped, 0).otherwise(col("score")),
            }
        )
