"""Raw table access and reference dates shared by the built-in pipelines."""

from calendar import monthrange
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shopgrade.concurrency import run_concurrently
from shopgrade.config import ScoringOptions
from shopgrade.gold import (
    ADS_MONTHLY,
    SALES_MONTHLY,
    SOCIAL_METRICS,
    DerivedGold,
    GoldTable,
    StoredGold,
)
from shopgrade.jobs.transform import load_snapshots
from shopgrade.operators.digest import digest, digest_latest
from shopgrade.operators.history import score_history
from shopgrade.operators.monitoring import with_outcomes
from shopgrade.operators.overlays import OVERLAY_EXTRACTS
from shopgrade.operators.signals import Signals, scoring_tables
from shopgrade.platforms.base import Extract
from shopgrade.session import configure
from shopgrade.sources.snapshots import select_snapshots
from shopgrade.sources.tables import read_object_table, read_table
from shopgrade.storage.scratch import scratch_folder

AS_OF = date(2025, 6, 30)
OPTIONS = ScoringOptions(AS_OF)

_SCORING_EXTRACTS = tuple(table.extract for table in scoring_tables(has_web_daily=True))


def month_start(months_ago: int) -> date:
    """Return the first day of the month `months_ago` months before `AS_OF`."""
    return ScoringOptions(AS_OF, months_back=months_ago).lookback_start


def get_month_end(months_ago: int) -> date:
    """Return the last day of the month `months_ago` months before `AS_OF`."""
    start = month_start(months_ago)
    return start.replace(day=monthrange(start.year, start.month)[1])


class Portfolio:
    """The raw tables of a portfolio, each stored as `<data_dir>/<name>.parquet`."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = configure(spark)
        self.data_dir = data_dir

    def path(self, name: str) -> str:
        """Return the path of a raw table."""
        return f"{self.data_dir}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a raw table."""
        return read_table(self.spark, name, self.path(name))

    @cached_property
    def objects(self) -> DataFrame:
        """The snapshot object table."""
        return read_object_table(self.spark, self.path("snapshot_objects"))

    @cached_property
    def clients(self) -> DataFrame:
        """The distinct keys of clients with at least one snapshot."""
        return select_snapshots(self.objects).select("client_key").distinct()

    @cached_property
    def workspace(self) -> str:
        """A new scratch directory for this run's output tables."""
        return scratch_folder(self.spark)

    def digests(self, *extracts: Extract) -> DataFrame:
        """Parse the snapshots once for all of the given extracts."""
        return digest(self.objects, extracts)

    def derived_gold(self, *tables: GoldTable) -> DerivedGold:
        """Compute the given gold tables from the snapshots without writing the tables to storage."""
        return DerivedGold(self.digests(*[table.extract for table in tables]))

    def load_gold(
        self, tables: Sequence[GoldTable], monthly: bool = False
    ) -> tuple[StoredGold, DataFrame]:
        """Load the given gold tables into the workspace and return them with the snapshot digests."""
        gold = StoredGold(self.spark, f"{self.workspace}/gold").create(tables, monthly)
        return gold, load_snapshots(self.objects, gold, tables)

    def commercial_signals(self, with_profiles: bool = False) -> Signals:
        """Build the sales, ad and daily web traffic signals, optionally including social profiles."""
        gold = self.derived_gold(
            SALES_MONTHLY, ADS_MONTHLY, *([SOCIAL_METRICS] if with_profiles else [])
        )
        signals = Signals.commercial(
            gold, self.table("ga_daily"), OPTIONS.lookback_start
        )
        return (
            replace(signals, social_metrics=gold.read(SOCIAL_METRICS))
            if with_profiles
            else signals
        )

    def signals(
        self, overlays: bool = False, since: date | None = OPTIONS.lookback_start
    ) -> Signals:
        """Build all scoring inputs. Each snapshot is parsed for either the gold tables or the overlays, never both."""

        def build_gold_signals() -> Signals:
            return Signals.from_gold(
                DerivedGold(self.digests(*_SCORING_EXTRACTS)),
                self.table("ga_daily"),
                since,
            )

        def build_overlay_digests() -> DataFrame:
            return digest_latest(self.objects, OVERLAY_EXTRACTS)

        if not overlays:
            return build_gold_signals()
        signals, digests = run_concurrently(
            self.spark, [build_gold_signals, build_overlay_digests]
        )
        return signals.with_overlays(digests)

    def history(self, as_of_dates: Sequence[date]) -> DataFrame:
        """Compute point-in-time scores, using only the data available on each of the given dates."""
        return score_history(
            self.digests(*_SCORING_EXTRACTS),
            self.table("ga_daily"),
            as_of_dates,
            OPTIONS,
        )

    def outcomes(self) -> DataFrame:
        """Return the scores from six months ago, labelled with whether each client later became delinquent."""
        return with_outcomes(
            self.history([get_month_end(6)]),
            self.table("debt_records"),
            month_start(5),
            month_start(0),
        )
