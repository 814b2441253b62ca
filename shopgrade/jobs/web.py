"""Derived tables that can replace the raw daily web table in scoring: a backfilled table and a monthly rollup."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, replace, xxhash64

from shopgrade.functions.dates import month_start, parse_compact_date
from shopgrade.operators.digest import digest
from shopgrade.operators.web import backfill_web_days, sum_by_month, web_days
from shopgrade.platforms import web
from shopgrade.sources.listing import (
    FILE_ID,
    file_id,
    collect_file_ids,
    is_from_files,
    scan_files,
)
from shopgrade.sources.tables import SCHEMAS, read_web_daily
from shopgrade.storage.scratch import materialize
from shopgrade.storage.table import KeyedTable, Partitioning, TableSpec

# The key also includes the date string, `ga_date`, so that scoring's filter on it is pushed down to the file scan.
_FILLED_DAILY_SPEC = TableSpec(
    f"{SCHEMAS['ga_daily']}, report_date date, source string, generation bigint",
    key=("client_key", "report_date", "ga_date"),
    partitioning=Partitioning("month", "report_date", monthly=True),
)
_MONTHLY_TOTALS_SPEC = TableSpec(
    f"{SCHEMAS['ga_daily']}, month date",
    key=("client_key", "month", "ga_date"),
    partitioning=Partitioning("month", "month"),
)
_COVERAGE_SPEC = TableSpec("edition bigint, month date", key=("edition", "month"))


def _with_raw_ga_date(df: DataFrame, day: Column) -> DataFrame:
    return df.withColumn("ga_date", replace(day.cast("string"), lit("-")))


def fill_web_daily(objects: DataFrame, web_daily: DataFrame, path: str) -> DataFrame:
    """Backfill days missing from the daily web table using web snapshots, write the result to `path`, and return it.

    `path` can then be used as the `web_daily_path` of any job. Later runs write only the days that have changed.
    """
    table = KeyedTable(objects.sparkSession, path, _FILLED_DAILY_SPEC)
    backfilled = _with_raw_ga_date(
        backfill_web_days(web_daily, digest(objects, [web.DAYS])), col("report_date")
    )
    table.replace(table.read(), materialize(backfilled))
    return table.read()


@dataclass(frozen=True)
class WebRollup:
    """Incremental monthly rollup of the daily web table at `web_daily_path`, stored under `path`.

    A coverage table tracks which months each source file contains. An update lists the source files and recomputes
    only the months affected by added, rewritten or removed files.
    """

    spark: SparkSession
    web_daily_path: str
    path: str

    @property
    def totals_path(self) -> str:
        """Path usable as `web_daily_path` only when scoring as of now, as totals are dated the first of the month."""
        return f"{self.path}/totals"

    def update(self) -> None:
        """Refresh the rollup, reading no daily rows if the source is unchanged. The next run redoes a failed update."""
        coverage_table = KeyedTable(self.spark, f"{self.path}/coverage", _COVERAGE_SPEC)
        totals_table = KeyedTable(
            self.spark, self.totals_path, _MONTHLY_TOTALS_SPEC
        ).create()
        known_files = coverage_table.read()
        fingerprint = xxhash64("path", "modificationTime", "length").alias("edition")
        files = scan_files(self.spark, [self.web_daily_path]).select(
            fingerprint, file_id()
        )
        joined = files.join(
            known_files.withColumn("known", lit(True)), "edition", "full"
        )
        changes = materialize(joined.filter(isnull(FILE_ID) | isnull("known")))
        if changes.isEmpty():
            return

        added = changes.filter(isnull("known")).select("edition", FILE_ID)
        removed = changes.filter("known")
        new_coverage = materialize(added.join(self._months_of(added), FILE_ID, "left"))
        months = {
            row["month"]
            for row in new_coverage.select("month")
            .union(removed.select("month"))
            .distinct()
            .collect()
        }
        if months := months - {None}:
            is_affected = _MONTHLY_TOTALS_SPEC.partitioning.within(months)
            first, last = (
                month.isoformat().replace("-", "")[:6]
                for month in (min(months), max(months))
            )
            daily = read_web_daily(self.spark, self.web_daily_path).filter(
                col("ga_date").between(first, f"{last}99")
            )
            monthly = (
                sum_by_month(web_days(daily))
                .filter(is_affected)
                .withColumnRenamed("revenue", "purchase_revenue")
            )
            totals_table.replace(
                totals_table.read().filter(is_affected),
                materialize(_with_raw_ga_date(monthly, col("month"))),
            )
        coverage_table.replace(removed, new_coverage)

    def _months_of(self, files: DataFrame) -> DataFrame:
        dates = (
            self.spark.read.schema("ga_date string")
            .parquet(self.web_daily_path)
            .select("ga_date", file_id())
        )
        month = month_start(parse_compact_date(col("ga_date"))).alias("month")
        return (
            dates.filter(is_from_files(collect_file_ids(files)))
            .distinct()
            .select(FILE_ID, month)
            .distinct()
        )
