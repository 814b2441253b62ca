"""Register the stored tables as views in the Spark catalog so that any SQL client can query their current rows."""

from functools import partial
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from shopgrade.concurrency import run_concurrently
from shopgrade.gold import GOLD_TABLES, StoredGold
from shopgrade.storage.location import Location
from shopgrade.storage.schemas import CURSOR, SCORES
from shopgrade.storage.table import KeyedTable


def _quote_identifier(name: str) -> str:
    return "`{}`".format(name.replace("`", "``"))


def register_warehouse(
    spark: SparkSession,
    database: str,
    gold_path: str,
    cursor_path: str,
    score_path: str,
) -> None:
    """Register views for the eight gold tables, `quarantine`, `cursors` and `scores`, creating any missing tables.

    Each view in `database` is plain SQL over the same files that the jobs write. The views do not depend on this
    library and never need refreshing: readers see later writes from any job.
    """
    gold = StoredGold(spark, gold_path)
    tables = {table.name: gold.table(table) for table in GOLD_TABLES} | {
        "quarantine": gold.quarantine(),
        "cursors": KeyedTable(spark, cursor_path, CURSOR),
        "scores": KeyedTable(spark, score_path, SCORES),
    }
    # Use a dedicated empty directory, because dropping a database deletes its location.
    db_location = (
        (Location(spark, gold_path) / "_database")
        .qualified()
        .replace("\\", "\\\\")
        .replace("'", "\\'")
    )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION '{db_location}'"
    )
    run_concurrently(
        spark,
        [
            partial(table.register, f"{_quote_identifier(database)}.{name}")
            for name, table in tables.items()
        ],
    )


def get_merchant_summary(spark: SparkSession, database: str) -> DataFrame:
    """Query the views for each merchant's `gold_rows`, `quarantined` snapshots, `revenue`, `cursors` and `score`."""
    return spark.sql(
        files(__package__)
        .joinpath("merchant_states.sql")
        .read_text()
        .format(database=_quote_identifier(database))
    )
