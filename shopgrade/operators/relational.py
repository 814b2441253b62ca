"""General-purpose relational operators that are robust to key skew."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_first,
    col,
    desc,
    get,
    inline,
    last,
    lit,
    max_by,
    pmod,
    split,
    struct,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from shopgrade.functions.arrays import build_struct
from shopgrade.operators.key_filter import key_filter
from shopgrade.session import get_shuffle_partitions

_SALTS_PER_PARTITION = 4
_RANGES_PER_PARTITION = 4


def empty_frame(spark: SparkSession, columns: str) -> DataFrame:
    """Create an empty DataFrame from a DDL schema. The optimizer prunes joins and unions with it."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in StructType.fromDDL(columns)
    ]
    return spark.range(0).selectExpr(*null_exprs).filter(lit(False))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each exactly once per row.

    Catalyst inlines a projected expression into every pushed-down filter and lambda that references it. It never
    inlines through a generator, so a single-row generator is used as an optimization barrier.
    """
    return rows.select("*", inline(array(build_struct(**columns))))


def top_n_by(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int | Column,
    rank_col: str,
) -> DataFrame:
    """Keep the first `n` rows per key sorted by `order`, with a 1-based row number in `rank_col`.

    Spark applies a constant `n` within each input partition before the shuffle, so even a hot key shuffles at most
    `n` rows per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def latest_by(
    rows: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the greatest `order_by` values. Null keys are treated as equal."""
    return top_n_by(
        rows, keys, [desc(column) for column in order_by], 1, "_place"
    ).drop("_place")


def prefilter(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows whose `keys` appear in `lookup`. False positives are possible; follow with an exact join if needed."""
    return key_filter(lookup, keys).passed(rows)


def salted_join(
    skewed: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join `skewed`, which may have hot keys, to `lookup`, which has few rows per key. `how` is `inner` or `left`.

    Rows of `skewed` are salted by a hash of the `spread_by` column. Each `lookup` row is replicated only to the salts
    that occur for its key, so there are never more replicas than joined rows.
    """
    num_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(skewed.sparkSession)
    salted = skewed.withColumn("_salt", pmod(xxhash64(spread_by), lit(num_salts)))
    replicated = lookup.join(salted.select(*keys, "_salt").distinct(), list(keys))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def quantile_bucket(rows: DataFrame, value: Column) -> Column:
    """Return each row's bucket index after splitting numeric `value` into ascending, roughly equal-frequency ranges.

    Boundaries are estimated in one pass with a quantile sketch, with a few buckets per shuffle partition.
    """
    num_buckets = _RANGES_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    probabilities = [index / num_buckets for index in range(1, num_buckets)]
    quantiles = rows.select(value.alias("value")).approxQuantile(
        "value", probabilities, 0.25 / num_buckets
    )
    boundaries = split(lit(" ".join(map(repr, sorted(set(quantiles))))), " ").try_cast(
        "array<double>"
    )

    def bisect(offset: Column, step: Column) -> Column:
        return when(
            get(boundaries, offset + step - 1) < value, offset + step
        ).otherwise(offset)

    return aggregate(
        lit([2**power for power in range(num_buckets.bit_length(), -1, -1)]),
        lit(0),
        bisect,
    )


def as_of_join(
    probes: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    as_of: Column,
    valid_from: str,
) -> DataFrame:
    """Join each probe row to the version with matching keys and the latest `valid_from` at or before `as_of`.

    Both must be timestamps, or both numeric microseconds (such as generations). Each key must have at most one version
    per instant, and version columns are null for unmatched rows. The timeline is split into equal-frequency buckets,
    so bursts get narrower ones. Buckets are matched independently, each seeded with one row per key that carries the
    previous version forward, so no task sorts all of a key's rows and no probe-version cross product is built.
    """
    version_columns = [name for name in versions.columns if name not in keys]
    micros = (
        unix_micros("_at")
        if dict(versions.dtypes)[valid_from] == "timestamp"
        else col("_at")
    )
    events = union_all(
        [
            versions.select(
                *keys,
                col(valid_from).alias("_at"),
                struct(*version_columns).alias("_version"),
            ),
            probes.withColumns({"_at": as_of, "_is_probe": lit(True)}),
        ]
    )
    events = events.withColumn("_span", quantile_bucket(events, micros))

    preceding_buckets = (
        Window.partitionBy(*keys)
        .orderBy("_span")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_versions = (
        events.groupBy(*keys, "_span")
        .agg(max_by("_version", col("_version")[valid_from]).alias("_version"))
        .withColumn(
            "_version", last("_version", ignorenulls=True).over(preceding_buckets)
        )
    )
    fill_window = (
        Window.partitionBy(*keys, "_span")
        .orderBy(asc_nulls_first("_at"), asc_nulls_first("_is_probe"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched = union_all([events, seed_versions]).withColumn(
        "_version", last("_version", ignorenulls=True).over(fill_window)
    )
    return matched.filter("_is_probe").select(*probes.columns, "_version.*")
