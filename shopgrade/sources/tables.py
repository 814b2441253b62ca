"""Schemas and batch and streaming readers for the raw input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from shopgrade.functions.commerce import AD_MEASURES
from shopgrade.functions.numbers import finite_or_null
from shopgrade.sources.listing import file_id
from shopgrade.storage.location import Location
from shopgrade.storage.schemas import CURSOR
from shopgrade.storage.table import KeyedTable, read_table_spec

SCHEMAS = {
    "snapshot_objects": (
        "client_key string, folder string, file_name string, generation bigint, updated_at timestamp, body string"
    ),
    "snapshot_cursor": CURSOR.columns,
    "run_requests": (
        "request_id bigint, client_key string, requested_at timestamp, platforms array<string>, months_back int, "
        "aggregate_last_n int, ga_fallback_aov double, seguidores bigint, engagement_rate_redes double, "
        "rrss_policy string, rrss_blend_policy string, with_catalog boolean, with_bureau boolean, "
        "catalog_weight double, bureau_weight double"
    ),
    "ga_daily": "client_key string, ga_date string, sessions bigint, transactions bigint, purchase_revenue double",
    "store_orders": (
        "order_id bigint, client_key string, received_at timestamp, created_at string, payment_status string, "
        "currency string, total string, subtotal string, discount string, discount_gateway string"
    ),
    "ad_days": (
        "record_id bigint, client_key string, received_at timestamp, campaign_id string, campaign_name string, "
        "report_date string, " + ", ".join(f"{name} string" for name in AD_MEASURES)
    ),
    "debt_records": "client_key string, fetched_at timestamp, periodo string, entidad string, situacion int",
    "catalog_products": (
        "client_key string, fetched_at timestamp, pos bigint, offer_id string, product_id string, source string, "
        "title string, link string, image_link string, availability string, "
        "price struct<value: string, currency: string>, issues array<struct<code: string, severity: string>>, "
        "destination_statuses array<struct<approved: boolean, status: string>>"
    ),
    "video_records": (
        "client_key string, fetched_at timestamp, pos bigint, id string, video_id string, create_time string, "
        "publish_time string, view_count bigint, views bigint, like_count bigint, comment_count bigint, "
        "share_count bigint"
    ),
}


def _nullify_non_finite_doubles(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite doubles with null, since raw tables use them for missing values."""
    return df.withColumns(
        {
            name: finite_or_null(col(name))
            for name, dtype in df.dtypes
            if dtype == "double"
        }
    )


def read_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read the raw table `name` from a Parquet file or folder."""
    return _nullify_non_finite_doubles(spark.read.schema(SCHEMAS[name]).parquet(path))


def read_object_table(spark: SparkSession, path: str, *extra_paths: str) -> DataFrame:
    """Read Parquet tables of object versions as a snapshot store. Multiple tables must all be unpartitioned."""
    return (
        spark.read.schema(SCHEMAS["snapshot_objects"])
        .parquet(path, *extra_paths)
        .select("*", file_id())
    )


def read_web_daily(spark: SparkSession, path: str | None) -> DataFrame | None:
    """Read daily web data from the raw table or an equivalent keyed table. Return None if `path` is unset or missing."""
    if not path or not Location(spark, path).exists():
        return None
    spec = None if Location(spark, path).file_status() else read_table_spec(spark, path)
    if spec is None:
        return read_table(spark, "ga_daily", path)
    return (
        KeyedTable(spark, path, spec)
        .read()
        .select(StructType.fromDDL(SCHEMAS["ga_daily"]).names)
    )


def read_stream(
    spark: SparkSession, name: str, path: str, max_bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream the raw table `name` from Parquet files as they arrive in a folder."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_bytes_per_batch is not None:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return _nullify_non_finite_doubles(reader.parquet(path))
