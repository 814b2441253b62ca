"""A content-addressed web archive that deduplicates payloads and can restore every record exactly.

<folder>/payloads    sha256, payload
<folder>/headers     sha256 of the record's payload, raw header bytes
"""

from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    least,
    lit,
    md5,
    nullif,
    octet_length,
    raise_error,
    regexp_replace,
    replace,
    sequence,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from shopgrade.llm.runtime import require_empty_folder, store, sanitize_text
from shopgrade.llm.warc import base32_sha1, header_field
from shopgrade.operators.key_filter import key_filter
from shopgrade.operators.relational import salted_join, union_all
from shopgrade.session import get_shuffle_partitions

# WARC 1.1 profile for a revisit record whose payload is identical to that of an earlier record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HOT_KEY_THRESHOLD = 256
_REPEATS_PER_BATCH = 2**16


def _sha256(payload: Column) -> Column:
    return unhex(sha2(payload, 256))


@dataclass(frozen=True)
class ArchiveTables:
    """The header and payload tables of an archive."""

    headers: DataFrame
    payloads: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self:
        """Open the archive stored in `folder`."""
        return cls(
            spark.read.parquet(f"{folder}/headers"),
            spark.read.parquet(f"{folder}/payloads"),
        )

    def records(self) -> DataFrame:
        """Restore the `header` and `payload` of every record. A missing or corrupt payload fails the job.

        Payloads are shuffled once. Hot keys (payloads shared by many records) are split off before any shuffle and use
        a salted join to avoid skew. Records with an empty payload, including all revisits, skip the join.
        """
        has_empty_payload = col("sha256") == _sha256(lit(b""))
        non_empty = self.headers.filter(~has_empty_payload)
        hot_keys = key_filter(
            store(
                non_empty.groupBy("sha256")
                .count()
                .filter(col("count") > _HOT_KEY_THRESHOLD)
            ),
            ["sha256"],
        )
        hot_records = salted_join(
            hot_keys.passed(non_empty),
            hot_keys.passed(self.payloads),
            ["sha256"],
            "header",
            how="left",
        )
        other_records = hot_keys.failed(non_empty).join(self.payloads, "sha256", "left")
        joined = union_all(
            [other_records, hot_records, self.headers.filter(has_empty_payload)]
        )
        payload = coalesce("payload", lit(b""))
        checksum_error = raise_error(
            concat(
                lit("The archive has lost the payload with SHA-256 "), F.hex("sha256")
            )
        )
        verified = when(_sha256(payload) == col("sha256"), payload).otherwise(
            checksum_error
        )
        return joined.select("header", verified.alias("payload"))


def _store_payloads(payloads: DataFrame, folder: str) -> DataFrame:
    """Write each distinct non-empty `payload`. Deduplication compares raw bytes, so hash collisions are detected."""
    distinct = payloads.filter(octet_length("payload") > 0).distinct()
    stored = store(
        distinct.select(_sha256(col("payload")).alias("sha256"), "payload"),
        f"{folder}/payloads",
    )
    if not stored.groupBy("sha256").count().filter(col("count") > 1).isEmpty():
        raise ValueError("Different payloads have the same SHA-256")
    return stored


def archive_records(records: DataFrame, folder: str) -> ArchiveTables:
    """Archive WARC records, as returned by `read_warc`, in an empty or nonexistent folder.

    Null payloads are treated as empty, and rows with a null header are dropped. Duplicate records are preserved on
    restore. Empty input produces an empty archive.
    """
    folder = require_empty_folder(records.sparkSession, folder)
    records = records.filter(col("header").isNotNull())
    payloads = _store_payloads(records.select("payload"), folder)
    headers = records.select(
        _sha256(coalesce("payload", lit(b""))).alias("sha256"), "header"
    )
    return ArchiveTables(store(headers, f"{folder}/headers"), payloads)


def _generate_record_id(page: Column) -> Column:
    """Build a name-based UUID from a page's id, URI, repeat index and payload hash, so reruns are deterministic."""
    hex_digest = md5(concat(to_json(page), F.hex("sha256")))
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _build_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Build a header from the non-null fields, terminated by a blank line."""
    lines = [
        concat(lit(f"{name}: "), lit(value).cast("string"))
        for name, value in fields.items()
    ]
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n"))


def _explode_repeats(capture_counts: DataFrame) -> DataFrame:
    """Explode each capture into `count` rows indexed by `page.repeat`, spreading large counts across tasks."""
    count = col("count")
    batch_start = col("first")
    repeats = (
        capture_counts.filter(count > 1)
        .withColumn(
            "first", explode(sequence(lit(1), count - 1, lit(_REPEATS_PER_BATCH)))
        )
        .repartition(
            get_shuffle_partitions(capture_counts.sparkSession), "page", "first"
        )
        .withColumn(
            "repeat",
            explode(
                sequence(
                    batch_start, least(batch_start + _REPEATS_PER_BATCH, count) - 1
                )
            ),
        )
    )
    numbered = capture_counts.withColumn("repeat", lit(0)).unionByName(
        repeats.drop("first")
    )
    return numbered.withColumn(
        "page", col("page").withField("repeat", col("repeat"))
    ).drop("count", "repeat")


def _build_page_headers(captures: DataFrame, captured_at: datetime) -> DataFrame:
    """Build a response header for the first `page` with each payload, and revisit headers for the rest."""
    originals = captures.groupBy("sha256").agg(F.min("page").alias("original"))
    page, original = col("page"), col("original")
    is_revisit = page != original
    warc_date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": col("size")},
    )
    warc_header = _build_header(
        "WARC/1.1",
        {
            "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": _generate_record_id(page),
            "WARC-Date": warc_date,
            "WARC-Target-URI": page["uri"],
            "WARC-Payload-Digest": concat(lit("sha1:"), "sha1"),
            "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
            "WARC-Refers-To": when(is_revisit, _generate_record_id(original)),
            "WARC-Refers-To-Target-URI": when(is_revisit, original["uri"]),
            "WARC-Refers-To-Date": when(is_revisit, warc_date),
            "Page-ID": page["page_id"],
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": octet_length(http_header)
            + when(is_revisit, 0).otherwise(col("size")),
        },
    )
    return salted_join(captures, originals, ["sha256"], spread_by="page").select(
        when(is_revisit, _sha256(lit(b""))).otherwise(col("sha256")).alias("sha256"),
        concat(warc_header, http_header).cast("binary").alias("header"),
    )


def archive_pages(
    pages: DataFrame, folder: str, captured_at: datetime
) -> ArchiveTables:
    """Archive one record per row of `page_id`, `url` and `html` in an empty or nonexistent folder.

    The payload is the UTF-8 encoded HTML, or empty if `html` is null. Among pages with the same payload, the one with
    the smallest id becomes a response and the rest become revisits that refer to it. Null ids sort last, and ties are
    broken by URL. Each duplicate row becomes a revisit with its own record id. Whitespace in URLs is percent-encoded so
    it can't break the header, and a null or empty URL becomes `about:blank`. Other columns are ignored, and empty input
    produces an empty archive.
    """
    folder = require_empty_folder(pages.sparkSession, folder)
    payload = sanitize_text("html").cast("binary")
    uri = coalesce(nullif(sanitize_text("url"), lit("")), lit("about:blank"))
    for character in " \t\r\n":
        uri = replace(uri, lit(character), lit(f"%{ord(character):02X}"))
    captures = pages.select(
        struct(
            col("page_id").isNull().alias("unnumbered"), "page_id", uri.alias("uri")
        ).alias("page"),
        _sha256(payload).alias("sha256"),
        base32_sha1(payload).alias("sha1"),
        octet_length(payload).alias("size"),
    )
    payloads = _store_payloads(pages.select(payload.alias("payload")), folder)
    numbered = _explode_repeats(store(captures.groupBy(*captures.columns).count()))
    return ArchiveTables(
        store(_build_page_headers(numbered, captured_at), f"{folder}/headers"), payloads
    )


def index_pages(records: DataFrame) -> DataFrame:
    """Index WARC response and revisit records, computing the size and digest from the actual payload bytes.

    Returns `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to` and `url`. A revisit takes the size
    and digest of the response it refers to, and that response's page id as `refers_to`. All three are null if the
    response is not in `records`.
    """
    entries = store(
        records.select(
            header_field("Page-ID").try_cast("bigint").alias("page_id"),
            header_field("WARC-Type").alias("record_type"),
            header_field("WARC-Target-URI").alias("url"),
            coalesce(
                header_field("WARC-Refers-To"), header_field("WARC-Record-ID")
            ).alias("holder"),
            octet_length("payload").cast("bigint").alias("size"),
            base32_sha1(col("payload")).alias("digest"),
            F.hash("header").alias("salt"),
        )
    )
    record_type = col("record_type")
    responses = entries.filter(record_type == "response").groupBy("holder")
    response_lookup = responses.agg(
        F.min(struct("page_id", "size", "digest")).alias("held")
    )
    return salted_join(
        entries.filter(record_type.isin("response", "revisit")),
        response_lookup,
        ["holder"],
        "salt",
        "left",
    ).select(
        "page_id",
        col("held.size").alias("payload_bytes"),
        col("held.digest").alias("payload_digest"),
        "record_type",
        when(record_type == "revisit", col("held.page_id")).alias("refers_to"),
        "url",
    )
