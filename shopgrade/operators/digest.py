"""Parse, validate and summarize snapshot bodies in a single pass.

The result, a *digest*, has one row per delivered snapshot: its version, its rejection `reason`, if any, and one array
column per extract. Downstream steps read only the small digests. Bodies are parsed without a shuffle unless that
would leave cores idle. Large bodies are split into pieces that are processed in parallel, using the same readers,
validations and extracts as unsplit documents.
"""

from collections.abc import Callable, Sequence
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    inline,
    isnotnull,
    isnull,
    lit,
    octet_length,
    when,
    xxhash64,
)

from shopgrade.functions.arrays import let, build_struct
from shopgrade.functions.numbers import null_to_zero
from shopgrade.functions.variants import CHUNKED_LISTS, parse_document
from shopgrade.operators.relational import (
    evaluate_once,
    latest_by,
    salted_join,
    union_all,
)
from shopgrade.operators.splitting import merge_pieces, split_documents
from shopgrade.platforms import PLATFORMS
from shopgrade.platforms.base import Extract, Platform
from shopgrade.session import split_bytes
from shopgrade.sources.listing import (
    FILE_ID,
    collect_file_ids,
    is_from_files,
    get_input_files,
)
from shopgrade.sources.snapshots import (
    VERSION_KEY,
    balanced_for_parsing,
    filter_by_keys,
    select_snapshots,
    spread_for_parsing,
    with_bodies,
)
from shopgrade.storage.scratch import materialize

_PIECES_PER_SPLIT = 8

# A file is parsed in full if at least one in this many of its snapshots is the latest version in its folder.
_MIN_SNAPSHOTS_PER_LATEST = 8


def _content_column(platform: Platform) -> str:
    return f"{platform.code.replace('-', '_')}_content"


@cache
def _parse_content(platform: Platform) -> Column:
    """Build the platform's parsing expression. Cached because building it takes thousands of JVM calls."""
    document = col("document")
    return when(
        (col("platform") == platform.code) & document.isNotNull(),
        platform.read(document),
    )


def _validate_content(platform: Platform, content: Column) -> Column:
    return when(content.isNull(), "bad_shape").otherwise(platform.check(content))


@cache
def _rejection_reason(platform: Platform) -> Column:
    return when(
        col("platform") == platform.code,
        _validate_content(platform, col(_content_column(platform))),
    )


@cache
def _rows(extract: Extract) -> Column:
    should_extract = (col("platform") == extract.platform.code) & is_accepted()
    return when(should_extract, extract.rows(col(_content_column(extract.platform))))


def is_accepted() -> Column:
    """Return whether a digested snapshot passed validation and can be loaded."""
    return isnull("reason")


def _with_parsed_contents(
    documents: DataFrame, platforms: Sequence[Platform]
) -> DataFrame:
    return evaluate_once(
        documents,
        **{
            _content_column(platform): _parse_content(platform)
            for platform in platforms
        },
    )


def _validate_and_extract(
    contents: DataFrame, extracts: Sequence[Extract], platforms: Sequence[Platform]
) -> DataFrame:
    reason = coalesce(
        when(~col("is_document"), "bad_json"), *map(_rejection_reason, platforms)
    )
    validated = evaluate_once(contents, reason=reason)
    return (
        evaluate_once(
            validated, **{extract.name: _rows(extract) for extract in extracts}
        )
        if extracts
        else validated
    )


def _digest_unsplit(
    snapshots: DataFrame, extracts: Sequence[Extract], platforms: Sequence[Platform]
) -> DataFrame:
    metadata = {
        "is_document": isnotnull("document"),
        CHUNKED_LISTS: lit(None).cast("map<string, array<variant>>"),
    }
    documents = evaluate_once(snapshots, document=parse_document(col("body")))
    digests = _validate_and_extract(
        _with_parsed_contents(documents.withColumns(metadata), platforms),
        extracts,
        platforms,
    )
    return digests.withColumn("rejected_body", when(~is_accepted(), col("body")))


def _digest_merged_pieces(
    pieces: DataFrame,
    keys: Sequence[str],
    extracts: Sequence[Extract],
    platform: Platform,
) -> DataFrame:
    """Merge and digest the pieces of one platform's documents.

    Each platform runs in separate tasks because an expression keeps the last content it evaluated in memory.
    """
    platform_extracts = [
        extract for extract in extracts if extract.platform == platform
    ]

    def summarize(content: Column) -> Column:
        def build_digest(reason: Column) -> Column:
            rows = {
                extract.name: when(reason.isNull(), extract.rows(content))
                for extract in platform_extracts
            }
            return build_struct(reason=reason, **rows)

        return let(_validate_content(platform, content), build_digest)

    contents = _with_parsed_contents(
        pieces.filter(col("is_document") & (col("platform") == platform.code)),
        [platform],
    )
    return merge_pieces(contents, keys, _content_column(platform), summarize)


def _digest_in_pieces(
    snapshots: DataFrame,
    extracts: Sequence[Extract],
    platforms: Sequence[Platform],
    max_bytes: int,
) -> DataFrame:
    """Split and digest large snapshots. Bodies are dropped after splitting and re-read only if any is rejected."""
    snapshots = snapshots.withColumn("_body_hash", xxhash64("body"))
    keys = [name for name in snapshots.columns if name != "body"]
    pieces = split_documents(
        snapshots,
        platforms,
        split_bytes(snapshots.sparkSession) // _PIECES_PER_SPLIT,
        max_bytes,
    )
    is_parsable = col("is_document") & col("platform").isin(
        [platform.code for platform in platforms]
    )
    unparsed = pieces.select(*keys, "is_document").filter(~is_parsable.eqNullSafe(True))
    unparsed = unparsed.select(
        *keys, when(~col("is_document"), "bad_json").alias("reason")
    )
    digests = materialize(
        union_all(
            [
                *map(partial(_digest_merged_pieces, pieces, keys, extracts), platforms),
                unparsed,
            ]
        )
    )
    rejected = digests.filter(~is_accepted()).select(*keys)
    bodies = filter_by_keys(snapshots, rejected, ["_body_hash"]).select(
        "_body_hash", col("body").alias("rejected_body")
    )
    return digests.join(
        latest_by(bodies, ["_body_hash"], "_body_hash").hint("merge"),
        "_body_hash",
        "left",
    )


def digest(
    objects: DataFrame,
    extracts: Sequence[Extract] = (),
    platforms: Sequence[Platform] = (),
    keep_rejected_bodies: bool = False,
    versions: DataFrame | None = None,
) -> DataFrame:
    """Digest the snapshots of `platforms` and of the platforms used by `extracts`. Defaults to all platforms.

    `reason` is the first that applies of `bad_json`, `bad_shape`, `bad_date` and `bad_number`. A rejected snapshot
    yields no extract rows, so an invalid upload never overwrites valid data. A document's size affects neither its
    reason nor its rows. If `versions` is given, only their digests are kept. The result is eagerly materialized to
    scratch storage.
    """
    platforms = (
        tuple(dict.fromkeys([*platforms, *(extract.platform for extract in extracts)]))
        or PLATFORMS
    )
    snapshots = with_bodies(select_snapshots(objects, platforms))
    return digest_bodies(
        snapshots, extracts, platforms, keep_rejected_bodies, (), versions
    )


def digest_bodies(
    snapshots: DataFrame,
    extracts: Sequence[Extract],
    platforms: Sequence[Platform],
    keep_rejected_bodies: bool = False,
    carried: Sequence[str] = (),
    versions: DataFrame | None = None,
    reopen: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Like `digest`, for snapshots that already have a `platform` column. The `carried` columns are passed through.

    If `reopen` is given, `snapshots` is assumed to be evenly partitioned and is evaluated only once. The callback
    receives the digests of the snapshots that are too large to parse unsplit, and must reload those snapshots.
    """
    file_id_cols = [FILE_ID] if FILE_ID in snapshots.columns else []
    metadata_cols = list(
        dict.fromkeys(
            [*VERSION_KEY, "platform", "updated_at", "n_bytes", *carried, *file_id_cols]
        )
    )
    rejected_body_cols = ["rejected_body"] if keep_rejected_bodies else []

    def materialize_digests(digests: DataFrame) -> DataFrame:
        extract_cols = [
            extract.name for extract in extracts if extract.name in digests.columns
        ]
        digests = digests.select(
            *metadata_cols, "reason", *extract_cols, *rejected_body_cols
        )
        return materialize(
            digests
            if versions is None
            else digests.join(versions, list(VERSION_KEY), "left_semi")
        )

    def with_body_size(df: DataFrame) -> DataFrame:
        return df.withColumn("n_bytes", null_to_zero(octet_length("body"))).select(
            *metadata_cols, "body"
        )

    sized = with_body_size(snapshots)
    repartition = spread_for_parsing if reopen else balanced_for_parsing
    is_large = col("n_bytes") > split_bytes(snapshots.sparkSession)
    small = repartition(sized.withColumn("body", when(~is_large, col("body"))))
    digests = materialize_digests(_digest_unsplit(small, extracts, platforms))
    oversized = digests.filter(is_large)
    if not oversized.isEmpty():
        platform_codes, max_bytes = oversized.agg(
            collect_set("platform"), F.max("n_bytes")
        ).first()
        split_platforms = [
            platform for platform in platforms if platform.code in platform_codes
        ] or platforms[:1]
        if reopen:
            large = with_body_size(reopen(oversized))
        else:
            large = (
                sized.filter(is_from_files(collect_file_ids(oversized)))
                if file_id_cols
                else sized
            ).filter(is_large)
        large_digests = _digest_in_pieces(
            large,
            [e for e in extracts if e.platform in split_platforms],
            split_platforms,
            max_bytes,
        )
        digests = union_all(
            [digests.filter(~is_large), materialize_digests(large_digests)]
        )
    return digests.drop(*file_id_cols)


def digest_latest(objects: DataFrame, extracts: Sequence[Extract]) -> DataFrame:
    """Digest enough snapshots for `explode_latest_extract`, at a cost nearly independent of history length.

    A scan of the key columns finds the files with a high share of latest versions, which are parsed in full. From
    the remaining files, only versions newer than their folder's latest accepted one are read, and files without such
    versions are skipped. No body is read twice. Input with a single file or no file ID column is parsed in full.
    """
    folder_key = ["client_key", "folder"]
    generation = col("generation")
    if FILE_ID not in objects.columns or len(get_input_files(objects)) == 1:
        return digest(objects, extracts)
    versions = select_snapshots(
        objects, [extract.platform for extract in extracts]
    ).select(*VERSION_KEY, FILE_ID)
    versions = materialize(versions)
    latest = latest_by(versions, folder_key, generation).select(
        FILE_ID, lit(_MIN_SNAPSHOTS_PER_LATEST).alias("credit")
    )
    file_scores = (
        latest.union(versions.select(FILE_ID, lit(-1)))
        .groupBy(FILE_ID)
        .agg(F.sum("credit").alias("credit"))
    )
    in_full_scan = is_from_files(
        collect_file_ids(file_scores.filter(col("credit") >= 0))
    )
    digests = digest(objects.filter(in_full_scan), extracts)

    watermarks = (
        digests.filter(is_accepted())
        .groupBy(folder_key)
        .agg(F.max(generation).alias("best"))
    )
    unread = salted_join(
        versions.filter(~in_full_scan.eqNullSafe(True)),
        watermarks,
        folder_key,
        spread_by="generation",
        how="left",
    )
    pending = materialize(unread.filter(isnull("best") | (generation > col("best"))))
    return (
        digests
        if pending.isEmpty()
        else digests.unionByName(digest(filter_by_keys(objects, pending), extracts))
    )


def validation_results(digests: DataFrame) -> DataFrame:
    """Return one row per distinct snapshot with its validation status and rejection reason, if any."""
    return digests.select(
        *VERSION_KEY, "platform", is_accepted().alias("accepted"), "reason"
    ).distinct()


def explode_extract(digests: DataFrame, extract: Extract, *carried: str) -> DataFrame:
    """Explode an extract, keeping each row's version and the `carried` columns. Redeliveries are not deduplicated."""
    platform_digests = digests.filter(col("platform") == extract.platform.code)
    return platform_digests.select(
        *carried, *VERSION_KEY, "platform", inline(extract.name)
    )


def explode_latest_extract(digests: DataFrame, extract: Extract) -> DataFrame:
    """Explode an extract from each client's accepted snapshot with the highest generation, even if it is empty."""
    accepted = digests.filter(
        (col("platform") == extract.platform.code) & is_accepted()
    )
    return explode_extract(latest_by(accepted, ["client_key"], "generation"), extract)
