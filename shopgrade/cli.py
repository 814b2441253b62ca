"""Command-line interface with one subcommand per job."""

import argparse
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shopgrade.config import (
    AGGREGATION_METHODS,
    BLEND_POLICIES,
    MISSING_SOCIAL_POLICIES,
    ScoringOptions,
)
from shopgrade.jobs.archive import get_archive_inventory, archive_snapshot_files
from shopgrade.jobs.backfill import backfill
from shopgrade.jobs.publish import control_totals, publish
from shopgrade.jobs.refresh import IncrementalRefresh
from shopgrade.jobs.replay import replay_quarantine
from shopgrade.jobs.retract import retract
from shopgrade.jobs.score import answer_requests, log_rejections, log_scores, score
from shopgrade.jobs.transform import transform
from shopgrade.jobs.warehouse import get_merchant_summary, register_warehouse
from shopgrade.jobs.web import WebRollup, fill_web_daily
from shopgrade.plans import all_runs
from shopgrade.platforms import get_platform
from shopgrade.session import configure, session_builder
from shopgrade.sources.files import read_object_tree
from shopgrade.sources.tables import read_object_table, read_table, read_web_daily
from shopgrade.storage.table import KeyedTable, read_table_spec


def _filter_clients(df: DataFrame, arguments: argparse.Namespace) -> DataFrame:
    return (
        df.filter(col("client_key").isin(arguments.client)) if arguments.client else df
    )


def _read_snapshot_store(
    spark: SparkSession, arguments: argparse.Namespace
) -> DataFrame | None:
    if arguments.object_tree:
        return _filter_clients(
            read_object_tree(spark, arguments.object_tree), arguments
        )
    if arguments.object_table:
        return _filter_clients(
            read_object_table(spark, arguments.object_table), arguments
        )
    return None


def _read_requests(
    spark: SparkSession, arguments: argparse.Namespace
) -> DataFrame | None:
    return (
        _filter_clients(
            read_table(spark, "run_requests", arguments.requests), arguments
        )
        if arguments.requests
        else None
    )


def _build_scoring_options(arguments: argparse.Namespace) -> ScoringOptions:
    overrides = {
        field.name: getattr(arguments, field.name, None)
        for field in fields(ScoringOptions)
    }
    return ScoringOptions(
        **{name: value for name, value in overrides.items() if value is not None}
    )


def _handle_transform(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return transform(
        _read_snapshot_store(spark, arguments),
        arguments.gold,
        arguments.platform,
        arguments.only_paid,
    )


def _handle_backfill(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return backfill(spark.read.parquet(arguments.files), arguments.gold)


def _handle_publish(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    publish(spark, arguments.gold, arguments.to)
    return control_totals(spark, arguments.to)


def _score(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    scoring_args = (
        arguments.gold,
        arguments.scores,
        _build_scoring_options(arguments),
        arguments.web_daily,
    )
    snapshots_df = _read_snapshot_store(spark, arguments)
    requests_df = _read_requests(spark, arguments)
    if requests_df is not None:
        results_df = answer_requests(
            requests_df, *scoring_args, overlays_from=snapshots_df
        )
    else:
        clients_df = arguments.client and spark.createDataFrame(
            zip(arguments.client), "client_key string"
        )
        results_df = score(
            spark, *scoring_args, overlays_from=snapshots_df, clients=clients_df
        )
    if arguments.log:
        log_scores(results_df, arguments.log, datetime.now(UTC))
    if arguments.rejections:
        log_rejections(results_df, arguments.rejections, arguments.as_of)
    return results_df


def _refresh(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    snapshots_df = _read_snapshot_store(spark, arguments)
    if arguments.platform:
        folders = [
            folder
            for code in arguments.platform
            for folder in get_platform(code).folders
        ]
        snapshots_df = snapshots_df.filter(col("folder").isin(folders))
    paths = arguments.gold, arguments.cursor, arguments.scores
    return IncrementalRefresh(
        snapshots_df, *paths, _build_scoring_options(arguments), arguments.web_daily
    ).run(_read_requests(spark, arguments))


def _handle_archive(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    archive_snapshot_files(spark, arguments.object_tree, arguments.to)
    return get_archive_inventory(spark, arguments.to)


def _handle_replay(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return replay_quarantine(spark, arguments.gold, arguments.quarantine)


def _handle_retract(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    scoring_args = (
        arguments.gold,
        arguments.scores,
        _build_scoring_options(arguments),
        arguments.web_daily,
    )
    return retract(
        _filter_clients(spark.read.parquet(arguments.versions), arguments),
        _read_snapshot_store(spark, arguments),
        *scoring_args,
    )


def _handle_register(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    register_warehouse(
        spark, arguments.database, arguments.gold, arguments.cursor, arguments.scores
    )
    return get_merchant_summary(spark, arguments.database)


def _handle_fill_web(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    objects_df = read_object_table(spark, arguments.object_table)
    return fill_web_daily(
        objects_df, read_table(spark, "ga_daily", arguments.web_daily), arguments.to
    )


def _handle_roll_up_web(
    spark: SparkSession, arguments: argparse.Namespace
) -> DataFrame:
    rollup = WebRollup(spark, arguments.web_daily, arguments.to)
    rollup.update()
    return read_web_daily(spark, rollup.totals_path)


def _handle_copy(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    if (spec := read_table_spec(spark, arguments.table)) is None:
        raise FileNotFoundError(f"There is no table in {arguments.table}")
    return KeyedTable(spark, arguments.table, spec).copy_to(arguments.to).read()


def _handle_run(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return all_runs()[arguments.name](spark, arguments.data)


def _parse_platform_code(name: str) -> str:
    try:
        return get_platform(name).code
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _add_store_arguments(parser: argparse.ArgumentParser, required: bool) -> None:
    store_group = parser.add_mutually_exclusive_group(required=required)
    store_group.add_argument(
        "--object-tree", metavar="PATH", help="a folder tree of snapshot files"
    )
    store_group.add_argument(
        "--object-table", metavar="PATH", help="a Parquet table of object versions"
    )
    parser.add_argument(
        "--gold", required=True, metavar="PATH", help="the folder of the gold tables"
    )
    parser.add_argument(
        "--client",
        action="append",
        metavar="KEY",
        help="only this merchant; may be repeated",
    )


def _add_scoring_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--scores", required=True, metavar="PATH", help="the score table"
    )
    parser.add_argument(
        "--web-daily", metavar="PATH", help="the daily web table, if there is one"
    )
    options = parser.add_argument_group("scoring options")
    options.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=datetime.now(UTC).date(),
        metavar="YYYY-MM-DD",
    )
    options.add_argument("--months-back", type=int, metavar="N")
    options.add_argument("--aggregate-last-n", type=int, metavar="N")
    options.add_argument("--aggregation-method", choices=AGGREGATION_METHODS)
    options.add_argument("--ga-fallback-aov", type=float, metavar="AMOUNT")
    options.add_argument(
        "--seguidores", type=int, metavar="N", help="followers given by hand"
    )
    options.add_argument(
        "--engagement-rate-redes",
        type=float,
        metavar="RATE",
        help="engagement given by hand",
    )
    options.add_argument("--rrss-policy", choices=MISSING_SOCIAL_POLICIES)
    options.add_argument("--rrss-blend-policy", choices=BLEND_POLICIES)


def _add_maintenance_commands(
    subparsers: argparse._SubParsersAction, output_parser: argparse.ArgumentParser
) -> None:
    def add_command(
        name: str, handler: Callable, help_text: str, **path_options: str
    ) -> argparse.ArgumentParser:
        parser = subparsers.add_parser(name, parents=[output_parser], help=help_text)
        for option, option_help in path_options.items():
            parser.add_argument(
                f"--{option.replace('_', '-')}",
                required=True,
                metavar="PATH",
                help=option_help,
            )
        parser.set_defaults(command=handler)
        return parser

    gold_help = "the folder of the gold tables"
    web_options = {"web_daily": "the daily web table", "to": "where to keep the result"}
    add_command(
        "archive",
        _handle_archive,
        "keep every version seen in a tree",
        object_tree="the tree",
        to="the archive table",
    )
    add_command(
        "fill-web",
        _handle_fill_web,
        "complete the daily web table from snapshots",
        object_table="the versions",
        **web_options,
    )
    add_command(
        "roll-up-web",
        _handle_roll_up_web,
        "keep monthly totals of the daily web table",
        **web_options,
    )
    add_command(
        "publish",
        _handle_publish,
        "keep bare Parquet copies of the gold tables",
        gold=gold_help,
        to="where to keep them",
    )
    add_command(
        "copy",
        _handle_copy,
        "write a table's current rows as a new table",
        table="the table",
        to="an empty folder",
    )

    replay_parser = add_command(
        "replay",
        _handle_replay,
        "repair and load quarantined snapshots",
        gold=gold_help,
    )
    replay_parser.add_argument(
        "--quarantine",
        metavar="PATH",
        help="another quarantine than the gold tables' own",
    )

    retract_parser = add_command(
        "retract",
        _handle_retract,
        "withdraw uploads and rescore",
        versions="a Parquet table of versions",
    )
    _add_store_arguments(retract_parser, required=True)
    _add_scoring_arguments(retract_parser)

    table_options = {
        "gold": gold_help,
        "cursor": "the cursor table",
        "scores": "the score table",
    }
    register_parser = add_command(
        "register",
        _handle_register,
        "name the tables in Spark's catalog",
        **table_options,
    )
    register_parser.add_argument(
        "--database",
        required=True,
        metavar="NAME",
        help="the database, which is created if absent",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shopgrade", description="Credit scores for online merchants."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output",
        metavar="PATH",
        help="write the result to this new folder, and don't show it",
    )

    transform_parser = subparsers.add_parser(
        "transform", parents=[output_parser], help="load snapshots into the gold tables"
    )
    _add_store_arguments(transform_parser, required=True)
    transform_parser.add_argument(
        "--platform", type=_parse_platform_code, help="load this platform alone"
    )
    transform_parser.add_argument(
        "--only-paid",
        action="store_true",
        help="keep unpaid orders out of monthly sales for good",
    )
    transform_parser.set_defaults(command=_handle_transform)

    backfill_parser = subparsers.add_parser(
        "backfill", parents=[output_parser], help="load a list of archived files"
    )
    backfill_parser.add_argument(
        "--files",
        required=True,
        metavar="PATH",
        help="a Parquet table of path, client_key, platform",
    )
    backfill_parser.add_argument(
        "--gold", required=True, metavar="PATH", help="the folder of the gold tables"
    )
    backfill_parser.set_defaults(command=_handle_backfill)

    score_parser = subparsers.add_parser(
        "score",
        parents=[output_parser],
        help="score merchants; a store adds both overlays",
    )
    _add_store_arguments(score_parser, required=False)
    _add_scoring_arguments(score_parser)
    score_parser.add_argument(
        "--catalog-weight",
        type=float,
        metavar="WEIGHT",
        help="the catalogue overlay's weight",
    )
    score_parser.add_argument(
        "--bureau-weight",
        type=float,
        metavar="WEIGHT",
        help="the debt bureau overlay's weight",
    )
    score_parser.add_argument(
        "--rejections",
        metavar="PATH",
        help="append the merchants that get no score to this log",
    )
    exclusive_group = score_parser.add_mutually_exclusive_group()
    exclusive_group.add_argument(
        "--log", metavar="PATH", help="also append the scores to this audit log"
    )
    exclusive_group.add_argument(
        "--requests",
        metavar="PATH",
        help="a Parquet table of requests, each with its own options",
    )
    score_parser.set_defaults(command=_score)

    refresh_parser = subparsers.add_parser(
        "refresh",
        parents=[output_parser],
        help="load what changed and rescore its merchants",
    )
    _add_store_arguments(refresh_parser, required=True)
    _add_scoring_arguments(refresh_parser)
    refresh_parser.add_argument(
        "--cursor", required=True, metavar="PATH", help="the cursor table"
    )
    refresh_parser.add_argument(
        "--platform",
        type=_parse_platform_code,
        action="append",
        help="only this; may be repeated",
    )
    refresh_parser.add_argument(
        "--requests",
        metavar="PATH",
        help="a Parquet table of requests to refresh on demand",
    )
    refresh_parser.set_defaults(command=_refresh)

    _add_maintenance_commands(subparsers, output_parser)

    run_parser = subparsers.add_parser(
        "run",
        parents=[output_parser],
        help="compute a ready-made run over a folder of raw tables",
    )
    run_parser.add_argument(
        "name", choices=sorted(all_runs()), metavar="NAME", help="one of: %(choices)s"
    )
    run_parser.add_argument(
        "--data", required=True, metavar="PATH", help="the folder of raw tables"
    )
    run_parser.set_defaults(command=_handle_run)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, then write its result to Parquet or print the first rows."""
    arguments = _build_parser().parse_args(argv)
    result_df = arguments.command(configure(session_builder().getOrCreate()), arguments)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(truncate=False)
