"""Tests for the jobs and CLI against a directory tree of snapshot files."""

import json
import os
from dataclasses import replace
from datetime import date

import duckdb
import pytest

from shopgrade.cli import main
from shopgrade.gold import GOLD_TABLES, SALES_MONTHLY, StoredGold
from shopgrade.jobs.audit import audit_drift
from shopgrade.jobs.backfill import backfill
from shopgrade.jobs.orders import clean_order_dates, store_order_history
from shopgrade.jobs.publish import publish
from shopgrade.jobs.refresh import IncrementalRefresh
from shopgrade.jobs.score import answer_requests, score
from shopgrade.jobs.transform import transform
from shopgrade.sources.files import inspect_snapshot_files, read_object_tree
from shopgrade.storage.schemas import ORDER_QUARANTINE, SCORE_LOG, SCORES
from shopgrade.storage.table import KeyedTable, LogTable
from tests.examples import (
    DOCUMENTS,
    OPTIONS,
    PROFILE,
    make_client_snapshots,
    make_order_snapshot,
)
from tests.helpers import (
    make_df,
    make_raw_df,
    make_snapshot,
    upload_file,
    parse_utc,
    collect_sorted_tuples,
)


def make_refresh_job(spark, root):
    paths = [str(root / name) for name in ("gold", "cursor", "scores")]
    return IncrementalRefresh(
        read_object_tree(spark, str(root / "store")), *paths, OPTIONS
    )


def read_stored_scores(spark, root):
    return dict(
        collect_sorted_tuples(KeyedTable(spark, str(root / "scores"), SCORES).read())
    )


def test_parses_client_and_platform_from_path_and_ignores_unmatched_files(
    spark, tmp_path
):
    upload_file(tmp_path, "a+b c@shop.example", "tiendanube", {"ventas": []})
    # Synthetic corrupt files.
    upload_file(tmp_path, "%5Fx%2Fy", "instagram", b'{"cut": ')
    upload_file(tmp_path, "100%", "ga", b'{"name": "\xff"}')
    upload_file(tmp_path, "_shy", "ga", {})
    upload_file(tmp_path, ".shy and empty", "ga", b"")
    upload_file(tmp_path, "c1", "GA", {})
    upload_file(tmp_path, "c1", "ga", {}, name="snapshot-latest.json.tmp")
    upload_file(tmp_path, "c1", "backup/ga", {})
    files_df = inspect_snapshot_files(spark, str(tmp_path / "store"))
    assert collect_sorted_tuples(
        files_df, "client_key", "platform", "n_bytes", "is_object"
    ) == [
        (".shy and empty", "ga", 0, False),
        ("100%", "ga", 13, False),
        ("_shy", "ga", 2, True),
        ("_x/y", "ig", 8, False),
        ("a+b c@shop.example", "tn", 17, True),
    ]


def test_transform_loads_one_platform_and_quarantines_invalid_snapshots(
    spark, tmp_path
):
    invalid_snapshot = make_snapshot("tiktok", {"videos": 1}, generation=2)
    objects_df = make_raw_df(
        spark,
        "snapshot_objects",
        [*make_client_snapshots("c1"), invalid_snapshot, invalid_snapshot],
    )
    for _ in range(2):
        assert collect_sorted_tuples(
            transform(objects_df, str(tmp_path), " TikTok ")
        ) == [("c1", "tiktok", 2, 1, 5, 5)]
    gold = StoredGold(spark, str(tmp_path))
    assert all(gold.table(table).exists() for table in GOLD_TABLES)
    assert [
        partition.name for partition in tmp_path.glob("tiktok_video_metrics/batch=1/*")
    ] == ["fetch_day=2024-03-01"]
    assert collect_sorted_tuples(
        gold.quarantine().read(), "path", "generation", "reason", "body"
    ) == [("c1/tiktok/snapshot-latest.json", 2, "bad_shape", invalid_snapshot["body"])]


def test_refresh_processes_only_changed_snapshots(spark, tmp_path):
    for client in ("grown", "broken", "same", "suspect"):
        upload_file(
            tmp_path,
            client,
            "tiendanube",
            make_order_snapshot("2024-01-10", 5_000_000),
            at=5,
        )
    make_refresh_job(spark, tmp_path).run()

    upload_file(
        tmp_path,
        "grown",
        "tiendanube",
        make_order_snapshot("2024-01-10", 20_000_000),
        at=3,
    )
    upload_file(
        tmp_path, "broken", "tiendanube", make_order_snapshot("2024-01-10", "abc"), at=9
    )
    upload_file(tmp_path, "suspect", "ig", PROFILE | {"followers": -1}, at=1)
    upload_file(tmp_path, "suspect", "instagram", PROFILE, at=9)
    refresh = make_refresh_job(spark, tmp_path)
    assert collect_sorted_tuples(refresh.run()) == [
        ("broken", 0, 0, 1, "skipped", 0),
        ("grown", 0, 1, 0, "scored", 500),
        ("same", 1, 0, 0, "skipped", 0),
        ("suspect", 1, 1, 0, "invalid_social", None),
    ]
    assert read_stored_scores(spark, tmp_path) == {
        "broken": 150,
        "grown": 500,
        "same": 150,
        "suspect": 150,
    }
    cursors = collect_sorted_tuples(
        refresh.cursor.read().filter("platform = 'tn'"), "client_key", "last_generation"
    )
    assert dict(cursors) == {
        "broken": "5000000",
        "grown": "3000000",
        "same": "5000000",
        "suspect": "5000000",
    }

    paths_before_rerun = set(tmp_path.rglob("*"))
    refresh.run()
    assert set(tmp_path.rglob("*")) == paths_before_rerun


def test_refresh_reads_only_changed_files_and_skips_deleted_file(spark, tmp_path):
    """Interleave unchanged files with old corrupt files and recent changes, some sharing a modification time."""
    mtimes_by_kind = {
        "broken": range(1, 521),
        "new": range(700, 740),
        "same": range(500, 720, 5),
        "gone": [3],
    }
    for kind, mtimes in mtimes_by_kind.items():
        for mtime in mtimes:
            upload_file(
                tmp_path,
                f"{kind}-{mtime}",
                "ga",
                b"{" if kind == "broken" else {},
                mtime,
            )
    refresh = make_refresh_job(spark, tmp_path)
    cursors = [
        (f"same-{mtime}", "ga", f"{mtime}000000", None)
        for mtime in mtimes_by_kind["same"]
    ]
    refresh.cursor.upsert(make_raw_df(spark, "snapshot_cursor", cursors))
    (tmp_path / "store/gone-3/ga/snapshot-latest.json").unlink()

    outcome_counts_df = refresh.load_changes().groupBy("outcome").count()
    assert collect_sorted_tuples(outcome_counts_df) == [
        ("failed", 520),
        ("loaded", 40),
        ("unchanged", 44),
    ]
    accessed_clients = {
        file.parts[-3]
        for file in tmp_path.glob("store/*/ga/*")
        if file.stat().st_atime > file.stat().st_mtime
    }
    if not accessed_clients:
        pytest.skip("This file system doesn't record when files are read")
    assert accessed_clients == {
        f"{kind}-{mtime}"
        for kind in ("broken", "new")
        for mtime in mtimes_by_kind[kind]
    }


def test_refresh_preserves_only_paid_setting(spark, tmp_path):
    unpaid_order = {"created_at": "2024-01-10", "total": 100}
    upload_file(
        tmp_path,
        "c1",
        "tiendanube",
        {
            "ventas": [
                unpaid_order,
                unpaid_order | {"total": 1, "payment_status": "paid"},
            ]
        },
    )
    refresh = make_refresh_job(spark, tmp_path)
    transform(refresh.objects, refresh.gold_path, "tn", only_paid=True)
    refresh.load_changes()
    assert collect_sorted_tuples(refresh.gold.read(SALES_MONTHLY), "gross_revenue") == [
        (1,)
    ]

    StoredGold(spark, str(tmp_path / "all")).create()
    with pytest.raises(ValueError, match="count unpaid orders too"):
        transform(refresh.objects, str(tmp_path / "all"), only_paid=True)


def test_backfill_loads_files_with_client_and_platform_from_manifest(spark, tmp_path):
    # The truncated file is synthetic.
    contents = {
        "a [1]*.gz": make_order_snapshot("2024-01-10", 7),
        "b": make_order_snapshot("2024-01-10", 9),
        "c": make_order_snapshot("never", 1),
        "cut": None,
    }
    for mtime, (name, document) in enumerate(contents.items()):
        (tmp_path / name).write_text(json.dumps(document) if document else "{")
        os.utime(tmp_path / name, (mtime, mtime))
    manifest = [
        ("a [1]*.gz", " TN "),
        ("b", "tn"),
        ("b", "tn"),
        ("b", "fax"),
        ("c", "tn"),
        ("cut", None),
        ("gone", "tn"),
    ]
    entries = [(str(tmp_path / name), "c1", platform) for name, platform in manifest]
    gold = StoredGold(spark, str(tmp_path / "gold"))
    report_df = backfill(
        make_df(spark, "path string, client_key string, platform string", entries),
        gold.path,
    )
    assert collect_sorted_tuples(
        report_df, "status", "rows_written", "rows_stored"
    ) == [
        ("bad_date", 0, 1),
        ("bad_json", 0, 0),
        ("loaded", 1, 1),
        ("loaded", 1, 1),
        ("not_found", 0, 1),
        ("unknown_platform", 0, 0),
    ]
    assert collect_sorted_tuples(
        gold.read(SALES_MONTHLY), "client_key", "gross_revenue"
    ) == [("c1", 9)]
    quarantined_paths = [(str(tmp_path / name),) for name in ("b", "c", "cut", "gone")]
    assert collect_sorted_tuples(gold.quarantine().read(), "path") == quarantined_paths


def test_backfill_quarantines_unreadable_paths_and_continues(spark, tmp_path):
    for name in ("_hidden", "plain"):
        (tmp_path / name).write_text("{}")
    entries = [
        (path, "c1", "tn")
        for path in (
            f"{tmp_path}/_hidden",
            f"{tmp_path}/plain",
            str(tmp_path),
            "",
            None,
        )
    ]
    report_df = backfill(
        make_df(spark, "path string, client_key string, platform string", entries),
        f"{tmp_path}/gold",
    )
    assert collect_sorted_tuples(report_df, "status") == [
        ("hidden_name",),
        ("loaded",),
        *[("not_found",)] * 3,
    ]


def test_publish_exports_current_rows_and_rewrites_only_changed_partitions(
    spark, tmp_path
):
    gold_path = str(tmp_path / "gold")
    output_dir = tmp_path / "plain"

    def load_and_publish(*snapshots):
        transform(make_raw_df(spark, "snapshot_objects", snapshots), gold_path, "tn")
        publish(spark, gold_path, str(output_dir))
        return {
            file.parent.name: file.stat().st_mtime_ns
            for file in output_dir.glob("*/*/*.parquet")
        }

    monthly_snapshots = [
        make_snapshot(
            "tiendanube", make_order_snapshot(f"2024-0{month}-10", 1), generation=month
        )
        for month in (1, 2)
    ]
    old_mtimes = load_and_publish(*monthly_snapshots)
    new_mtimes = load_and_publish(
        make_snapshot("tiendanube", make_order_snapshot("2024-02-10", 5), generation=3)
    )
    assert [
        month for month in new_mtimes if new_mtimes[month] != old_mtimes[month]
    ] == ["month=2024-02-01"]
    assert load_and_publish() == new_mtimes
    assert [
        file.stat().st_mtime_ns for file in output_dir.glob("_superseded/*/*/*")
    ] == [old_mtimes["month=2024-02-01"]]
    duckdb_result = duckdb.sql(
        f"SELECT month, gross_revenue FROM '{output_dir}/tn_sales_monthly/*/*.parquet' ORDER BY ALL"
    )
    assert duckdb_result.fetchall() == [(date(2024, 1, 1), 1), (date(2024, 2, 1), 5)]
    with pytest.raises(FileExistsError, match="not published from"):
        publish(spark, gold_path, gold_path)


def test_audit_reports_missing_and_mismatched_rows(spark, tmp_path):
    totals_by_dataset = {"refreshed": [1e12, 5], "rebuilt": [1e12 + 1, 6, 7]}
    for name, totals in totals_by_dataset.items():
        orders = [
            {"created_at": f"2024-0{month}-10", "total": total}
            for month, total in enumerate(totals, start=1)
        ]
        objects_df = make_raw_df(
            spark, "snapshot_objects", [make_snapshot("tiendanube", {"ventas": orders})]
        )
        transform(objects_df, str(tmp_path / name), "tn")
    gold_layers = [
        StoredGold(spark, str(tmp_path / name)) for name in totals_by_dataset
    ]
    audit_df = audit_drift(*gold_layers, objects_df, str(tmp_path / "report"), OPTIONS)
    assert collect_sorted_tuples(audit_df) == [
        ("c1", 3, 1, 1, "tn_sales_monthly", 325, 267)
    ]
    report = collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "report")), "drift", "key"
    )
    month_by_drift = {drift: json.loads(key)["month"] for drift, key in report}
    assert month_by_drift == {"different": "2024-02-01", "missing": "2024-03-01"}


def test_order_history_retains_orders_missing_from_later_snapshots(spark, tmp_path):
    snapshot_orders = [
        [(7, 1), (8, 1), (7.5, 1), ("", 1)],
        [("7", 9), ("7", 1)],
        [],
        [(7, 2)],
        [(7, 1)],
        [(7, "junk")],
    ]
    documents = [
        {
            "ventas": [
                {"id": order_id, "created_at": "20240110", "total": total}
                for order_id, total in orders
            ]
        }
        for orders in snapshot_orders
    ]
    snapshots = [
        make_snapshot("tiendanube", document, generation=index)
        for index, document in enumerate(documents)
    ]
    history_df = store_order_history(
        make_raw_df(spark, "snapshot_objects", snapshots * 2), str(tmp_path)
    )
    assert collect_sorted_tuples(
        history_df.drop("client_key", "order_date", "currency", "paid")
    ) == [
        ("7", 0, 3, 1, 2, False),
        ("7", 3, 4, 2, 1, False),
        ("7", 4, None, 1, 1, True),
        ("8", 0, None, 1, 1, False),
    ]


def test_social_metric_overrides_do_not_require_requests_table(spark, tmp_path):
    transform(
        make_raw_df(spark, "snapshot_objects", make_client_snapshots("c1")),
        str(tmp_path / "gold"),
        "tn",
    )
    command = (
        f"score --gold {tmp_path}/gold --scores {tmp_path}/scores --as-of 2024-03-15"
    )
    main(f"{command} --seguidores 5000 --engagement-rate-redes 1".split())
    assert read_stored_scores(spark, tmp_path) == {"c1": 475}

    invalid_options = replace(OPTIONS, seguidores=5000, engagement_rate_redes=3)
    results_df = score(
        spark, str(tmp_path / "gold"), str(tmp_path / "scores"), invalid_options
    )
    assert (
        collect_sorted_tuples(results_df, "status"),
        read_stored_scores(spark, tmp_path),
    ) == ([("invalid_social",)], {"c1": 475})


def test_score_raises_when_gold_tables_are_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no gold table"):
        score(spark, str(tmp_path / "mistyped"), str(tmp_path / "scores"), OPTIONS)


def test_latest_valid_request_sets_stored_score(spark, tmp_path):
    transform(
        make_raw_df(spark, "snapshot_objects", make_client_snapshots("c1")),
        str(tmp_path / "gold"),
        "tn",
    )
    request_params = [{}, {"rrss_policy": "neutral"}, {"aggregate_last_n": 0}]
    requests = [
        {"request_id": index, "client_key": "c1"} | params
        for index, params in enumerate(request_params)
    ]
    paths = str(tmp_path / "gold"), str(tmp_path / "scores")
    responses_df = answer_requests(
        make_raw_df(spark, "run_requests", requests), *paths, OPTIONS
    )
    assert collect_sorted_tuples(responses_df, "request_id", "score") == [
        (0, 325),
        (1, 400),
        (2, None),
    ]
    assert read_stored_scores(spark, tmp_path) == {"c1": 400}


def test_refresh_recovers_from_scoring_failure_without_data_loss(
    spark, tmp_path, monkeypatch
):
    def raise_unavailable(*_):
        raise OSError("the score table is unavailable")

    upload_file(
        tmp_path, "c1", "tiendanube", make_order_snapshot("2024-01-10", 20_000_000)
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="unavailable"):
        patch.setattr("shopgrade.jobs.refresh.store_scores", raise_unavailable)
        make_refresh_job(spark, tmp_path).run()

    refresh = make_refresh_job(spark, tmp_path)
    assert refresh.cursor.read().isEmpty()
    refresh.run()
    assert read_stored_scores(spark, tmp_path) == {"c1": 500}
    assert collect_sorted_tuples(refresh.gold.read(SALES_MONTHLY), "orders") == [(1,)]
    assert collect_sorted_tuples(refresh.run()) == [("c1", 1, 0, 0, "skipped", 0)]


def test_orders_with_unparseable_dates_are_quarantined(spark, tmp_path):
    order_versions = [(1, 1, "yesterday"), (1, 2, "20240131"), (2, 1, " "), (3, 1, "")]
    rows = [
        {
            "order_id": order_id,
            "received_at": parse_utc(f"2024-02-0{day}"),
            "created_at": raw_date,
        }
        for order_id, day, raw_date in order_versions
    ]
    cleaned_df = clean_order_dates(
        make_raw_df(spark, "store_orders", rows), str(tmp_path)
    )
    assert collect_sorted_tuples(
        cleaned_df, "order_id", "date_status", "order_date"
    ) == [
        (1, "compact", date(2024, 1, 31)),
        (2, "unreadable", None),
        (3, "empty", None),
    ]
    assert collect_sorted_tuples(
        LogTable(spark, str(tmp_path), ORDER_QUARANTINE).read(), "order_id"
    ) == [(2,)]


def test_cli_transforms_scores_and_logs(spark, tmp_path, capsys):
    for client in ("c1", "c2"):
        for folder, document in DOCUMENTS.items():
            upload_file(tmp_path, client, folder, document)
    path_args = f"--object-tree {tmp_path}/store --gold {tmp_path}/gold"
    main(f"transform {path_args} --output {tmp_path}/report".split())
    main(
        f"score {path_args} --scores {tmp_path}/scores --log {tmp_path}/log --as-of 2024-03-15 --client c1".split()
    )

    assert spark.read.parquet(str(tmp_path / "report")).count() == 14
    assert "bcra_high_risk" in capsys.readouterr().out
    assert read_stored_scores(spark, tmp_path) == {"c1": 456}
    log = LogTable(spark, str(tmp_path / "log"), SCORE_LOG)
    assert collect_sorted_tuples(log.read(), "customer_id", "score") == [("c1", 0.456)]


def test_cli_rejects_unknown_platform(capsys):
    with pytest.raises(SystemExit):
        main("transform --object-tree store --gold gold --platform fax".split())
    assert "Unknown platform 'fax'" in capsys.readouterr().err
