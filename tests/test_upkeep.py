"""Tests for table maintenance jobs: retries, repairs, retraction, archiving and web table updates."""

import os
from datetime import date

import pytest

from shopgrade.cli import main
from shopgrade.gold import GOLD_TABLES, SALES_MONTHLY, StoredGold
from shopgrade.jobs.archive import get_archive_inventory, archive_snapshot_files
from shopgrade.jobs.backfill import backfill
from shopgrade.jobs.publish import publish, read_published
from shopgrade.jobs.refresh import IncrementalRefresh
from shopgrade.jobs.replay import replay_quarantine
from shopgrade.jobs.retract import retract
from shopgrade.jobs.score import score
from shopgrade.jobs.transform import load_snapshots, transform
from shopgrade.jobs.web import WebRollup, fill_web_daily
from shopgrade.operators.web import web_daily_rollup
from shopgrade.sources.files import read_object_tree
from shopgrade.sources.tables import read_object_table, read_web_daily
from shopgrade.storage.location import Location
from tests.bruteforce.portfolio import BruteForce
from tests.examples import OPTIONS, WEB, make_corrupted_snapshots, make_order_snapshot
from tests.helpers import (
    assert_same_rows,
    make_df,
    make_raw_df,
    make_snapshot,
    upload_file,
    collect_sorted_tuples,
    write_parquet_file,
    write_tables,
)

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


def sales(client, generation, **totals):
    """Build an order snapshot with one order for each month given (`january`, `february` or both)."""
    order_dates = {"january": "2024-01-10", "february": "2024-02-10"}
    orders = [
        {"created_at": order_dates[month], "total": total}
        for month, total in totals.items()
    ]
    return make_snapshot("tiendanube", {"ventas": orders}, client, generation)


def revenue(spark, gold_path):
    return collect_sorted_tuples(
        StoredGold(spark, gold_path).read(SALES_MONTHLY),
        "client_key",
        "month",
        "gross_revenue",
    )


def test_refresh_retries_quarantined_snapshot_without_rescanning_source(
    spark, tmp_path, rows_read
):
    def run_refresh():
        paths = [str(tmp_path / name) for name in ("gold", "cursor", "scores")]
        job = IncrementalRefresh(
            read_object_table(spark, str(source_path)), *paths, OPTIONS
        )
        outcomes.append(job.load_changes())
        job.advance_cursor(outcomes[-1])

    source_path = tmp_path / "objects"
    outcomes = []
    valid_clients = [f"c{i}" for i in range(30)]
    write_parquet_file(
        source_path,
        1,
        [
            sales("broken", 1, january="junk"),
            *(sales(client, 1, january=1) for client in valid_clients),
        ],
    )
    write_parquet_file(
        source_path, 2, [sales(client, 2, january=2) for client in valid_clients]
    )
    run_refresh()
    write_parquet_file(source_path, 3, [sales("c0", 3, january=3)])
    assert rows_read(run_refresh, source_path, "body") == 1
    assert collect_sorted_tuples(outcomes[-1].groupBy("outcome").count()) == [
        ("failed", 1),
        ("loaded", 1),
        ("unchanged", 29),
    ]

    quarantine = StoredGold(spark, str(tmp_path / "gold")).quarantine()
    quarantine.upsert(
        quarantine.read().selectExpr(
            "* EXCEPT (body)", "replace(body, 'junk', '5') AS body"
        )
    )
    assert rows_read(run_refresh, source_path, "body") == 0
    assert quarantine.read().isEmpty() and revenue(spark, str(tmp_path / "gold"))[
        0
    ] == ("broken", JANUARY, 5)


def test_quarantine_replay_matches_brute_force_and_is_idempotent(spark, tmp_path):
    late_snapshots = [
        sales("late", 1, january="n/a", february=4),
        sales("late", 2, february=9),
    ]
    rows = [*make_corrupted_snapshots(150, seed=3), *late_snapshots]
    gold = StoredGold(spark, str(tmp_path / "gold")).create(monthly=True)
    load_snapshots(make_raw_df(spark, "snapshot_objects", rows), gold)
    reference = BruteForce(write_tables(tmp_path, snapshot_objects=rows))
    expected_report = reference.replay_quarantine()
    assert_same_rows(replay_quarantine(spark, gold.path), expected_report)
    assert revenue(spark, gold.path)[-2:] == [
        ("late", JANUARY, 0),
        ("late", FEBRUARY, 9),
    ]

    quarantined_keys = {
        (row["client_key"], row["folder"])
        for row in expected_report
        if row["status"] != "loaded"
    }
    expected_quarantine = [
        row
        for row in reference.snapshots
        if (row["client_key"], row["folder"]) in quarantined_keys
    ]
    assert_same_rows(
        gold.quarantine().read().select("client_key", "folder", "reason", "body"),
        expected_quarantine,
    )
    paths_before_rerun = set(tmp_path.rglob("*"))
    main(f"replay --gold {gold.path}".split())
    assert set(tmp_path.rglob("*")) == paths_before_rerun


def test_retracted_snapshots_are_rolled_back_and_not_reloaded(spark, tmp_path):
    def retract_versions(*versions):
        return collect_sorted_tuples(
            retract(
                make_raw_df(spark, "snapshot_objects", versions),
                snapshots_df,
                gold_path,
                scores_path,
                OPTIONS,
            )
        )

    c1_v1 = sales("c1", 1, january=5e6)
    c1_v2 = sales("c1", 2, january=8e6)
    c1_v3 = sales("c1", 3, january=2e7, february=2e7)
    c2_v1 = sales("c2", 1, january=1)
    snapshots_df = make_raw_df(
        spark,
        "snapshot_objects",
        [c1_v1, c1_v2, c1_v3, c1_v3, c2_v1, sales("other", 3, january=2e7)],
    )
    gold_path, scores_path, publish_path = (
        str(tmp_path / name) for name in ("gold", "scores", "plain")
    )
    transform(snapshots_df, gold_path, "tn")
    score(spark, gold_path, scores_path, OPTIONS)
    publish(spark, gold_path, publish_path)

    assert retract_versions(c1_v2, c2_v1) == [
        ("c1", 1, 0, 0, 2, "scored", 500, 500),
        ("c2", 1, 0, 1, 0, "no_panel", 150, None),
    ]
    assert retract_versions(c1_v3, c2_v1) == [
        ("c1", 1, 1, 1, 1, "scored", 500, 150),
        ("c2", 1, 0, 0, 0, "no_panel", None, None),
    ]
    transform(snapshots_df, gold_path, "tn")
    publish(spark, gold_path, publish_path)
    published_rows = collect_sorted_tuples(
        read_published(spark, publish_path, SALES_MONTHLY),
        "client_key",
        "month",
        "gross_revenue",
    )
    assert (
        revenue(spark, gold_path)
        == published_rows
        == [("c1", JANUARY, 5e6), ("other", JANUARY, 2e7)]
    )


def test_publish_recovers_from_partial_failure_on_next_run(
    spark, tmp_path, monkeypatch
):
    def raise_unavailable(*_):
        raise OSError("the store is unavailable")

    gold_path = str(tmp_path / "gold")
    publish_path = str(tmp_path / "plain")
    transform(
        make_raw_df(spark, "snapshot_objects", [sales("c1", 1, january=1)]),
        gold_path,
        "tn",
    )
    publish(spark, gold_path, publish_path)
    transform(
        make_raw_df(spark, "snapshot_objects", [sales("c1", 2, january=2)]),
        gold_path,
        "tn",
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="unavailable"):
        patch.setattr(Location, "move_to", raise_unavailable)
        publish(spark, gold_path, publish_path)
    publish(spark, gold_path, publish_path)
    assert collect_sorted_tuples(
        read_published(spark, publish_path, SALES_MONTHLY), "gross_revenue"
    ) == [(2,)]


def test_archive_on_mount_retains_all_versions_and_reads_each_file_once(
    spark, tmp_path, mount
):
    # The empty and non-UTF-8 files are synthetic test cases.
    for client, content in {
        "c1": make_order_snapshot("2024-01-10", 1),
        "empty": b"",
        "garbled": b"\xff\xfe",
    }.items():
        upload_file(tmp_path, client, "tiendanube", content)
    archive_snapshot_files(spark, f"{mount}/store", f"{mount}/archive")
    upload_file(
        tmp_path, "c1", "tiendanube", make_order_snapshot("2024-02-10", 2), at=2
    )
    upload_file(
        tmp_path, "garbled", "tiendanube", b"another content under the old time"
    )
    for _ in range(2):
        archive_snapshot_files(spark, f"{mount}/store", f"{mount}/archive")

    inventory = collect_sorted_tuples(
        get_archive_inventory(spark, f"{mount}/archive"),
        "client_key",
        "run_number",
        "n_bytes",
    )
    assert inventory == [
        ("c1", 1, 72),
        ("c1", 2, 72),
        ("empty", 1, 0),
        ("garbled", 1, 2),
    ]
    assert (
        os.stat(tmp_path / "store/garbled/tiendanube/snapshot-latest.json").st_atime
        == 1
    )
    report_df = transform(
        read_object_table(spark, f"{mount}/archive"), f"{mount}/gold", "tn"
    )
    assert collect_sorted_tuples(report_df, "client_key", "rejected") == [
        ("c1", 0),
        ("empty", 1),
        ("garbled", 1),
    ]
    assert revenue(spark, f"{mount}/gold") == [("c1", JANUARY, 1), ("c1", FEBRUARY, 2)]


def test_paths_without_scheme_resolve_to_default_filesystem(
    spark, tmp_path, mount, setting, plans, monkeypatch
):
    upload_file(tmp_path, "c1", "tiendanube", make_order_snapshot("2024-01-10", 7))
    upload_file(tmp_path, "c2", "tiendanube", b"")
    setting(f"fs.viewfs.mounttable.{mount.split('/')[2]}.linkFallback", "file:///")
    setting("fs.defaultFS", mount.removesuffix("/mounted"))
    monkeypatch.setattr("shopgrade.jobs.backfill._ENTRIES_PER_PART", 2)
    assert collect_sorted_tuples(
        read_object_tree(spark, "/mounted/store"), "client_key"
    ) == [("c1",), ("c2",)]

    entries = [
        (f"/mounted/store/{client}/tiendanube/snapshot-latest.json", client, "tn")
        for client in ("c1", "c2", "c3")
    ]
    report_df = backfill(
        make_df(spark, "path string, client_key string, platform string", entries),
        "/mounted/gold",
    )
    assert collect_sorted_tuples(report_df, "client_key", "status") == [
        ("c1", "loaded"),
        ("c2", "bad_json"),
        ("c3", "not_found"),
    ]
    assert all((tmp_path / "gold" / table.name).is_dir() for table in GOLD_TABLES)
    assert not any("Python" in plan or "Arrow" in plan for plan in plans)


def test_scoring_reads_gap_filled_web_table_and_refill_writes_only_changes(
    spark, tmp_path
):
    def fill_gaps(*daily_rows):
        filled_df = fill_web_daily(
            snapshots_df, make_raw_df(spark, "ga_daily", daily_rows), filled_path
        )
        return collect_sorted_tuples(filled_df, "ga_date", "source", "purchase_revenue")

    snapshots_df = make_raw_df(
        spark, "snapshot_objects", [make_snapshot("ga", WEB)] * 2
    )
    filled_path = str(tmp_path / "web")
    table_rows = [
        ("c1", "20240110", None, None, None),
        ("c1", "20240111", 1, 1, 2.0),
        ("c1", "20240111", 1, 1, 2.0),
    ]
    fill_gaps(*table_rows[:1])
    for _ in range(2):
        assert fill_gaps(*table_rows) == [
            ("20240110", "table", None),
            ("20240111", "table", 4),
            ("20240205", "snapshot", 2e7),
        ]
    assert spark.read.parquet(filled_path).count() == 4

    gold = StoredGold(spark, str(tmp_path / "gold")).create()
    assert collect_sorted_tuples(
        score(spark, gold.path, str(tmp_path / "scores"), OPTIONS, filled_path),
        "months_used",
    ) == [(2,)]


def test_web_rollup_reflects_added_overwritten_and_deleted_files(spark, tmp_path):
    def write_daily_file(name, *client_days):
        write_parquet_file(
            daily_path,
            name,
            [(client, day, 1, None, 2.0) for client, day in client_days],
            "ga_daily",
        )

    def assert_update_matches_full_recompute():
        rollup.update()
        actual_df, expected_df = (
            web_daily_rollup(read_web_daily(spark, path))
            for path in (rollup.totals_path, str(daily_path))
        )
        assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(expected_df)

    daily_path = tmp_path / "daily"
    rollup = WebRollup(spark, str(daily_path), str(tmp_path / "rollup"))
    write_daily_file(
        "first",
        ("a", "20240110"),
        ("a", "20240110"),
        ("b", "20240210"),
        (None, "20240110"),
    )
    write_daily_file("undated", ("a", "2024-01-10"))
    write_daily_file("march", ("a", "20240310"))
    assert_update_matches_full_recompute()
    write_daily_file("late", ("a", "20240105"))
    write_daily_file("first", ("a", "20240110"))
    (daily_path / "march.parquet").unlink()
    assert_update_matches_full_recompute()


def test_cli_runs_maintenance_jobs_end_to_end(spark, tmp_path):
    def run_cli(command):
        output_path = tmp_path / "reports" / command.split()[0]
        main(
            [
                *command.replace("@", f"{tmp_path}/").split(),
                "--output",
                str(output_path),
            ]
        )
        return spark.read.parquet(str(output_path))

    upload_file(tmp_path, "c1", "ga", WEB)
    upload_file(tmp_path, "c1", "tiendanube", make_order_snapshot("2024-01-10", 1))
    assert run_cli("archive --object-tree @store --to @versions").count() == 2
    write_parquet_file(tmp_path / "daily", "none", [], "ga_daily")
    assert (
        run_cli(
            "fill-web --object-table @versions --web-daily @daily --to @days"
        ).count()
        == 3
    )
    assert collect_sorted_tuples(
        run_cli("roll-up-web --web-daily @days --to @months"), "sessions"
    ) == [(1000,), (2000,)]

    run_cli("transform --object-table @versions --gold @gold --platform tn")
    write_parquet_file(tmp_path / "faulty", "sales", [sales("c1", 1_000_000)])
    scoring_args = (
        "--gold @gold --scores @scores --as-of 2024-03-15 --web-daily @months/totals"
    )
    retracted_df = run_cli(
        f"retract --versions @faulty --object-table @versions {scoring_args}"
    )
    assert collect_sorted_tuples(retracted_df, "rows_removed", "status") == [
        (1, "scored")
    ]
    assert run_cli("copy --table @gold/tn_sales_monthly --to @copied").isEmpty()
    client_states_df = run_cli(
        "register --database upkeep --gold @gold --cursor @cursor --scores @scores"
    )
    assert collect_sorted_tuples(client_states_df) == [
        ("c1", 0, 0, None, "", retracted_df.first()["score"])
    ]
