"""Tests that jobs scan many files in bounded batches, without a Spark task or JVM call per file."""

import pytest

from shopgrade.jobs.archive import get_archive_inventory, archive_snapshot_files
from shopgrade.jobs.backfill import backfill
from shopgrade.jobs.refresh import IncrementalRefresh
from shopgrade.sources import listing
from shopgrade.sources.files import read_object_tree
from shopgrade.sources.snapshots import with_bodies
from shopgrade.storage.location import Location
from tests.examples import OPTIONS
from tests.helpers import make_df, make_raw_df, upload_file, collect_sorted_tuples

CLIENTS = [f"c{index:02}" for index in range(60)]


@pytest.fixture
def store(tmp_path):
    for client in CLIENTS:
        upload_file(tmp_path, client, "ga", {})
    return tmp_path / "store"


@pytest.fixture
def scanned(monkeypatch):
    """Record the file and task counts of each whole-file scan, with listing limited to 30 directories per batch."""
    scan_stats = []
    original_scan_files = listing.scan_files

    def record_scan(*args, **kwargs):
        scan_df = original_scan_files(*args, **kwargs)
        scan_stats.append((len(scan_df.inputFiles()), scan_df.rdd.getNumPartitions()))
        return scan_df

    monkeypatch.setattr(listing, "scan_files", record_scan)
    monkeypatch.setattr(listing, "_FOLDERS_PER_PART", 30, raising=False)
    return scan_stats


def test_tree_is_listed_in_batches_with_multiple_files_per_task(
    spark, store, mount, scanned, setting
):
    setting("spark.sql.files.maxPartitionBytes", "8m")
    setting("spark.sql.files.minPartitionNum", 1)
    archive_snapshot_files(spark, f"{mount}/store", f"{mount}/archive")
    assert scanned == [(30, 1), (30, 1), (60, 1)]
    assert collect_sorted_tuples(
        get_archive_inventory(spark, f"{mount}/archive"), "client_key"
    ) == [(client,) for client in CLIENTS]


def test_archiving_empty_directory_adds_no_files(spark, tmp_path):
    (tmp_path / "store").mkdir()
    archive_snapshot_files(spark, str(tmp_path / "store"), str(tmp_path / "archive"))
    assert get_archive_inventory(spark, str(tmp_path / "archive")).isEmpty()


def test_file_overwritten_after_listing_is_skipped(spark, tmp_path, store):
    listing_df = read_object_tree(spark, str(store))
    upload_file(tmp_path, CLIENTS[0], "ga", {"newer": True}, at=2)
    assert collect_sorted_tuples(with_bodies(listing_df), "client_key", "body") == [
        (client, "{}") for client in CLIENTS[1:]
    ]


def test_refresh_does_not_retain_full_tree_scan(spark, tmp_path, store, scanned):
    paths = [str(tmp_path / name) for name in ("gold", "cursor", "scores")]
    refresh = IncrementalRefresh(read_object_tree(spark, str(store)), *paths, OPTIONS)
    cursors = [(client, "ga", "1000000", None) for client in CLIENTS[5:]]
    refresh.cursor.upsert(make_raw_df(spark, "snapshot_cursor", cursors))
    assert collect_sorted_tuples(refresh.load_changes().groupBy("outcome").count()) == [
        ("loaded", 5),
        ("unchanged", 55),
    ]
    assert [num_files for num_files, _ in scanned] == [30, 30, 5]
    assert not any(str(store) in uri for uri in refresh.objects.inputFiles())


def test_backfill_uses_bulk_lookup_and_parses_all_batches_in_one_pass(
    spark, tmp_path, store, plans, monkeypatch
):
    monkeypatch.setattr("shopgrade.jobs.backfill._ENTRIES_PER_PART", 25)
    monkeypatch.setattr(
        Location,
        "file_status",
        lambda location: pytest.fail(f"{location} was looked up alone"),
    )
    entries = [
        (f"{store}/{client}/ga/snapshot-latest.json", client, "ga")
        for client in (*CLIENTS, "absent")
    ]
    report_df = backfill(
        make_df(spark, "path string, client_key string, platform string", entries),
        f"{tmp_path}/gold",
    )
    assert collect_sorted_tuples(report_df.groupBy("status").count()) == [
        ("loaded", 60),
        ("not_found", 1),
    ]
    assert sum("ga_content" in plan for plan in plans) == 1


def test_bulk_lookup_matches_single_file_lookup_for_all_path_formats(
    spark, tmp_path, mount
):
    names = ["plain", "a b+%41", "ñ(x)$^|", "a,b", "{a}", "a*", "10:00/late"]
    (tmp_path / "10:00").mkdir()
    (tmp_path / "folder").mkdir()
    for name in names:
        (tmp_path / name).write_text(name)
    roots = [
        tmp_path,
        f"file:{tmp_path}",
        tmp_path.as_uri(),
        f"{tmp_path}/",
        f"{tmp_path}/folder/..",
        mount,
    ]
    paths = [
        f"{root}/{name}" for root in roots for name in (*names, "folder", "absent")
    ]
    expected = {
        path: status._asdict()
        for path in paths
        if (status := Location(spark, path).file_status())
    }
    assert len(expected) == len(roots) * len(names)
    assert {
        row.pop("path"): row for row in listing.look_up_files(spark, paths).to_pylist()
    } == expected
