"""Executor-side listing of a large directory tree on a mounted file system matches Spark's built-in file source."""

import pytest

from shopgrade.jobs.refresh import IncrementalRefresh
from shopgrade.sources import listing
from shopgrade.sources.files import read_object_tree
from shopgrade.storage.location import Location
from tests.examples import OPTIONS
from tests.helpers import make_raw_df, upload_file, collect_sorted_tuples

CLIENTS = [f"c{index:03}" for index in range(150)]


@pytest.fixture
def store(tmp_path):
    for client in CLIENTS:
        upload_file(tmp_path, client, "ga", {})
    return tmp_path / "store"


def test_large_directory_tree_is_not_listed_on_driver(
    spark, tmp_path, store, monkeypatch
):
    for target, name in (
        (listing, "scan_files"),
        (listing, "look_up_files"),
        (Location, "folders"),
    ):
        monkeypatch.setattr(
            target,
            name,
            lambda *_, **__: pytest.fail("The application went through the tree"),
        )
    paths = [str(tmp_path / name) for name in ("gold", "cursor", "scores")]
    refresh = IncrementalRefresh(read_object_tree(spark, str(store)), *paths, OPTIONS)
    refresh.cursor.upsert(
        make_raw_df(
            spark,
            "snapshot_cursor",
            [(client, "ga", "1000000", None) for client in CLIENTS[:20]],
        )
    )
    assert collect_sorted_tuples(refresh.load_changes().groupBy("outcome").count()) == [
        ("loaded", 130),
        ("unchanged", 20),
    ]


def test_edge_case_paths_are_listed_consistently_across_file_systems(
    spark, store, mount
):
    def list_snapshots(root):
        files = listing.list_files(spark, root, "snapshot-latest.json")
        return collect_sorted_tuples(
            files.selectExpr("substring_index(path, '/', -3) AS path", "modified")
        )

    expected_folders = ["_a/ga", ".a/ga", "a b+%41/ñ*[x]{y}", "a/_k=v"]
    for folder in (
        *expected_folders,
        "a/_ga",
        "a/.ga",
        "a",
        "a/b/c",
        "b/ga/snapshot-latest.json",
    ):
        (store / folder).mkdir(parents=True, exist_ok=True)
        (store / folder / "snapshot-latest.json").write_text(
            "" if folder == "_a/ga" else "{}"
        )
    local_files = list_snapshots(str(store))
    assert len(local_files) == len(CLIENTS) + len(
        expected_folders
    ) and local_files == list_snapshots(f"{mount}/store")
