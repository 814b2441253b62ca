"""Executor-side reads of large file lists on a mounted file system match Spark's built-in file source."""

import json

import pytest

from shopgrade.gold import SALES_MONTHLY, StoredGold
from shopgrade.jobs.backfill import backfill
from shopgrade.session import SPLIT_BYTES_KEY
from shopgrade.sources import listing
from tests.examples import make_order_snapshot
from tests.helpers import make_df, collect_sorted_tuples

FILE_NAMES = [f"f{index:03}" for index in range(150)]


@pytest.fixture
def archive(tmp_path):
    (tmp_path / "archive/folder").mkdir(parents=True)
    for name in FILE_NAMES:
        (tmp_path / "archive" / name).write_text("{}")
    return tmp_path / "archive"


def test_large_file_list_is_not_processed_on_driver(
    spark, tmp_path, archive, monkeypatch
):
    for name in ("scan_files", "look_up_files"):
        monkeypatch.setattr(
            listing,
            name,
            lambda *_, **__: pytest.fail("The application went through the list"),
        )
    entries = [(f"{archive}/{name}", name, "ga") for name in (*FILE_NAMES, "absent")]
    report = backfill(
        make_df(spark, "path string, client_key string, platform string", entries),
        f"{tmp_path}/gold",
    )
    assert collect_sorted_tuples(report.groupBy("status").count()) == [
        ("loaded", 150),
        ("not_found", 1),
    ]


def test_files_are_read_once_and_parsed_without_shuffle(
    spark, tmp_path, archive, plans
):
    entries = [(f"{archive}/{name}", name, "ga") for name in FILE_NAMES]
    report = backfill(
        make_df(spark, "path string, client_key string, platform string", entries),
        f"{tmp_path}/gold",
    )
    assert collect_sorted_tuples(report.groupBy("status").count()) == [("loaded", 150)]
    (post_read_plan,) = [
        plan.partition("MapInArrow")[0] for plan in plans if "MapInArrow" in plan
    ]
    assert "ga_content" in post_read_plan and "Exchange" not in post_read_plan


def test_large_files_in_mixed_list_are_fully_loaded_or_quarantined(
    spark, tmp_path, archive, mount, setting
):
    setting(SPLIT_BYTES_KEY, 1000)
    orders_json = json.dumps(
        {"ventas": make_order_snapshot("2024-01-10", 2)["ventas"] * 50}
    )
    # The truncated file is synthetic test data.
    contents = {"large": orders_json, "cut": orders_json[:-1]}
    for name, content in contents.items():
        (archive / name).write_text(content)
    roots = {"near": archive, "far": f"{mount}/archive"}
    entries = [(f"{archive}/{name}", name, "ga") for name in FILE_NAMES] + [
        (f"{archive}/large", "other", "fax")
    ]
    entries += [
        (f"{root}/{name}", client, "tn")
        for client, root in roots.items()
        for name in contents
    ]
    gold = StoredGold(spark, f"{tmp_path}/gold")
    report = backfill(
        make_df(spark, "path string, client_key string, platform string", entries),
        gold.path,
    )
    assert collect_sorted_tuples(report.groupBy("status").count()) == [
        ("bad_json", 2),
        ("loaded", 152),
        ("unknown_platform", 1),
    ]
    assert collect_sorted_tuples(
        gold.read(SALES_MONTHLY), "client_key", "gross_revenue"
    ) == [("far", 100), ("near", 100)]
    expected_quarantine = [
        (client, "bad_json", orders_json[:-1]) for client in sorted(roots)
    ] + [("other", "unknown_platform", None)]
    assert (
        collect_sorted_tuples(gold.quarantine().read(), "client_key", "reason", "body")
        == expected_quarantine
    )


def test_edge_case_paths_are_read_consistently_across_file_systems(
    spark, archive, mount
):
    contents = {
        "empty": b"",
        "_hidden": b"1",
        ".empty": b"",
        "_k=v": b"2",
        "a b+%41,ñ*{x}": b"\xff",
    }
    for name, content in contents.items():
        (archive / name).write_bytes(content)
    names = [
        *FILE_NAMES,
        *contents,
        "empty",
        "folder",
        "absent",
        "empty/below",
        "absent/../f000",
    ]
    roots = [f"{mount}/archive", str(archive), f"file:{archive}", archive.as_uri()]
    entries = [(root, name, f"{root}/{name}") for root in roots for name in names] + [
        ("", "", None)
    ]
    files = listing.with_content(
        make_df(spark, "root string, name string, path string", entries)
    )
    rows_per_root = [
        collect_sorted_tuples(
            files.filter(files["root"] == root), "name", "modified", "content"
        )
        for root in roots
    ]
    assert files.count() == len(entries) and rows_per_root == [rows_per_root[0]] * len(
        roots
    )
