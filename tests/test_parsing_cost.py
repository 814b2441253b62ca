"""Parsing dominates load cost, so it must not be repeated or skewed toward a few tasks."""

import pyarrow.parquet as pq
import pytest

from shopgrade.gold import WEB_MONTHLY, StoredGold
from shopgrade.jobs.transform import load_snapshots
from shopgrade.operators.digest import digest
from shopgrade.plans.refreshing import refresh_drift_audit
from shopgrade.sources.snapshots import filter_by_keys
from shopgrade.sources.tables import read_object_table
from shopgrade.streaming.replay import replay
from shopgrade.streaming.snapshots import UploadSessions
from tests.examples import make_order_snapshot
from tests.helpers import (
    make_snapshot,
    collect_sorted_tuples,
    write_parquet_file,
    write_tables,
)

NUM_UPLOADS = 6_000


@pytest.fixture
def daily_files(spark, tmp_path):
    """Return an object table with two days of uploads, stored as one Parquet file per day."""
    for day in (1, 2):
        uploads = [
            make_snapshot("ga", {}, f"c{index}", day, f"2024-03-0{day}")
            for index in range(NUM_UPLOADS)
        ]
        write_parquet_file(tmp_path / "objects", day, uploads)
    return read_object_table(spark, str(tmp_path / "objects"))


def count_rows_per_task(digests):
    return [
        count
        for _, count in collect_sorted_tuples(
            digests.selectExpr("input_file_name() AS file").groupBy("file").count()
        )
    ]


def test_drift_audit_parses_existing_history_once(spark, tmp_path, rows_read):
    def run_audit():
        results.extend(
            collect_sorted_tuples(
                refresh_drift_audit(spark, input_dir),
                "rows_rebuilt",
                "rows_missing",
                "rows_different",
            )
        )

    snapshots = [
        make_snapshot(
            "tiendanube", make_order_snapshot(f"2024-0{month}-10", 1), generation=month
        )
        for month in range(1, 7)
    ]
    cursor, results = [("c1", "tn", "6", None)], []
    input_dir = write_tables(
        tmp_path, snapshot_objects=snapshots, snapshot_cursor=cursor, ga_daily=[]
    )
    assert rows_read(run_audit, f"{input_dir}/snapshot_objects", "body") == len(
        snapshots
    )
    assert results == [(6, 0, 0)]


def test_changed_versions_in_one_file_are_parsed_by_all_cores(spark, daily_files):
    counts = count_rows_per_task(
        digest(filter_by_keys(daily_files, daily_files.filter("generation = 2")))
    )
    assert (
        sum(counts) == NUM_UPLOADS
        and max(counts) < NUM_UPLOADS / spark.sparkContext.defaultParallelism
    )


def test_replayed_batch_is_split_into_row_groups_for_parallel_reads(
    spark, tmp_path, daily_files
):
    # Use synthetic bodies made of incompressible text.
    body_expr = "array_join(transform(sequence(1, 16), n -> sha2(concat(client_key, generation, n), 256)), '') AS body"
    job = UploadSessions(spark, str(tmp_path / "job"))
    replay(
        job,
        {"snapshot_objects": daily_files.selectExpr("* EXCEPT (body)", body_expr)},
        batches=2,
    )
    footers = map(pq.read_metadata, tmp_path.glob("job/landing/*/*.parquet"))
    counts = [
        footer.row_group(index).num_rows
        for footer in footers
        for index in range(footer.num_row_groups)
    ]
    assert sum(counts) == 2 * NUM_UPLOADS and max(counts) < NUM_UPLOADS / 3


def test_loading_latest_uploads_uses_all_cores(spark, tmp_path, daily_files):
    latest_df = daily_files.filter("updated_at >= TIMESTAMP '2024-03-02 00:00:00Z'")
    counts = count_rows_per_task(
        load_snapshots(
            latest_df, StoredGold(spark, str(tmp_path / "gold")), [WEB_MONTHLY]
        )
    )
    assert (
        sum(counts) == NUM_UPLOADS
        and max(counts) < NUM_UPLOADS / spark.sparkContext.defaultParallelism
    )
