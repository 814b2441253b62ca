"""Streaming tests with late, duplicate and out-of-order rows, restarts between batches and one injected failure."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shopgrade.gold import PAID_SALES_MONTHLY, SALES_MONTHLY
from shopgrade.sources.tables import read_stream
from shopgrade.streaming.records import (
    DailyEconomics,
    DebtAlerts,
    LatestVideos,
    MonthlySales,
)
from shopgrade.streaming.snapshots import (
    GoldLoads,
    IngestHealth,
    Rescoring,
    UploadSessions,
)
from tests.examples import OPTIONS, PROFILE, make_order_snapshot
from tests.helpers import (
    make_raw_df,
    make_snapshot,
    parse_utc,
    collect_sorted_tuples,
    write_parquet_file,
)

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


def process_batch(job, **tables):
    """Append one batch to each table's landing directory and run the job until all available data is processed."""
    for name, rows in tables.items():
        make_raw_df(job.spark, name, rows).coalesce(1).write.mode("append").parquet(
            f"{job.path}/landing/{name}"
        )
    job.start(
        *[read_stream(job.spark, name, f"{job.path}/landing/{name}") for name in tables]
    ).awaitTermination()


def process_batch_with_replay(job, **tables):
    """Fail a batch after its writes but before its commit, then restart the job so that Spark replays it."""
    original_store = type(job).store

    def store_then_fail(self, batch_df):
        original_store(self, batch_df)
        raise OSError("lost before the batch was committed")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost before"
    ):
        patch.setattr(type(job), "store", store_then_fail)
        process_batch(job, **tables)
    process_batch(job, **dict.fromkeys(tables, ()))


def test_order_updates_retract_previous_values_from_monthly_sales(spark, tmp_path):
    def make_order(
        order_id, received_day, created_at, total, client="c1", currency="ARS"
    ):
        return (
            order_id,
            client,
            parse_utc(f"2024-03-0{received_day}"),
            created_at,
            "paid",
            currency,
            total,
            None,
            None,
            None,
        )

    job = MonthlySales(spark, str(tmp_path))
    initial_orders = [
        make_order(1, 1, "20240105", "1e18"),
        make_order(2, 5, "20240106", "0.01"),
        make_order(3, 1, "20231201", "7"),
    ]
    process_batch(
        job,
        store_orders=[
            *initial_orders,
            make_order(4, 1, "20240107", "9"),
            make_order(5, 1, "20240107", "9"),
        ],
    )
    group_key_updates = [
        make_order(1, 2, "20240201", "3"),
        make_order(3, 2, "20240201", "", "c2", None),
    ]
    invalid_updates = [make_order(4, 2, "20240107", "n/a"), make_order(5, 2, "", "9")]
    process_batch_with_replay(
        job,
        store_orders=[
            *group_key_updates,
            *invalid_updates,
            make_order(2, 4, "20240206", "5"),
            *initial_orders,
        ],
    )
    assert collect_sorted_tuples(job.result()) == [
        ("c1", JANUARY, "ARS", 1, 0.01, 1),
        ("c1", FEBRUARY, "ARS", 1, 3, 1),
        ("c2", FEBRUARY, "NA", 1, 0, 1),
    ]


def test_late_video_record_updates_only_first_seen_at(spark, tmp_path):
    def make_video(day, pos, views, video_id="v1"):
        return {
            "client_key": "c1",
            "fetched_at": parse_utc(f"2024-03-0{day}"),
            "pos": pos,
            "id": video_id,
            "views": views,
        }

    job = LatestVideos(spark, str(tmp_path))
    process_batch(
        job, video_records=[make_video(5, 2, 10), make_video(5, 3, 1, video_id="")]
    )
    process_batch_with_replay(
        job, video_records=[make_video(1, 9, 99), make_video(5, 1, 50)]
    )
    videos = collect_sorted_tuples(job.result(), "first_seen_at", "fetched_at", "views")
    assert videos == [(parse_utc("2024-03-01"), parse_utc("2024-03-05"), 10)]


def test_daily_economics_deduplicates_ad_records_but_not_web_rows(spark, tmp_path):
    ad_record = {
        "record_id": 1,
        "client_key": "c1",
        "report_date": "2024-01-01",
        "spend": "100",
    }
    web_row = ("c1", "20240101", 9, 2, 150.0)
    job = DailyEconomics(spark, str(tmp_path))
    process_batch(job, ad_days=[ad_record], ga_daily=[])
    process_batch_with_replay(
        job,
        ad_days=[ad_record] * 25_000,
        ga_daily=[web_row, web_row, ("c1", "20240102", None, None, float("nan"))],
    )
    assert collect_sorted_tuples(job.result()) == [
        ("c1", JANUARY, 100, 4, 300, 25, 3),
        ("c1", date(2024, 1, 2), 0, 0, 0, 0, 0),
    ]


def test_each_debt_alert_is_raised_once(spark, tmp_path):
    def make_debt_records(*reports):
        return [
            {"client_key": "c1", "periodo": period, "situacion": grade}
            for period, grade in reports
        ]

    job = DebtAlerts(spark, str(tmp_path))
    process_batch(
        job,
        debt_records=make_debt_records(
            ("202401", 3), ("202401", 4), ("202402", None), ("2024-02", 6)
        ),
    )
    process_batch_with_replay(
        job, debt_records=make_debt_records(("202401", 5), ("202401", 1))
    )
    assert collect_sorted_tuples(job.result()) == [
        ("c1", JANUARY, "bad"),
        ("c1", JANUARY, "critical"),
    ]


def test_late_upload_merges_two_sessions(spark, tmp_path):
    def make_upload(generation, time_of_day, folder="ga"):
        return make_snapshot(
            folder, None, generation=generation, uploaded=f"2024-01-01T{time_of_day}"
        )

    job = UploadSessions(spark, str(tmp_path))
    process_batch(
        job,
        snapshot_objects=[
            make_upload(1, "01:00"),
            make_upload(2, "13:00"),
            make_upload(3, "19:00:01"),
        ],
    )
    assert job.result().count() == 3
    process_batch_with_replay(
        job,
        snapshot_objects=[
            make_upload(4, "07:00", "ig"),
            make_upload(5, "07:00", "instagram"),
            make_upload(1, "01:00"),
        ],
    )
    assert collect_sorted_tuples(
        job.result(), "ended_at", "snapshots", "platforms"
    ) == [
        (parse_utc("2024-01-01T13:00"), 4, 2),
        (parse_utc("2024-01-01T19:00:01"), 1, 1),
    ]


def test_ingest_health_ignores_late_duplicate_versions(spark, tmp_path):
    job = IngestHealth(spark, str(tmp_path))
    process_batch(job, snapshot_objects=[make_snapshot("ga", '{"é": 1}')])
    process_batch_with_replay(
        job,
        snapshot_objects=[
            make_snapshot("ga", '{"é": 1}'),
            make_snapshot("ga", None, generation=2),
        ],
    )
    assert collect_sorted_tuples(job.result()) == [
        (date(2024, 3, 2), "ga", 2, 1, 0.5, 9)
    ]


def test_late_older_version_inserts_new_keys_without_overwriting(spark, tmp_path):
    older_body = {
        "ventas": [
            {"created_at": "2024-01-05", "total": 1},
            {"created_at": "2024-02-05", "total": 2},
        ]
    }
    job = GoldLoads(spark, str(tmp_path))
    process_batch(
        job,
        snapshot_objects=[
            make_snapshot(
                "tiendanube", make_order_snapshot("2024-02-05", 30), generation=2
            )
        ],
    )
    process_batch_with_replay(
        job,
        snapshot_objects=[
            make_snapshot("tiendanube", older_body),
            make_snapshot("ga", ""),
        ],
    )
    assert collect_sorted_tuples(
        job.gold.read(SALES_MONTHLY), "month", "gross_revenue"
    ) == [(JANUARY, 1), (FEBRUARY, 30)]
    assert collect_sorted_tuples(job.gold.quarantine().read(), "folder", "reason") == [
        ("ga", "bad_json")
    ]


def test_every_accepted_snapshot_triggers_rescoring(spark, tmp_path):
    job = Rescoring(spark, str(tmp_path), OPTIONS)
    sales_snapshots = [
        make_snapshot(
            "tiendanube", make_order_snapshot("2024-02-05", 20_000_000), client
        )
        for client in ("c1", "c2")
    ]
    process_batch(job, snapshot_objects=sales_snapshots)
    percent_rate_snapshot = make_snapshot("ig", PROFILE | {"engagementRate": 5})
    process_batch_with_replay(
        job,
        snapshot_objects=[
            sales_snapshots[0],
            percent_rate_snapshot,
            make_snapshot("bcra", {}, "c3"),
            make_snapshot("bcra", "", "c4"),
        ],
    )
    assert collect_sorted_tuples(job.result()) == [
        ("c1", 2, "invalid_social", None),
        ("c2", 1, "scored", 500),
        ("c3", 1, "no_panel", None),
    ]


def test_rescoring_reads_daily_web_table_only_when_changed(spark, tmp_path, rows_read):
    def count_daily_rows_read(generation):
        batch = [make_snapshot("bcra", {}, generation=generation)]
        return rows_read(
            lambda: process_batch(job, snapshot_objects=batch), daily_path, "sessions"
        )

    daily_rows = [(client, "20240110", 0, 0, 5e6) for client in ("c1", "c2", "c3")]
    daily_path = write_parquet_file(
        tmp_path / "daily", "january", daily_rows, "ga_daily"
    )
    job = Rescoring(spark, str(tmp_path / "job"), OPTIONS, daily_path)
    assert (
        count_daily_rows_read(1),
        count_daily_rows_read(2),
        collect_sorted_tuples(job.result(), "score"),
    ) == (3, 0, [(150,)])
    write_parquet_file(
        tmp_path / "daily", "february", [("c1", "20240210", 0, 0, 2e7)], "ga_daily"
    )
    assert (count_daily_rows_read(3), collect_sorted_tuples(job.result(), "score")) == (
        1,
        [(325,)],
    )


def test_gold_loads_preserves_paid_orders_filter(spark, tmp_path):
    unpaid_order = {"created_at": "2024-01-10", "total": 100}
    orders = {
        "ventas": [unpaid_order, unpaid_order | {"total": 1, "payment_status": "paid"}]
    }
    job = GoldLoads(spark, str(tmp_path))
    job.gold.create([PAID_SALES_MONTHLY])
    process_batch(job, snapshot_objects=[make_snapshot("tiendanube", orders)])
    assert collect_sorted_tuples(job.gold.read(SALES_MONTHLY), "gross_revenue") == [
        (1,)
    ]


@pytest.mark.parametrize("table", ["store_orders", "video_records", "snapshot_objects"])
def test_single_row_batch_writes_one_row_per_table(spark, tmp_path, table):
    def make_row(index):
        client = f"c{index % 240}"
        timestamp = parse_utc("2024-03-01")
        order = {
            "order_id": index,
            "received_at": timestamp,
            "created_at": "20240105",
            "total": "1",
        }
        video = {"fetched_at": timestamp, "id": str(index)}
        return (
            order
            | video
            | make_snapshot(
                "tiendanube", make_order_snapshot("20240105", 1), client, index
            )
        )

    job_classes = {"store_orders": MonthlySales, "video_records": LatestVideos}
    job = (
        job_classes[table](spark, str(tmp_path))
        if table in job_classes
        else Rescoring(spark, str(tmp_path), OPTIONS)
    )
    process_batch(job, **{table: map(make_row, range(240))})
    process_batch(job, **{table: [make_row(240)]})
    files_per_table = [
        list(batch_dir.rglob("*.parquet")) for batch_dir in tmp_path.rglob("batch=2")
    ]
    assert files_per_table and all(
        pq.read_metadata(file).num_rows == 1 for [file] in files_per_table
    )
    assert table not in job_classes or list(
        tmp_path.glob("progress/state/0/0/*.zip")
    ), "state is not kept in RocksDB"
