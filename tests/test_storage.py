"""Tests for table storage and scratch directories."""

import os
import re
import tempfile
from dataclasses import replace
from datetime import date

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import char, col, count, lit, raise_error, when

from shopgrade.storage.location import Location
from shopgrade.storage.scratch import materialize, scratch_folder, temporary_results
from shopgrade.storage.table import KeyedTable, LogTable, Partitioning, TableSpec
from tests.helpers import make_df, collect_sorted_tuples

SPEC = TableSpec(
    "client string, day date, value bigint",
    ("client", "day"),
    Partitioning("day", "day"),
)
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


@pytest.fixture
def rows(spark):
    return lambda *records: make_df(spark, SPEC.columns, records)


@pytest.fixture(
    params=[SPEC, replace(SPEC, partitioning=None)], ids=["partitioned", "whole"]
)
def table(request, spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), request.param)


def test_upsert_updates_matched_rows_and_preserves_unmatched_rows(table, rows):
    table.upsert(
        rows(("a", MONDAY, 1), ("b", MONDAY, 2), ("a", TUESDAY, 3), (None, None, 4))
    )
    for _ in range(2):
        assert (
            table.upsert(rows(("a", MONDAY, 10), ("c", MONDAY, 11), (None, None, 12)))
            == 3
        )
    expected = [
        (None, None, 12),
        ("a", MONDAY, 10),
        ("a", TUESDAY, 3),
        ("b", MONDAY, 2),
        ("c", MONDAY, 11),
    ]
    assert collect_sorted_tuples(table.read()) == expected


def test_upsert_keeps_row_with_highest_precedence(table, rows):
    table.upsert(rows(("a", MONDAY, 5), ("b", MONDAY, 5)))
    table.upsert(
        rows(("a", MONDAY, 4), ("b", MONDAY, 7), ("b", MONDAY, 6)),
        precedence=[col("value")],
    )
    assert collect_sorted_tuples(table.read()) == [("a", MONDAY, 5), ("b", MONDAY, 7)]


def test_empty_upsert_creates_table_without_writing_batch(table, rows, tmp_path):
    assert table.upsert(rows()) == 0
    assert table.exists()
    assert table.read().dtypes == [
        ("client", "string"),
        ("day", "date"),
        ("value", "bigint"),
    ]
    assert not list(tmp_path.glob("batch=*"))


def test_incomplete_write_leaves_table_unchanged(spark, table, rows, tmp_path):
    table.upsert(rows(("a", MONDAY, 1)))
    value = when(col("id") < 9, 99).otherwise(raise_error("the executor is lost"))
    failing_df = spark.range(10).withColumns(
        {"client": char(97 + col("id")), "day": lit(MONDAY), "value": value}
    )
    with pytest.raises(Exception, match="the executor is lost"):
        table.upsert(failing_df)
    rows(("a", MONDAY, 99)).write.partitionBy("day").parquet(
        str(tmp_path / "batch=2/_temporary/0/task")
    )
    assert collect_sorted_tuples(table.read()) == [("a", MONDAY, 1)]
    table.upsert(rows(("b", MONDAY, 2)))
    assert collect_sorted_tuples(table.read()) == [("a", MONDAY, 1), ("b", MONDAY, 2)]


def test_read_is_isolated_from_later_upsert(table, rows):
    table.upsert(rows(("a", MONDAY, 1)))
    before_df = table.read()
    table.upsert(before_df.withColumn("value", col("value") + 1))
    assert (
        collect_sorted_tuples(before_df, "value"),
        collect_sorted_tuples(table.read(), "value"),
    ) == ([(1,)], [(2,)])


def get_file_row_counts(tmp_path, batch_id):
    """Return the row count of each Parquet file in a batch."""
    return [
        pq.read_metadata(file).num_rows
        for file in (tmp_path / f"batch={batch_id}").rglob("*.parquet")
    ]


def test_single_row_upsert_writes_one_row_without_rewriting_existing_files(
    table, rows, tmp_path
):
    table.upsert(
        rows(*[(f"c{i}", day, 0) for i in range(800) for day in (MONDAY, TUESDAY)])
    )
    original_contents = {
        file: file.read_bytes() for file in tmp_path.rglob("*") if file.is_file()
    }
    update_df = rows(("c7", MONDAY, 1))
    for _ in range(2):
        table.upsert(update_df, precedence=[col("value")])
    assert (get_file_row_counts(tmp_path, 2), get_file_row_counts(tmp_path, 3)) == (
        [1],
        [],
    )
    assert all(
        file.read_bytes() == content for file, content in original_contents.items()
    )
    assert [
        table.read(keys_df).count()
        for keys_df in (update_df, update_df.select("client"))
    ] == [1, 2]
    assert tuple(table.read().agg(count("*"), F.sum("value")).first()) == (1600, 1)


def test_upsert_shuffles_once_and_splits_large_partition_across_tasks(
    spark, rows, tmp_path, plans
):
    table = KeyedTable(spark, str(tmp_path), replace(SPEC, rows_per_file=100))
    for value in range(2):
        table.upsert(rows(*[(f"c{i}", MONDAY, value) for i in range(2000)]))
    assert (
        re.findall(r"Exchange .*?(\d+)\), ", plans[-1]) == ["20"]
        and "FileScan" not in plans[-1]
    )
    assert len(get_file_row_counts(tmp_path, 2)) >= 10


def test_key_filters_are_pushed_down_before_merge(spark, rows, tmp_path, rows_read):
    table = KeyedTable(spark, str(tmp_path), SPEC)
    for client in "abc":
        table.upsert(rows((client, MONDAY, 1), (client, TUESDAY, 2)))
    assert (
        rows_read(
            lambda: table.read(near=rows(("b", MONDAY, 0))).collect(), tmp_path, "value"
        )
        == 1
    )


def test_replace_writes_only_changes_and_deleted_key_can_be_reinserted(
    table, rows, tmp_path
):
    table.upsert(
        rows(("a", MONDAY, 1), ("b", MONDAY, 2), (None, None, 3), ("other", MONDAY, 4))
    )
    table.replace(
        table.read().filter("value < 4"),
        rows(("a", MONDAY, 1), ("b", MONDAY, None), ("c", MONDAY, 5)),
    )
    assert (
        sum(get_file_row_counts(tmp_path, 2)),
        collect_sorted_tuples(table.read(), "value"),
    ) == (3, [(None,), (1,), (4,), (5,)])
    table.delete(rows(("other", MONDAY, 0), ("c", MONDAY, 0)))
    table.upsert(rows(("c", MONDAY, 0)), precedence=[col("value")])
    assert collect_sorted_tuples(table.read(), "client", "value") == [
        ("a", 1),
        ("b", None),
        ("c", 0),
    ]


def test_external_readers_see_current_rows_via_view_or_sql(
    spark, table, rows, tmp_path
):
    view_name = f"view_{abs(hash(tmp_path))}"
    reader_session = spark.newSession()
    table.register(view_name)
    assert (
        reader_session.table(view_name).dtypes,
        reader_session.table(view_name).count(),
    ) == (table.read().dtypes, 0)
    table.upsert(rows(("a", MONDAY, 1), ("b", TUESDAY, 2), ("c", MONDAY, 3)))
    table.upsert(rows(("a", MONDAY, 4)))
    table.delete(rows(("c", MONDAY, 3)))
    duckdb_result = duckdb.sql(
        table.query(
            f"read_parquet('{tmp_path}/**/*.parquet', hive_partitioning = true)"
        )
    )
    assert (
        collect_sorted_tuples(reader_session.table(view_name))
        == sorted(duckdb_result.fetchall())
        == [("a", MONDAY, 4), ("b", TUESDAY, 2)]
    )


def test_upsert_supports_timestamps_outside_python_datetime_range(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        TableSpec("at timestamp, value int", ("at",), Partitioning("day", "at")),
    )
    timestamps_df = make_df(
        spark,
        "at string",
        [("9999-12-31T23:00:00-05:00",), ("0001-01-01T00:00:00+05:00",)],
    )
    for value in (1, 3, 2):
        table.upsert(
            timestamps_df.withColumn("value", lit(value)), precedence=[col("value")]
        )
    assert collect_sorted_tuples(table.read(), "value") == [(3,), (3,)]


def test_copy_contains_only_current_rows(spark, rows, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "old"), SPEC)
    for value in range(3):
        table.upsert(rows(("a", MONDAY, value)))
    assert collect_sorted_tuples(table.copy_to(str(tmp_path / "new")).read()) == [
        ("a", MONDAY, 2)
    ]
    assert get_file_row_counts(tmp_path / "new", 1) == [1]
    with pytest.raises(FileExistsError):
        table.copy_to(str(tmp_path / "new"))


def test_upsert_detects_concurrent_write(spark, table, rows, tmp_path, monkeypatch):
    original_write = TableSpec.write

    def write_after_concurrent_upsert(*args):
        monkeypatch.undo()
        KeyedTable(spark, str(tmp_path), table.spec).upsert(rows(("other", MONDAY, 2)))
        original_write(*args)

    monkeypatch.setattr(TableSpec, "write", write_after_concurrent_upsert)
    with pytest.raises(Exception, match="already exists"):
        table.upsert(rows(("a", MONDAY, 1)))
    assert collect_sorted_tuples(table.read()) == [("other", MONDAY, 2)]


def test_existing_table_keeps_partitioning_and_rejects_schema_mismatch(spark, tmp_path):
    monthly_spec = replace(
        SPEC, partitioning=Partitioning("month", "day", monthly=True), rows_per_file=5
    )
    KeyedTable(spark, str(tmp_path), monthly_spec).create()
    assert KeyedTable(spark, str(tmp_path), SPEC).spec == monthly_spec
    with pytest.raises(ValueError, match="different table"):
        KeyedTable(
            spark, str(tmp_path), replace(SPEC, columns="client string, day date")
        )


def test_log_table_deduplicates_by_key_and_never_updates_rows(spark, rows, tmp_path):
    log_table = LogTable(spark, str(tmp_path), SPEC)
    log_table.append(rows(("a", MONDAY, 1), ("a", MONDAY, 1), (None, MONDAY, 2)))
    for _ in range(2):
        log_table.append(rows(("a", MONDAY, 9), (None, MONDAY, 9), ("a", TUESDAY, 3)))
    assert collect_sorted_tuples(log_table.read()) == [
        (None, MONDAY, 2),
        ("a", MONDAY, 1),
        ("a", TUESDAY, 3),
    ]
    assert len(list(tmp_path.glob("batch=*"))) == 2


def test_scratch_folder_is_under_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", tempfile.gettempdir())
    assert os.path.dirname(scratch_folder(spark)) == checkpoint_dir.rstrip("/")


def test_temporary_results_cleans_up_only_folders_created_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with temporary_results():
        temp_location = Location(spark, scratch_folder(spark))
        assert temp_location.exists()
    assert not temp_location.exists()
    assert outer_df.count() == 3
