"""Tests for keyed permutations, running totals and the shard assignment built on them."""

from collections import Counter
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from shopgrade.llm.ordering import with_start_offsets, permute
from shopgrade.llm.runs import run_corpus_sharding
from shopgrade.llm.sharding import assign_shards, write_shards
from tests.bruteforce.values import groups
from tests.helpers import get_physical_plan, collect_rows, collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    make_documents,
    read_table_rows,
)
from tests.llm.feistel import permute_index


def assert_evenly_sharded(rows, num_shards):
    assert sorted(row["slot"] * num_shards + row["shard"] for row in rows) == list(
        range(len(rows))
    )


@pytest.mark.parametrize("size", [1, 2, 17, 1001])
def test_permute_matches_cycle_walking_reference(spark, size):
    permuted_df = spark.range(size).select(
        "id", permute(col("id"), size, -5).alias("image")
    )
    assert collect_sorted_tuples(permuted_df) == [
        (index, permute_index(index, size, -5)) for index in range(size)
    ]


def test_permute_is_bijective_across_sizes(spark):
    sizes_df = spark.range(1, 131).union(spark.range(10_001, 10_002)).toDF("size")
    indexes_df = sizes_df.withColumn(
        "index", explode(sequence(lit(0), col("size") - 1))
    )
    permuted_df = indexes_df.withColumn("image", permute(col("index"), col("size"), 7))
    for size, rows in groups(collect_rows(permuted_df), "size").items():
        assert sorted(row["image"] for row in rows) == list(range(size))


def test_different_keys_give_uncorrelated_permutations_of_large_range(spark):
    size = 10**13 + 37
    permutation_cols = {f"key_{key}": permute(col("id"), size, key) for key in (1, 2)}
    positions = np.array(
        collect_sorted_tuples(spark.range(4000).withColumns(permutation_cols))
    )
    assert 0 <= positions.min() and positions.max() < size
    assert np.abs(np.corrcoef(positions.T) - np.eye(3)).max() < 0.06


def test_running_totals_are_exact_for_skewed_and_null_keys(spark):
    group_expr = "IF(id < 2000, 0, NULLIF(id % 3, 1)) AS group"
    df = spark.range(3000).selectExpr(
        group_expr, "xxhash64(id) AS identity", "id % 7 AS size"
    )
    for group_rows in groups(
        collect_rows(with_start_offsets(df, ["group"]).orderBy("identity")), "group"
    ).values():
        assert [row["start"] + row["size"] for row in group_rows] == list(
            accumulate(row["size"] for row in group_rows)
        )


def test_duplicate_rows_get_widely_spaced_offsets(spark):
    df = spark.range(400).selectExpr("xxhash64(id % 200) AS identity", "1 AS size")
    gaps = {
        abs(a["start"] - b["start"])
        for a, b in groups(collect_rows(with_start_offsets(df)), "identity").values()
    }
    assert gaps == {200}


def test_shard_assignment_depends_on_seed_not_partitioning(spark):
    documents_df = make_corpus_df(spark, make_documents(["same"] * 203))
    sharded_df = assign_shards(documents_df, 7)
    assert_evenly_sharded(collect_rows(sharded_df), 7)
    assert "Python" not in get_physical_plan(sharded_df)

    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", 3)
    assert collect_sorted_tuples(
        assign_shards(
            make_corpus_df(other_session, make_documents(["same"] * 203)).repartition(
                5
            ),
            7,
        )
    ) == collect_sorted_tuples(sharded_df)
    assert collect_sorted_tuples(
        assign_shards(documents_df, 7, seed=1)
    ) != collect_sorted_tuples(sharded_df)


def test_writes_all_edge_case_rows_in_slot_order(odd, tmp_path):
    written_rows = collect_rows(write_shards(odd, str(tmp_path), 3))
    assert_evenly_sharded(written_rows, 3)
    actual, expected = (
        Counter((row["doc_id"], row["text"]) for row in rows)
        for rows in (written_rows, EDGE_CASE_ROWS)
    )
    assert actual == expected
    assert {row["start"] for row in written_rows} == {"mine"}
    files = sorted((tmp_path / "shard=0").glob("*.parquet"))
    assert [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ] == list(range(5))
    with pytest.raises(FileExistsError):
        write_shards(odd, str(tmp_path), 3)


def test_empty_table_produces_no_shards(empty, tmp_path):
    assert write_shards(empty, str(tmp_path), 4).isEmpty()


def test_sample_corpus_shard_layout(spark, data_dir):
    layout_df = run_corpus_sharding(spark, data_dir)
    contents = {
        row["doc_id"]: (row["text"] or "").encode()
        for row in read_table_rows(data_dir, "documents")
    }
    expected = sorted(
        (doc_id, len(content) + 1, crc32(content))
        for doc_id, content in contents.items()
    )
    assert collect_sorted_tuples(layout_df, "doc_id", "size", "text_crc32") == expected
    assert_evenly_sharded(collect_rows(layout_df), 16)
