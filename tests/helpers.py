"""Helpers for building test inputs and comparing results."""

import io
import json
import math
import os
import re
from contextlib import redirect_stdout
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shopgrade.sources.tables import SCHEMAS


def parse_utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(schema_ddl, rows):
    """Build an Arrow table from dicts or tuples. Missing dict keys become nulls."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark, schema_ddl, rows):
    return spark.createDataFrame(make_arrow_table(schema_ddl, rows))


def make_raw_df(spark, name, rows):
    return make_df(spark, SCHEMAS[name], rows)


def write_tables(folder, **tables):
    """Write all raw tables as Parquet, leaving unspecified ones empty, and return the folder path."""
    for name, schema_ddl in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema_ddl, tables.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def write_parquet_file(folder, name, rows, table="snapshot_objects"):
    """Write rows of a raw table to a single Parquet file in `folder` and return the folder path."""
    folder.mkdir(exist_ok=True)
    pq.write_table(make_arrow_table(SCHEMAS[table], rows), folder / f"{name}.parquet")
    return str(folder)


def upload_file(root, client, folder, document, at=1, name="snapshot-latest.json"):
    """Write a file under `root/store`. Bytes are written unchanged; anything else is serialized as JSON."""
    path = root / "store" / client / folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        document
        if isinstance(document, bytes)
        else json.dumps(document, indent=1).encode()
    )
    os.utime(path, (at, at))


def make_snapshot(folder, document, client="c1", generation=1, uploaded="2024-03-02"):
    """Build a snapshot store row. A dict is serialized as JSON; any other document is stored unchanged."""
    return {
        "client_key": client,
        "folder": folder,
        "file_name": "snapshot-latest.json",
        "generation": generation,
        "updated_at": parse_utc(uploaded),
        "body": json.dumps(document) if isinstance(document, dict) else document,
    }


def collect_rows(df):
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples, nulls first."""
    rows = [
        tuple(row.values()) for row in collect_rows(df.select(*columns or df.columns))
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def get_scans_since(spark, since_id):
    """Return the Parquet scans after SQL execution `since_id`, along with the latest execution ID.

    Each scan is a (columns, location, row count) tuple. No scans are returned if `since_id` is None.
    """

    def to_list(scala_seq):
        return [scala_seq.apply(i) for i in range(scala_seq.size())]

    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    store = spark._jsparkSession.sharedState().statusStore()
    last_id = (
        store.executionsList().last().executionId() if store.executionsCount() else -1
    )
    scans = {}
    for exec_id in () if since_id is None else range(since_id + 1, last_id + 1):
        values = dict(
            re.findall(
                r"^(\d+) -> ([\d,]+)$",
                store.executionMetrics(exec_id).mkString("\n"),
                re.MULTILINE,
            )
        )
        for node in to_list(store.planGraph(exec_id).allNodes()):
            if match := re.match(
                r"FileScan parquet \[(.*?)\].*Location: (.*?\])", node.desc()
            ):
                [metric_id] = [
                    m.accumulatorId()
                    for m in to_list(node.metrics())
                    if m.name().endswith("output rows")
                ]
                num_rows = int(values.get(str(metric_id), "0").replace(",", ""))
                scans[metric_id] = re.findall(r"(\w+)#", match[1]), match[2], num_rows
    return list(scans.values()), last_id


def query_duckdb(folder, sql, tables=SCHEMAS):
    with duckdb.connect() as connection:
        for name in tables:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')"
            )
        result = connection.sql(sql)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def assert_same_rows(df, expected):
    assert_arrow_table_equals(df.toArrow(), expected)


def assert_arrow_table_equals(table, expected):
    """Assert that an Arrow table matches the expected dicts, ignoring row order.

    Only the table's columns are checked, and doubles are compared with a floating-point tolerance.
    """
    doubles = [field.name for field in table.schema if field.type == pa.float64()]
    exact = [name for name in table.column_names if name not in doubles]

    def project_and_sort(rows):
        projected = [{name: row[name] for name in exact + doubles} for row in rows]
        return sorted(
            projected,
            key=lambda row: [(value is not None, value) for value in row.values()],
        )

    def is_close(left, right):
        return (
            left is right
            if None in (left, right)
            else math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        )

    actual = project_and_sort(table.to_pylist())
    expected = project_and_sort(expected)
    for got, want in zip(actual, expected, strict=False):
        matches = all(got[name] == want[name] for name in exact) and all(
            is_close(got[n], want[n]) for n in doubles
        )
        assert matches, f"got {got}, expected {want}"
    assert len(actual) == len(expected)
