"""Helpers for building small embedding tables in tests."""

import math

import numpy as np
import pyarrow.parquet as pq

from tests.helpers import make_arrow_table

# The columns after vec_id and embedding deliberately collide with the operators' intermediate and output columns.
COLUMNS = "vec_id bigint, embedding array<double>, vector string, dots string, cluster string, place string, n string"


def random_rows(num_rows, dimensions=64, seed=0):
    vectors = np.random.default_rng(seed).normal(
        size=(num_rows, dimensions)
    ) * np.linspace(0.1, 0.6, dimensions)
    return [
        {"vec_id": vec_id, "embedding": vector}
        for vec_id, vector in enumerate(vectors.tolist())
    ]


def make_edge_case_rows():
    """Build rows with each kind of invalid embedding, null and extreme IDs, and a vector shared by a third of them."""
    valid_rows = random_rows(60)
    hot_vec = valid_rows[0]["embedding"]
    invalid = [
        None,
        [],
        hot_vec[:5],
        hot_vec + [0.0],
        *([x, *hot_vec[1:]] for x in (None, math.nan, math.inf, -math.inf)),
    ]
    rows_by_id = {
        None: valid_rows[1],
        -(2**63): valid_rows[2],
        2**63 - 1: valid_rows[3],
        4: valid_rows[5],
    }
    return [
        *valid_rows,
        *[valid_rows[0]] * 10,
        *({"vec_id": 100 + i, "embedding": hot_vec} for i in range(25)),
        *({"vec_id": 200 + i, "embedding": vector} for i, vector in enumerate(invalid)),
        *(row | {"vec_id": vec_id} for vec_id, row in rows_by_id.items()),
    ]


def write_embeddings(folder, rows):
    pq.write_table(
        make_arrow_table(COLUMNS, rows),
        folder / "embeddings.parquet",
        row_group_size=50,
    )
    return str(folder)


def quantize_rows(rows, scale, dimensions=64):
    """Return the ID and quantized integer vector of each row with a valid embedding."""
    return [
        (row["vec_id"], [math.floor(scale * value) for value in row["embedding"]])
        for row in rows
        if len(row["embedding"] or ()) == dimensions
        and all(
            value is not None and math.isfinite(value) for value in row["embedding"]
        )
    ]
