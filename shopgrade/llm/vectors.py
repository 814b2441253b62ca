"""Embeddings quantized to integer vectors, so that sums and distances are exact."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    count,
    exists,
    floor,
    isnull,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
)

from shopgrade.llm.ordering import integer_divide

_HALF_WORD_BASE = 2**32


def _is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-empty and all finite. NaN sorts above infinity, so the max check catches it."""
    in_range = (array_min(vector) > float("-inf")) & (array_max(vector) < float("inf"))
    return in_range & ~exists(vector, isnull)


def infer_dimensions(embeddings: DataFrame) -> int:
    """Return the most common length of the valid `embedding` values (the largest on ties), or 0 if there are none."""
    length_counts = (
        embeddings.filter(_is_valid_vector(col("embedding")))
        .groupBy(size("embedding").alias("length"))
        .count()
    )
    return length_counts.agg(F.max(struct("count", "length"))["length"]).first()[0] or 0


def quantize(embeddings: DataFrame, scale: int, dimensions: int) -> DataFrame:
    """Return `vec_id` and a `vector` holding floor(scale * x) for each element x of the row's `embedding`.

    Rows are dropped if the embedding is null, is not of length `dimensions`, or has a null, NaN or infinite element.
    Values are clamped to the 64-bit range. Null ids and duplicate rows are kept; other columns are ignored.
    """
    embedding = col("embedding")
    valid_embeddings = embeddings.filter(
        (size(embedding) == dimensions) & _is_valid_vector(embedding)
    )
    vector = transform(embedding, lambda x: floor(x.cast("double") * scale))
    return valid_embeddings.select("vec_id", vector.alias("vector"))


def component_sums(vectors: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return each group's row `count` and the exact element-wise `sums` of its `vector` column, as decimals.

    The high and low 32 bits are summed separately, so that per-row arithmetic stays in 64-bit integers.
    """
    element = col("entry")
    decimal_type = "decimal(38, 0)"
    total = F.sum(integer_divide(element, _HALF_WORD_BASE)).cast(
        decimal_type
    ) * _HALF_WORD_BASE + F.sum(element % _HALF_WORD_BASE)
    return (
        vectors.select(*group_cols, posexplode("vector").alias("place", "entry"))
        .groupBy(*group_cols, "place")
        .agg(count("*").alias("count"), total.alias("total"))
        .groupBy(*group_cols, "count")
        .agg(sort_array(collect_list(struct("place", "total")))["total"].alias("sums"))
    )


def lists_to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert equal-length Arrow lists to a matrix with one row per list."""
    return vectors.flatten().to_numpy().reshape(len(vectors), width)


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to Arrow lists."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
