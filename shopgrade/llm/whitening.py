"""PCA whitening of embeddings, without materializing the covariance matrix.

The deduplicated vectors are stored once, in blocks. Multiplying their covariance by a few directions takes one pass
over those blocks: each task centres its vectors and multiplies, and Spark sums the partial results. The eigensolver
needs only these products, so its memory is linear in the number of dimensions and independent of the row count.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, posexplode

from shopgrade.llm.jacobi_davidson import EigensolverConfig, compute_top_eigenpairs
from shopgrade.llm.runtime import store
from shopgrade.llm.vectors import matrix_to_lists, lists_to_matrix
from shopgrade.storage.scratch import temporary_results
from shopgrade.storage.tasks import ship_library

_ENTRIES_PER_BLOCK = 2**15
_SUM_TYPE = pa.decimal128(28, 0)
_MAX_LONG = 2**63 - 1


@dataclass(frozen=True)
class MeanVector:
    """The mean of `count` integer vectors, stored as their exact element-wise `sums`."""

    count: int
    sums: tuple[int, ...]

    def subtracted_from(self, vectors: np.ndarray) -> np.ndarray:
        """Centre the vectors. The mean's integer part is subtracted first, so that a large mean loses no precision."""
        integer_part = np.array([total // self.count for total in self.sums], float)
        return (vectors - integer_part) - np.array(
            [total % self.count / self.count for total in self.sums]
        )

    def deviations(self, vectors: np.ndarray) -> pa.Array:
        """Return the exact squared norm of `count * vector - sums` for each vector, or null on 64-bit overflow."""
        sums = np.array(self.sums, object)
        upper_bound = self.count * np.abs(vectors.astype(float)).max(
            axis=0, initial=0
        ) + np.abs(sums.astype(float))
        if upper_bound @ upper_bound < _MAX_LONG / 2:
            return pa.array(
                np.square(self.count * vectors - sums.astype(np.int64)).sum(axis=1)
            )
        squared_norms = np.square(self.count * vectors.astype(object) - sums).sum(
            axis=1
        )
        return pa.array(
            [value if value <= _MAX_LONG else None for value in squared_norms],
            pa.int64(),
        )


@dataclass(frozen=True)
class _DistinctVectors:
    """Deduplicated vectors. Each row of `blocks` packs a few hundred into `entries`, in the smallest dtype that fits."""

    blocks: DataFrame
    centre: MeanVector

    @classmethod
    def of(cls, vectors: DataFrame, dimensions: int) -> Self:
        rows_per_block = _ENTRIES_PER_BLOCK // max(dimensions, 1) + 1

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                matrix = lists_to_matrix(batch["vector"], dimensions)
                downcast = matrix.astype(
                    np.min_scalar_type(min(matrix.min(), ~matrix.max()))
                )
                blocks = np.split(
                    downcast, range(rows_per_block, len(downcast), rows_per_block)
                )
                sums = np.array(
                    [
                        block.sum(
                            axis=0, dtype=object if block.itemsize == 8 else np.int64
                        )
                        for block in blocks
                    ]
                )
                decimal_sums = pa.array(sums.ravel().tolist(), _SUM_TYPE)
                yield pa.record_batch(
                    {
                        "entry_type": [downcast.dtype.str] * len(blocks),
                        "entries": [block.tobytes() for block in blocks],
                        "size": [len(block) for block in blocks],
                        "sums": pa.ListArray.from_arrays(
                            np.arange(len(blocks) + 1) * dimensions, decimal_sums
                        ),
                    }
                )

        schema = (
            "entry_type string, entries binary, size bigint, sums array<decimal(28, 0)>"
        )
        blocks = store(
            vectors.select("vector").distinct().mapInArrow(pack_blocks, schema)
        )
        partial_sums = blocks.select("size", posexplode("sums").alias("place", "part"))
        totals = sorted(
            partial_sums.groupBy("place").agg(F.sum("size"), F.sum("part")).collect()
        )
        centre = MeanVector(
            max((count for _, count, _ in totals), default=0),
            tuple(int(total) for *_, total in totals),
        )
        return cls(blocks.select("entry_type", "entries"), centre)

    def mean_of(self, sum_block: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Return a flattened mean over all vectors in one pass. `sum_block` sums a statistic over one centred block."""
        centre = self.centre

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = (
                row
                for batch in batches
                for row in zip(batch["entries"], batch["entry_type"], strict=True)
            )
            arrays = (
                np.frombuffer(entries.as_buffer(), dtype.as_py())
                for entries, dtype in blocks
            )
            total = np.ravel(
                sum(
                    sum_block(
                        centre.subtracted_from(array.reshape(-1, len(centre.sums)))
                    )
                    for array in arrays
                )
            )
            yield pa.record_batch(
                {"cell": np.arange(len(total)), "part": total.astype(float)}
            )

        partial_sums = self.blocks.mapInArrow(sum_partition, "cell bigint, part double")
        return (
            partial_sums.groupBy("cell")
            .sum("part")
            .toArrow()
            .sort_by("cell")[1]
            .to_numpy()
            / centre.count
        )

    def covariance_times(self, directions: np.ndarray) -> np.ndarray:
        return self.mean_of(lambda centred: centred.T @ (centred @ directions)).reshape(
            directions.shape
        )


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted PCA whitening transform.

    Attributes:
        centre: The mean of the distinct vectors.
        axes: The principal components, as unit column vectors.
        variances: The variance along each component, in descending order.
        total_variance: The trace of the covariance matrix.
        identity_error: The maximum absolute difference between the whitened covariance and the identity matrix.
    """

    centre: MeanVector
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float = 0.0
    identity_error: float = 0.0

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return [variance / self.total_variance for variance in self.variances.tolist()]

    def whitened(self, vector: Column | str = "vector") -> Column:
        """Project a vector onto the components, each scaled to mean 0 and variance 1 over the distinct vectors."""
        centre = self.centre
        projection = self.axes / np.sqrt(self.variances)
        return self._column(
            lambda matrix: matrix_to_lists(centre.subtracted_from(matrix) @ projection),
            "array<double>",
            vector,
        )

    def deviation(self, vector: Column | str = "vector") -> Column:
        """Return the exact squared distance from the mean times the squared count, or null on 64-bit overflow."""
        return self._column(self.centre.deviations, "bigint", vector)

    def _column(
        self,
        kernel: Callable[[np.ndarray], pa.Array],
        result_type: str,
        vector: Column | str,
    ) -> Column:
        ship_library(SparkSession.active())
        dimensions = len(self.axes)

        def apply(vectors: pa.Array) -> pa.Array:
            return kernel(lists_to_matrix(vectors, dimensions))

        return arrow_udf(apply, result_type)(vector)


def fit_whitening(
    vectors: DataFrame,
    dimensions: int,
    components: int,
    solver_config: EigensolverConfig = EigensolverConfig(),
) -> WhiteningModel:
    """Fit the top `components` principal components of the `vector` column from `quantize`, to double precision.

    Vectors are deduplicated first, so duplicates don't bias the components. Zero-variance components are omitted, so
    input with fewer than two distinct vectors yields no components. Components with equal variance form an arbitrary
    orthonormal basis of their eigenspace. Other columns are ignored.
    """
    ship_library(vectors.sparkSession)
    with temporary_results():
        distinct_vectors = _DistinctVectors.of(vectors, dimensions)
        if distinct_vectors.centre.count < 2:
            return WhiteningModel(
                distinct_vectors.centre, np.empty((dimensions, 0)), np.empty(0)
            )
        eigenpairs = compute_top_eigenpairs(
            distinct_vectors.covariance_times, dimensions, components, solver_config
        )
        projection = eigenpairs.vectors / np.sqrt(eigenpairs.values)

        def sum_second_moments(centred: np.ndarray) -> np.ndarray:
            whitened = centred @ projection
            return np.append(np.square(centred).sum(), whitened.T @ whitened)

        moments = distinct_vectors.mean_of(sum_second_moments)
    identity_error = np.abs(moments[1:] - np.eye(len(eigenpairs.values)).ravel()).max(
        initial=0
    )
    return WhiteningModel(
        distinct_vectors.centre,
        eigenpairs.vectors,
        eigenpairs.values,
        float(moments[0]),
        float(identity_error),
    )
