"""Cluster merchants into segments with similar strengths and weaknesses."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit

from shopgrade.config import FACTORS
from shopgrade.operators.scoring import is_scored
from shopgrade.storage.scratch import materialize


def segment_merchants(
    scores: DataFrame, n_segments: int = 6, seed: int = 1
) -> DataFrame:
    """Cluster the scored clients by their five factor values with k-means, numbering the segments from 0."""
    client_factors = materialize(
        scores.filter(is_scored()).select("client_key", *FACTORS)
    )
    if client_factors.isEmpty():
        return client_factors.withColumn("segment", lit(None).cast("bigint"))
    vectors = client_factors.withColumn("features", array_to_vector(array(*FACTORS)))
    model = KMeans(k=n_segments, seed=seed, maxIter=50, tol=1e-3).fit(vectors)
    return model.transform(vectors).select(
        *client_factors.columns, col("prediction").cast("bigint").alias("segment")
    )
