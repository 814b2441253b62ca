-- Three rounds of Lloyd's algorithm on integer vectors, with every distance computed afresh.
WITH RECURSIVE vectors AS (
    SELECT vec_id, [floor(64 * entry::DOUBLE)::BIGINT FOR entry IN embedding] AS vector
    FROM embeddings
    WHERE len(embedding) = 64 AND len([entry FOR entry IN embedding IF isfinite(entry)]) = 64
),
centroids (step, cluster, centroid) AS (
    (
        SELECT 0, row_number() OVER (ORDER BY sha256('1:' || vec_id)) - 1 AS cluster, vector
        FROM vectors
        QUALIFY cluster < 16
    )
    UNION ALL
    SELECT step + 1, cluster,
           [coalesce(floor(list_sum([own[i] FOR own IN members]) / len(members))::BIGINT, centroid[i])
            FOR i IN range(1, 65)]
    FROM (
        SELECT step, cluster, centroid, list(vector) FILTER (place = 1) AS members
        FROM (
            SELECT *, row_number() OVER (
                PARTITION BY vec_id ORDER BY list_sum([(vector[i] - centroid[i]) ** 2 FOR i IN range(1, 65)]), cluster
            ) AS place
            FROM centroids, vectors
            WHERE step < 3
        )
        GROUP BY step, cluster, centroid
    )
),
assigned AS (
    SELECT vec_id, cluster, centroid,
           list_sum([(vector[i] - centroid[i]) ** 2 FOR i IN range(1, 65)])::BIGINT AS distance
    FROM centroids, vectors
    WHERE step = 3
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)
SELECT vec_id, cluster::INT AS cluster, distance,
       (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia,
       sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM assigned
