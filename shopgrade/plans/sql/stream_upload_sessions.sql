WITH gaps AS (
    SELECT *, epoch_us(updated_at) - epoch_us(lag(updated_at) OVER (PARTITION BY client_key ORDER BY updated_at)) AS gap
    FROM snapshot_versions
)
SELECT client_key, min(updated_at) AS started_at, max(updated_at) AS ended_at, count(*) AS snapshots,
       count(DISTINCT platform) AS platforms
FROM (
    SELECT *, count(*) FILTER (gap > 6 * 3600e6) OVER (PARTITION BY client_key ORDER BY updated_at) AS burst
    FROM gaps
)
GROUP BY client_key, burst
