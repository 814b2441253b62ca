SELECT client_key, product_key, min(fetched_at) AS started_at, max(fetched_at) AS last_seen_at, count(*) AS n_fetches,
       restocked_at,
       (epoch_us(coalesce(restocked_at, max(fetched_at))) - epoch_us(min(fetched_at))) / 86400e6 AS days_out
FROM (
    SELECT *, min(fetched_at) FILTER (inventory > 0) OVER from_now_on AS restocked_at
    FROM product_checks
    WINDOW from_now_on AS (PARTITION BY client_key, product_key ORDER BY fetched_at DESC)
)
WHERE inventory = 0
GROUP BY client_key, product_key, restocked_at
