WITH steps AS (
    SELECT client_key, fetched_at, lag(fetched_at) OVER (PARTITION BY client_key ORDER BY fetched_at) AS previous_at
    FROM (SELECT DISTINCT client_key, fetched_at FROM catalog_products)
    QUALIFY previous_at IS NOT NULL
),
earlier AS (
    SELECT s.*, product_key, inventory AS old_inventory, ok AS was_ok
    FROM steps s
    JOIN product_checks p ON p.client_key = s.client_key AND p.fetched_at = s.previous_at
),
later AS (
    SELECT s.*, product_key, inventory AS new_inventory, ok
    FROM steps s
    JOIN product_checks USING (client_key, fetched_at)
)
SELECT client_key, fetched_at, product_key, previous_at,
       CASE
           WHEN was_ok IS NULL THEN 'added'
           WHEN ok IS NULL THEN 'removed'
           WHEN was_ok > ok THEN 'broken'
           WHEN was_ok < ok THEN 'repaired'
           WHEN old_inventory <> new_inventory THEN 'stock'
       END AS change,
       old_inventory, new_inventory
FROM earlier
FULL JOIN later USING (client_key, fetched_at, previous_at, product_key)
WHERE change IS NOT NULL
