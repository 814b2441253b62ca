SELECT client_key, month, store_revenue, revenue AS web_revenue,
       CASE WHEN store_revenue >= 0.01 THEN revenue / store_revenue END AS ratio,
       CASE
           WHEN coalesce(store_revenue, 0) < 0.01 THEN 'no_store'
           WHEN coalesce(revenue, 0) = 0 THEN 'no_web'
           WHEN round(ratio, 6) < 0.8 THEN 'web_low'
           WHEN round(ratio, 6) > 1.25 THEN 'web_high'
           ELSE 'agree'
       END AS verdict
FROM store_months
FULL JOIN web_daily_rollup USING (client_key, month)
