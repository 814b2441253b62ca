WITH panel AS (
    SELECT client_key, coalesce(store_revenue, revenue, 0) AS sales, coalesce(orders, transactions, 0) AS purchases,
           coalesce(conversion_rate, 0) AS conversion_rate, coalesce(cost, 0) AS cost
    FROM store_months
    FULL JOIN web_daily_rollup USING (client_key, month)
    FULL JOIN (SELECT client_key, month, sum(spend) AS cost FROM campaign_ratios GROUP BY ALL) USING (client_key, month)
    QUALIFY row_number() OVER (PARTITION BY client_key ORDER BY month DESC) <= 12
),
bases AS (
    SELECT client_key,
           avg(0.35 * least(1, greatest(0, (sales - 5e6) / 15e6))
               + 0.20 * least(1, greatest(0, if(cost > 0, sales / cost, 0) - 1.5))
               + 0.15 * least(1, greatest(0, (conversion_rate - 0.005) / 0.001))
               + 0.15 * least(1, greatest(0, (12500 - if(purchases > 0, cost / purchases, 0)) / 7500)))
               AS base
    FROM panel
    GROUP BY ALL
),
bureau AS (
    SELECT client_key,
           coalesce([1, 0.85, 0.55, 0.25][worst_situation_12m], 0)::DOUBLE * greatest(0.5, 1 - 0.08 * months_bad_12m)
               AS bureau_score,
           CASE
               WHEN worst_situation_12m >= 5 THEN 0.35
               WHEN worst_situation_12m = 4 AND months_bad_12m >= 3 THEN 0.55
           END AS cap
    FROM debt_metrics_rolling
    QUALIFY row_number() OVER (PARTITION BY client_key ORDER BY month DESC) = 1
)
SELECT client_key, base, bureau_score, greatest(1, round_even(round(1000 * capped, 6), 0))::BIGINT AS score
FROM (
    SELECT *, least(cap, coalesce((0.85 * base + 0.07 * bureau_score) / 0.92, base)) AS capped
    FROM bases
    LEFT JOIN bureau USING (client_key)
)
