SELECT client_key, currency, count(*) AS orders, sum(total) AS revenue, median(total) AS median_total,
       list_sum(list(total ORDER BY total DESC)[:ceil(count(*) / 100)::BIGINT]) / sum(total) AS top_share,
       coalesce(sum(total) FILTER (NOT paid), 0) / sum(total) AS unpaid_share
FROM current_orders
WHERE total > 0
GROUP BY client_key, currency
