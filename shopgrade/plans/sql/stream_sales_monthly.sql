SELECT client_key, month, currency, count(*) AS orders, sum(total) AS gross_revenue, count(*) FILTER (paid) AS paid
FROM current_orders
WHERE month IS NOT NULL AND total IS NOT NULL
GROUP BY ALL
