SELECT client_key, month, count(*) AS orders, sum(total) AS store_revenue
FROM current_orders
WHERE order_date >= DATE '2023-06-01' AND total IS NOT NULL
GROUP BY ALL
