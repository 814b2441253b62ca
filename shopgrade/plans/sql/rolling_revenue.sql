SELECT client_key, order_date, revenue,
       (sum(orders) OVER recent)::BIGINT AS orders_30d,
       sum(revenue) OVER recent AS revenue_30d,
       coalesce(sum(revenue) OVER earlier, 0) AS previous_30d,
       sum(revenue) OVER recent / sum(revenue) OVER earlier AS trend
FROM (
    SELECT client_key, order_date, count(*) AS orders, sum(total) AS revenue
    FROM current_orders
    WHERE order_date IS NOT NULL AND total > 0
    GROUP BY ALL
)
WINDOW recent AS (PARTITION BY client_key ORDER BY order_date RANGE INTERVAL 29 DAYS PRECEDING),
       earlier AS (PARTITION BY client_key ORDER BY order_date
                   RANGE BETWEEN INTERVAL 59 DAYS PRECEDING AND INTERVAL 30 DAYS PRECEDING)
