SELECT client_key, month, currency, count(*) AS orders, sum(total) AS gross_revenue, sum(subtotal) AS subtotal,
       sum(discount + discount_gateway) AS discount, avg(total) AS avg_order_value
FROM current_orders
WHERE paid AND month IS NOT NULL AND total + subtotal + discount + discount_gateway IS NOT NULL
GROUP BY ALL
