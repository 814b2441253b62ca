-- Each order's latest state, typed. An empty amount is 0 and junk is null.
SELECT order_id, client_key, created_at, style, day AS order_date, date_trunc('month', day)::DATE AS month,
       coalesce(nullif(currency, ''), 'NA') AS currency,
       coalesce(lower(payment_status) = 'paid', false) AS paid,
       try_cast(regexp_extract(
           coalesce(nullif(COLUMNS('^(total|subtotal|discount|discount_gateway)$'), ''), '0'),
           '^[\s\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d\d?)?)[\s\pZ]*$', 1
       ) AS DOUBLE) AS "\0"
FROM store_orders
LEFT JOIN written_days ON created_at = text
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC) = 1
