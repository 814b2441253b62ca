SELECT order_id, client_key,
       CASE WHEN coalesce(created_at, '') = '' THEN 'empty' WHEN order_date IS NULL THEN 'unreadable' ELSE style END
           AS date_status,
       order_date, month
FROM current_orders
