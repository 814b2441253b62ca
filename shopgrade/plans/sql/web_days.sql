SELECT client_key, try_strptime(ga_date, '%Y%m%d')::DATE AS report_date, sessions, transactions,
       CASE WHEN isfinite(purchase_revenue) THEN purchase_revenue END AS revenue
FROM ga_daily
WHERE client_key IS NOT NULL AND regexp_full_match(ga_date, '\d{8}') AND report_date IS NOT NULL
