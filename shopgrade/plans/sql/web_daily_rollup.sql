SELECT client_key, date_trunc('month', report_date)::DATE AS month,
       sum(sessions)::BIGINT AS sessions, sum(transactions)::BIGINT AS transactions, sum(revenue) AS revenue,
       sum(transactions) / nullif(sum(sessions), 0) AS conversion_rate,
       sum(revenue) / nullif(sum(transactions), 0) AS order_value
FROM web_days
WHERE report_date >= DATE '2023-06-01'
GROUP BY ALL
