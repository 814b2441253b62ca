SELECT client_key, report_date, if(generation IS NULL, 'table', 'snapshot') AS source, generation,
       sum(sessions)::BIGINT AS sessions, sum(transactions)::BIGINT AS transactions, sum(revenue) AS purchase_revenue
FROM (SELECT * FROM web_days UNION ALL BY NAME SELECT * FROM snapshot_web_days)
GROUP BY client_key, report_date, generation
QUALIFY row_number() OVER (PARTITION BY client_key, report_date ORDER BY generation DESC NULLS FIRST) = 1
