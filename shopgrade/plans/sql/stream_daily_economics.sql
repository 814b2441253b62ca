SELECT *,
       CASE WHEN purchases > 0 THEN cost / purchases ELSE 0 END AS cac,
       CASE WHEN cost > 0 THEN revenue / cost ELSE 0 END AS roas
FROM (
    SELECT client_key, report_date, coalesce(sum(spend), 0) AS cost,
           coalesce(sum(transactions), 0)::BIGINT AS purchases, coalesce(sum(revenue), 0) AS revenue
    FROM (SELECT * FROM ad_records UNION ALL BY NAME SELECT * FROM web_days)
    WHERE report_date IS NOT NULL
    GROUP BY ALL
)
