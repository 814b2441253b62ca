WITH owed AS (
    SELECT client_key, lender, month, max(grade) AS grade FROM loans WHERE grade >= 1 GROUP BY ALL
),
spells AS (
    SELECT client_key, lender, min(month) AS first_month, max(month) AS last_month, count(*) AS n_months,
           max(grade) AS worst_grade
    FROM (
        SELECT *, month - to_months(row_number() OVER (PARTITION BY client_key, lender ORDER BY month)) AS spell
        FROM owed
        WHERE grade >= 3
    )
    GROUP BY client_key, lender, spell
)
SELECT s.*,
       CASE
           WHEN min(o.month) = s.last_month + INTERVAL 1 MONTH THEN 'cured'
           WHEN count(o.month) > 0 THEN 'gap'
           ELSE 'open'
       END AS outcome
FROM spells s
LEFT JOIN owed o ON o.client_key = s.client_key AND o.lender = s.lender AND o.month > s.last_month
GROUP BY s.client_key, s.lender, s.first_month, s.last_month, s.n_months, s.worst_grade
