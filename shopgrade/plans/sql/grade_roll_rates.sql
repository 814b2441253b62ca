SELECT *, n_moves / sum(n_moves) OVER (PARTITION BY from_grade) AS rate
FROM (
    SELECT a.grade AS from_grade, b.grade AS to_grade, count(*) AS n_moves
    FROM monthly_grades a
    JOIN monthly_grades b ON b.client_key = a.client_key AND b.month = a.month + INTERVAL 1 MONTH
    GROUP BY ALL
)
