WITH RECURSIVE chain AS (
    SELECT grade AS from_grade, coalesce(to_grade, grade) AS to_grade, coalesce(rate, 1) AS rate
    FROM range(1, 7) grades(grade)
    LEFT JOIN grade_roll_rates ON from_grade = grade AND grade < 5
),
chances(horizon, grade, p_critical) AS (
    SELECT 0::BIGINT, grade, (grade >= 5)::DOUBLE FROM range(1, 7) grades(grade)
    UNION ALL
    SELECT horizon + 1, from_grade, sum(rate * p_critical)
    FROM chances
    JOIN chain ON to_grade = grade
    WHERE horizon < 36
    GROUP BY ALL
)
SELECT client_key, horizon, latest_month, grade, p_critical
FROM (SELECT client_key, max(month) AS latest_month, arg_max(grade, month) AS grade FROM monthly_grades GROUP BY ALL)
JOIN chances USING (grade)
WHERE horizon IN (3, 12, 36)
