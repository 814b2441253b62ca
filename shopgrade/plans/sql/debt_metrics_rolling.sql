SELECT m.client_key, m.month, m.grade,
       greatest(1, max(l.grade)) AS worst_situation_12m,
       count(DISTINCT l.month) FILTER (l.grade >= 3) AS months_bad_12m,
       count(DISTINCT l.written_lender) FILTER (l.grade >= 1) AS entity_count_12m
FROM monthly_grades m
JOIN loans l ON l.client_key = m.client_key AND date_diff('month', l.month, m.month) BETWEEN 0 AND 11
GROUP BY ALL
