SELECT client_key, month, least(6, greatest(1, max(grade))) AS grade
FROM loans
GROUP BY ALL
