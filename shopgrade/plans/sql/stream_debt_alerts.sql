SELECT client_key, month, 'bad' AS level FROM loans WHERE grade >= 3
UNION
SELECT client_key, month, 'critical' FROM loans WHERE grade >= 5
