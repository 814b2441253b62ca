-- The days of every accepted web snapshot. Each needs a real date, and each measure must be named on some day.
SELECT client_key, generation, report_date,
       coalesce(CASE
           WHEN json_type(COLUMNS('^(sessions|transactions)$')) = 'DOUBLE'
           THEN try_cast(trunc(COLUMNS('^(sessions|transactions)$')::DOUBLE) AS BIGINT)
           ELSE try_cast(
               regexp_extract(COLUMNS('^(sessions|transactions)$') ->> '$', '^[\s\pZ]*([+-]?\d+)[\s\pZ]*$', 1) AS BIGINT
           )
       END, 0) AS "\0",
       coalesce(try_cast(
           regexp_extract(revenue ->> '$', '^[\s\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d\d?)?)[\s\pZ]*$', 1) AS DOUBLE
       ), 0) AS revenue
FROM (
    SELECT client_key, generation,
           try_strptime(regexp_extract(day ->> '$.date', '^\d{8}'), '%Y%m%d')::DATE AS report_date,
           day -> '$.sessions' AS sessions, day -> '$.transactions' AS transactions,
           day -> '$.purchaseRevenue' AS revenue
    FROM (
        SELECT client_key, generation, unnest(try_cast(body AS JSON) -> '$.series.daily[*]') AS day
        FROM (SELECT DISTINCT * FROM snapshot_objects WHERE folder = 'ga' AND file_name = 'snapshot-latest.json')
    )
) AS listed
WINDOW version AS (PARTITION BY client_key, generation)
QUALIFY bool_and(report_date IS NOT NULL) OVER version
    AND count(listed.sessions) OVER version > 0
    AND count(listed.transactions) OVER version > 0
    AND count(listed.revenue) OVER version > 0
