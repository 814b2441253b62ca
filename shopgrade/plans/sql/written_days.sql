-- Every date text of orders and ad days, with its style and the day as written.
SELECT text, style,
       CASE style
           WHEN 'compact' THEN try_strptime(bare, '%Y%m%d')
           WHEN 'iso' THEN try_strptime(regexp_extract(bare[:10], '^\d+-\d+-\d+'), '%Y-%m-%d')
           WHEN 'rfc' THEN try_strptime(regexp_extract(bare, '\d\d? \w{3} \d{4}'), '%d %b %Y')
       END::DATE AS day
FROM (
    SELECT text,
           regexp_replace(text, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS bare,
           CASE
               WHEN regexp_full_match(bare, '\d{8}') THEN 'compact'
               WHEN regexp_matches(bare, '^\d{4}-(\d\d-\d\d|\d\d?-\d\d?$)') THEN 'iso'
               WHEN regexp_matches(bare, '^(\w{3}, )?\d\d? \w{3} \d{4} \d\d:\d\d') THEN 'rfc'
           END AS style
    FROM (SELECT created_at AS text FROM store_orders UNION SELECT report_date FROM ad_days)
)
