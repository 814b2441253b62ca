-- Each ad record once, typed. An empty measure is 0 and junk is null.
SELECT DISTINCT record_id, client_key, received_at, campaign_id, campaign_name, day AS report_date,
       try_cast(regexp_extract(
           coalesce(nullif(COLUMNS('^(spend|website_purchase_conversion_value)$'), ''), '0'),
           '^[\s\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d\d?)?)[\s\pZ]*$', 1
       ) AS DOUBLE) AS "\0",
       try_cast(regexp_extract(
           coalesce(nullif(COLUMNS('^(impressions|.*clicks|website_purchases)$'), ''), '0'),
           '^[\s\pZ]*([+-]?\d+)[\s\pZ]*$', 1
       ) AS BIGINT) AS "\0"
FROM ad_days
LEFT JOIN written_days ON ad_days.report_date = text
