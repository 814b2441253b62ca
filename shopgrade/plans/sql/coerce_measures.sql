SELECT record_id, client_key,
       coalesce(spend, 0) AS spend,
       coalesce(impressions, 0) AS impressions,
       coalesce(clicks, 0) AS clicks,
       coalesce(inline_link_clicks, 0) AS inline_link_clicks,
       coalesce(unique_inline_link_clicks, 0) AS unique_inline_link_clicks,
       coalesce(website_purchases, 0) AS website_purchases,
       coalesce(website_purchase_conversion_value, 0) AS website_purchase_conversion_value,
       concat_ws(
           ',',
           CASE WHEN spend IS NULL THEN 'spend' END,
           CASE WHEN impressions IS NULL THEN 'impressions' END,
           CASE WHEN clicks IS NULL THEN 'clicks' END,
           CASE WHEN inline_link_clicks IS NULL THEN 'inline_link_clicks' END,
           CASE WHEN unique_inline_link_clicks IS NULL THEN 'unique_inline_link_clicks' END,
           CASE WHEN website_purchases IS NULL THEN 'website_purchases' END,
           CASE WHEN website_purchase_conversion_value IS NULL THEN 'website_purchase_conversion_value' END
       ) AS junk_fields,
       junk_fields = '' AS strict_ok
FROM ad_records
