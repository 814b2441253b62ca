SELECT *,
       CASE
           WHEN clicks = 0 THEN 0
           WHEN impressions = 0 THEN clicks * 'inf'::DOUBLE
           ELSE clicks / impressions
       END AS ctr,
       CASE
           WHEN conversion_value = 0 THEN 0
           WHEN spend = 0 THEN conversion_value * 'inf'::DOUBLE
           ELSE conversion_value / spend
       END AS roas,
       CASE WHEN purchases > 0 THEN spend / purchases ELSE 0 END AS cac,
       conversion_value / nullif(purchases, 0) AS order_value
FROM (
    SELECT client_key, campaign_id, date_trunc('month', report_date)::DATE AS month,
           coalesce(sum(spend), 0) AS spend,
           coalesce(sum(impressions), 0)::BIGINT AS impressions,
           coalesce(sum(clicks), 0)::BIGINT AS clicks,
           coalesce(sum(website_purchases), 0)::BIGINT AS purchases,
           coalesce(sum(website_purchase_conversion_value), 0) AS conversion_value
    FROM ad_records
    WHERE report_date IS NOT NULL
    GROUP BY ALL
)
