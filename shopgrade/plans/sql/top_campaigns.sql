SELECT client_key, row_number() OVER (PARTITION BY client_key ORDER BY spend DESC, campaign_id) AS spend_rank,
       campaign_id, campaign_name, spend, earned / spend AS roas,
       spend / sum(spend) OVER (PARTITION BY client_key) AS spend_share
FROM (
    SELECT client_key, campaign_id,
           last(campaign_name ORDER BY received_at, record_id) FILTER (campaign_name <> '') AS campaign_name,
           round(sum(spend), 2) AS spend,
           coalesce(sum(website_purchase_conversion_value), 0) AS earned
    FROM ad_records
    WHERE campaign_id <> ''
    GROUP BY ALL
)
WHERE spend > 0
QUALIFY spend_rank <= 3
