-- One row for each merchant with a row in any of the eleven tables of a registered warehouse.
WITH gold AS (
    SELECT client_key, gross_revenue FROM {database}.tn_sales_monthly
    UNION ALL SELECT client_key, NULL FROM {database}.ads_monthly
    UNION ALL SELECT client_key, NULL FROM {database}.ga_monthly
    UNION ALL SELECT client_key, NULL FROM {database}.social_metrics
    UNION ALL SELECT client_key, NULL FROM {database}.bcra_metrics
    UNION ALL SELECT client_key, NULL FROM {database}.merchant_metrics
    UNION ALL SELECT client_key, NULL FROM {database}.tiktok_video_metrics
    UNION ALL SELECT client_key, NULL FROM {database}.tiktok_merchant_metrics
),
facts (client_key, kind, revenue, reached, score) AS (
    SELECT client_key, 'gold', gross_revenue, NULL, NULL FROM gold
    UNION ALL SELECT client_key, 'quarantine', NULL, NULL, NULL FROM {database}.quarantine
    UNION ALL SELECT client_key, 'cursor', NULL, struct(platform, last_generation), NULL FROM {database}.cursors
    UNION ALL SELECT client_key, 'score', NULL, NULL, score FROM {database}.scores
)
SELECT
    client_key,
    count_if(kind = 'gold') AS gold_rows,
    count_if(kind = 'quarantine') AS quarantined,
    sum(revenue) AS revenue,
    array_join(
        transform(sort_array(collect_list(reached)), own -> own.platform || ':' || own.last_generation), ','
    ) AS cursors,
    max(score) AS score
FROM facts
GROUP BY client_key
