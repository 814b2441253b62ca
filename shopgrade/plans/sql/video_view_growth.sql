SELECT b.client_key, b.video_key, b.fetched_at, a.fetched_at AS previous_at,
       b.views - a.views AS views_gained, b.likes - a.likes AS likes_gained,
       views_gained * 86400e6 / (epoch_us(b.fetched_at) - epoch_us(a.fetched_at)) AS views_per_day,
       views_gained < 0 AS fell
FROM normalize_video_records b
ASOF JOIN normalize_video_records a
    ON a.client_key = b.client_key AND a.video_key = b.video_key AND b.fetched_at > a.fetched_at
WHERE b.video_key <> ''
