SELECT client_key, fetched_at, video_key, publish_ts, row_number() OVER posts AS post_number,
       (epoch_us(publish_ts) - epoch_us(lag(publish_ts) OVER posts)) / 86400e6 AS gap_days
FROM normalize_video_records
WHERE epoch_us(fetched_at) - epoch_us(publish_ts) BETWEEN 0 AND 30 * 86400e6
WINDOW posts AS (PARTITION BY client_key, fetched_at ORDER BY publish_ts, video_key)
