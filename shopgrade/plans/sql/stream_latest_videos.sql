SELECT client_key, video_key, min(fetched_at) OVER video AS first_seen_at, fetched_at, publish_ts, views, likes,
       comments, shares
FROM normalize_video_records
WHERE video_key <> ''
WINDOW video AS (PARTITION BY client_key, video_key)
QUALIFY fetched_at = max(fetched_at) OVER video
