SELECT client_key, fetched_at, video_key,
       CASE
           WHEN regexp_full_match(written, '\d{8}') THEN try_strptime(written, '%Y%m%d') AT TIME ZONE 'UTC'
           WHEN regexp_matches(written, '^\w{3}, ') THEN try_strptime(written, '%a, %d %b %Y %H:%M:%S %z')
           WHEN regexp_matches(written, '^\d{4}-\d\d-\d\d.+[Z+-]') THEN try_cast(written AS TIMESTAMPTZ)
           WHEN regexp_matches(written, '^\d{4}-\d\d-\d\d') THEN try_cast(written AS TIMESTAMP) AT TIME ZONE 'UTC'
       END AS publish_ts,
       coalesce(nullif(view_count, 0), views, 0) AS views, coalesce(like_count, 0) AS likes,
       coalesce(comment_count, 0) AS comments, coalesce(share_count, 0) AS shares
FROM (
    SELECT *, coalesce(nullif(id, ''), video_id, '') AS video_key,
           regexp_replace(coalesce(nullif(create_time, ''), publish_time), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS written
    FROM video_records
)
QUALIFY row_number() OVER (PARTITION BY client_key, fetched_at, video_key ORDER BY pos DESC) = 1
