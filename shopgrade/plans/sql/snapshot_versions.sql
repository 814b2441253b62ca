SELECT DISTINCT client_key,
       CASE folder WHEN 'tiendanube' THEN 'tn' WHEN 'instagram' THEN 'ig' ELSE folder END AS platform,
       folder, generation, updated_at
FROM snapshot_objects
WHERE file_name = 'snapshot-latest.json'
  AND folder IN ('tiendanube', 'ga', 'meta-ads', 'ig', 'instagram', 'bcra', 'merchant', 'tiktok')
