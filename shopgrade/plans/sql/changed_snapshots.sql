SELECT client_key, platform, folder, generation, last_generation,
       CASE WHEN last_generation IS NULL THEN 'new' ELSE 'modified' END AS change
FROM snapshot_manifest
LEFT JOIN snapshot_cursor USING (client_key, platform)
WHERE last_generation IS DISTINCT FROM generation::VARCHAR
