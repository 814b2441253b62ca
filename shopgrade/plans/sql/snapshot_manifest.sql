SELECT *
FROM snapshot_versions
QUALIFY row_number() OVER (PARTITION BY client_key, platform ORDER BY folder, generation DESC) = 1
