SELECT client_key, fetched_at,
       regexp_replace(coalesce(nullif(offer_id, ''), product_id), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS product_key,
       pos,
       coalesce(regexp_matches(title, '[^\s\pZ]') AND regexp_matches(link, '[^\s\pZ]')
                AND regexp_matches(image_link, '[^\s\pZ]') AND price.value <> '' AND price.currency <> '', false)
           AS complete,
       CASE lower(regexp_replace(availability, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'))
           WHEN 'in stock' THEN 1 WHEN 'preorder' THEN 0.5 WHEN 'backorder' THEN 0.5 ELSE 0
       END::DOUBLE AS inventory,
       NOT coalesce(
           list_bool_or([lower(i.severity) = 'error' FOR i IN issues])
           OR list_bool_or([NOT d.approved OR lower(d.status) IN ('disapproved', 'inactive')
                            FOR d IN destination_statuses]),
           false
       ) AS approved,
       complete AND approved AND inventory > 0 AS ok
FROM catalog_products
WHERE lower(source) = 'feed' AND product_key <> ''
QUALIFY row_number() OVER (PARTITION BY client_key, fetched_at, product_key ORDER BY pos) = 1
