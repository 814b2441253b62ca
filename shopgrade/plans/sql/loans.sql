-- The register's rows that name a real month, with the lender as written and under one spelling.
SELECT client_key, try_strptime(periodo || '01', '%Y%m%d')::DATE AS month,
       coalesce(entidad, '') AS written_lender,
       upper(regexp_replace(written_lender, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS lender,
       coalesce(situacion, 0)::BIGINT AS grade
FROM debt_records
WHERE regexp_full_match(periodo, '\d{4}(0[1-9]|1[0-2])')
