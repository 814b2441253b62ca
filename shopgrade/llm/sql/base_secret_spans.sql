-- The counts and the digest of the base rules' spans, with every pattern run on every text.
WITH rules (rank, kind, pattern, least) AS (
    VALUES (1, 'assign', '(?i)(?:password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([a-z0-9+/_.=-]+)', 6),
           (2, 'access', '(AKIA[A-Z0-9]+)', 20),
           (3, 'hex', '([0-9a-f]{24,})', 24)
),
matches AS (
    SELECT doc_id, rules.*, generate_subscripts(found, 1) AS place, unnest(found) AS match,
           unnest(regexp_split_to_array(text, pattern)) AS gap
    FROM documents, rules, LATERAL (SELECT regexp_extract_all(text, pattern) AS found)
    WHERE len(found) > 0
),
spans AS (
    SELECT doc_id, rank, kind, sum(length(gap || match)) OVER (PARTITION BY doc_id, rank ORDER BY place) AS stop,
           stop - length(match) AS start
    FROM matches
    QUALIFY length(regexp_extract(match, pattern, 1)) >= least
)
SELECT doc_id,
       count(*) FILTER (kind = 'assign') AS n_assign,
       count(*) FILTER (kind = 'access') AS n_access,
       count(*) FILTER (kind = 'hex') AS n_hex,
       sha256(coalesce(string_agg(kind || ':' || start || ':' || stop, ',' ORDER BY start, rank), '')) AS base_sha256
FROM documents
LEFT JOIN spans USING (doc_id)
GROUP BY doc_id
