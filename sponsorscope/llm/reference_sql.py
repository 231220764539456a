"""DuckDB reference SQL for independently validating the corpus queries that have exact results."""

URL_VERDICTS_SQL = r"""
WITH rules(host, path, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
        ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), parts AS (
    SELECT row_number() OVER () AS page, page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, parts.host, parts.path, rules.host || rules.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts
LEFT JOIN rules ON ends_with('.' || parts.host, '.' || rules.host) AND starts_with(parts.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page ORDER BY length(rules.host || rules.path) DESC) = 1
"""

ARCHIVED_PAGES_SQL = r"""
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS largest
    FROM pages
), judged AS (
    SELECT *, strlen(payload) >= 1000 AND page_id IS DISTINCT FROM largest AS revisits FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(revisits, 'revisit', 'response') AS record_type, if(revisits, largest, NULL) AS refers_to, true AS is_verified
FROM judged
"""
