-- Covers links that have a path, and no slash in their query.
WITH listed AS (
    SELECT fetch_id, url, regexp_extract_all(html, '(?i)href="([^"]*\.xlsx)"', 1) AS hrefs FROM release_pages
),
links AS (SELECT fetch_id, url, unnest(hrefs) AS href, generate_subscripts(hrefs, 1) AS place FROM listed),
merged AS (
    SELECT fetch_id, regexp_extract(href, '(?i)LCA_Disclosure_Data_FY\d{4}_Q\d[^/]*\.xlsx$') AS file_name,
           arg_max(CASE WHEN regexp_matches(href, '^[A-Za-z][A-Za-z0-9+.-]*:') THEN ''
                        WHEN href LIKE '//%' THEN regexp_extract(url, '^[^:]*:')
                        WHEN href LIKE '/%' THEN regexp_extract(url, '^[^/]*//[^/?#]*')
                        ELSE regexp_extract(url, '^[^?#]*/') END || href, place) AS address
    FROM links
    GROUP BY ALL
)
SELECT fetch_id, file_name,
       regexp_extract(address, '^[^/]*//[^/]*') || list_reduce(
           regexp_extract_all(regexp_replace(address, '^[^/]*//[^/]*', ''), '/[^/]*'),
           lambda kept, segment: CASE segment WHEN '/.' THEN kept
                                              WHEN '/..' THEN regexp_replace(kept, '/[^/]*$', '')
                                              ELSE kept || segment END,
           ''
       ) AS download_url
FROM merged
WHERE file_name <> ''
