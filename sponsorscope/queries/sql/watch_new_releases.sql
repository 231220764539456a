WITH latest AS (SELECT DISTINCT ON (url) url, fetch_id FROM release_pages ORDER BY fetched_at DESC, fetch_id DESC)
SELECT url AS page_url, file_name, if(file_name IS NULL, 'no_links', 'new') AS status, download_url
FROM latest
LEFT JOIN release_links USING (fetch_id)
ANTI JOIN seen_releases USING (file_name)
