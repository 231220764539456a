SELECT file_name, make_timestamp(epoch_us(min(fetched_at))) AS first_seen_at,
       make_timestamp(epoch_us(max(fetched_at))) AS last_seen_at, count(*) AS fetches
FROM release_links
JOIN release_pages USING (fetch_id)
ANTI JOIN seen_releases USING (file_name)
GROUP BY file_name
