WITH requests AS (
    SELECT view_id, shown, role_family AS role, coalesce(fiscal_year, (SELECT default_year FROM default_year)) AS fy,
           lower(regexp_replace(coalesce(search_text, ''), '^[\pZ[:space:]]+|[\pZ[:space:]]+$', '', 'g')) AS wanted
    FROM dashboard_views
),
matches AS (
    SELECT *, (row_number() OVER (PARTITION BY view_id ORDER BY apps DESC, name))::INTEGER AS row_position,
           count(*) OVER (PARTITION BY view_id) AS total_matches,
           coalesce(uscis_new_denied, 0) AS denied
    FROM requests
    JOIN (SELECT * EXCLUDE (row_position) FROM feed_employers) USING (role, fy)
    WHERE contains(lower(name), wanted)
)
SELECT view_id, row_position, ceil(row_position / 25)::INTEGER AS page, total_matches, fy, name, apps, median_wage,
       if(uscis_new_ok + denied >= 10, denied / (uscis_new_ok + denied), NULL) AS denial_rate
FROM matches
WHERE row_position <= shown
