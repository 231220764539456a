WITH figures (extract_name, role, figure) AS (
    SELECT 'sponsors', role, certified_applications FROM bi_sponsors
    UNION ALL SELECT 'wages', role, applications FROM bi_wages
    UNION ALL SELECT 'states', role, certified_applications FROM bi_states
    UNION ALL SELECT 'growth', role, this_year FROM bi_growth
)
SELECT extract_name, role, count(*) AS row_count, sum(figure)::BIGINT AS control_total FROM figures GROUP BY ALL
