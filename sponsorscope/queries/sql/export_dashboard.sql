WITH totals (list_name, entries, total) AS (
    SELECT 'wages', count(*), sum(applications) FROM feed_wages
    UNION ALL SELECT 'employers', count(*), sum(apps) FROM feed_employers
    UNION ALL SELECT 'states', count(*), sum(apps) FROM feed_states
    UNION ALL SELECT 'trend', count(*), sum(current_count) FROM same_month_growth
    UNION ALL SELECT 'sources', count(*), sum(row_count) FROM ingest_manifests
    UNION ALL SELECT 'coverage', count(*), sum(applications) FROM fiscal_coverage
    UNION ALL SELECT 'totals', count(*), sum(certified) FROM role_totals
)
SELECT list_name, entries, coalesce(total, 0)::BIGINT AS control_total FROM totals
