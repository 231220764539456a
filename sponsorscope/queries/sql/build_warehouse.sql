WITH totals (table_name, row_count, total) AS (
    SELECT 'latest_cases', count(*), sum(worker_positions) FROM latest_cases
    UNION ALL SELECT 'classify_cases', count(*), count(*) FILTER (is_data_role) FROM classify_cases
    UNION ALL SELECT 'fact_applications', count(*), count(*) FILTER (is_certified AND is_h1b) FROM fact_applications
    UNION ALL SELECT 'employer_dimension', count(*), sum(name_variants) FROM employer_dimension
    UNION ALL SELECT 'employer_role_year', count(*), sum(certified_applications) FROM employer_role_year
    UNION ALL SELECT 'wage_distribution', count(*), sum(applications) FROM wage_distribution
    UNION ALL SELECT 'fiscal_coverage', count(*), sum(months_covered) FROM fiscal_coverage
    UNION ALL SELECT 'employer_match', count(*), sum(total_approved) FROM employer_match
    UNION ALL SELECT 'employer_outcomes', count(*), sum(total_approved) FROM employer_outcomes
)
SELECT table_name, row_count, coalesce(total, 0)::BIGINT AS control_total FROM totals
