WITH totals (table_name, row_count, total) AS (
    SELECT 'employer_role_year', count(*), sum(certified_applications) FROM gold_employer_role_year
    UNION ALL
    SELECT 'employer_state_role_year', count(*), sum(certified_applications) FROM gold_employer_state_role_year
    UNION ALL SELECT 'employer_approvals', count(*), sum(total_approved) FROM gold_employer_approvals
    UNION ALL SELECT 'state_role_year', count(*), sum(certified_applications) FROM gold_state_role_year
    UNION ALL SELECT 'role_wages', count(*), sum(applications) FROM gold_role_wages
    UNION ALL SELECT 'coverage', count(*), sum(applications) FROM fiscal_coverage
)
SELECT table_name, row_count, coalesce(total, 0)::BIGINT AS control_total FROM totals
