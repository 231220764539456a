WITH counts (target, total_rows, filled) AS (
    SELECT 'lca_filings.case_number', count(*), count(case_number) FROM lca_filings
    UNION ALL SELECT 'petition_counts.measure_name', count(*), count(measure_name) FROM petition_counts
    UNION ALL SELECT 'stage_decisions.decision', count(*), count(decision) FROM stage_decisions
    UNION ALL SELECT 'stage_decisions.fiscal_year', count(*), count(fiscal_year) FROM stage_decisions
    UNION ALL SELECT 'role_rules.priority', count(*), count(priority) FROM role_rules
    UNION ALL SELECT 'role_rules.role_family', count(*), count(role_family) FROM role_rules
    UNION ALL SELECT 'fact_applications.case_number', count(*), count(case_number) FROM fact_applications
    UNION ALL SELECT 'fact_applications.fiscal_year', count(*), count(fiscal_year) FROM fact_applications
    UNION ALL SELECT 'fact_applications.role_family', count(*), count(role_family) FROM fact_applications
    UNION ALL SELECT 'employer_dimension.employer_key', count(*), count(employer_key) FROM employer_dimension
    UNION ALL SELECT 'employer_dimension.display_name', count(*), count(display_name) FROM employer_dimension
    UNION ALL SELECT 'fiscal_coverage.fiscal_year', count(*), count(fiscal_year) FROM fiscal_coverage
)
SELECT target, total_rows, total_rows - filled AS null_rows, filled < total_rows AS failed FROM counts
