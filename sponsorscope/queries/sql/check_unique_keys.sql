WITH keyed (target, key_values) AS (
    SELECT 'role_rules.priority', list(priority::VARCHAR) FROM role_rules
    UNION ALL SELECT 'role_rules.role_family', list(role_family) FROM role_rules
    UNION ALL SELECT 'fact_applications', list(case_number) FROM fact_applications
    UNION ALL SELECT 'employer_dimension', list(employer_key) FROM employer_dimension
    UNION ALL SELECT 'fiscal_coverage', list(fiscal_year::VARCHAR) FROM fiscal_coverage
    UNION ALL
    SELECT 'employer_role_year', list((employer_key, fiscal_year, role_family)::VARCHAR) FROM employer_role_year
    UNION ALL
    SELECT 'wage_distribution', list((fiscal_year, role_family, wage_level, worksite_state)::VARCHAR)
    FROM wage_distribution
    UNION ALL SELECT 'employer_outcomes', list((employer_key, fiscal_year)::VARCHAR) FROM employer_outcomes
    UNION ALL SELECT 'lca_filings', list((case_number, source_file)::VARCHAR) FROM lca_filings
    UNION ALL
    SELECT 'petition_counts', list((employer_name, fiscal_year, naics, measure_name, petitioner_city,
                                    petitioner_state, petitioner_zip, tax_id_last4, source_file)::VARCHAR)
    FROM petition_counts
),
counted AS (SELECT target, coalesce(map_values(list_histogram(key_values)), []) AS uses FROM keyed)
SELECT target, len(uses) AS distinct_keys, len([n FOR n IN uses IF n > 1]) AS repeated_keys,
       (coalesce(list_sum(uses), 0) - len(uses))::BIGINT AS surplus_rows, repeated_keys > 0 AS failed
FROM counted
