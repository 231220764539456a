WITH counts (check_kind, target, found) AS (
    SELECT 'not_null', target, null_rows FROM check_not_null
    UNION ALL
    SELECT 'unique', target, repeated_keys FROM check_unique_keys WHERE target NOT IN ('lca_filings', 'petition_counts')
    UNION ALL SELECT 'accepted_values', target, 1 FROM check_accepted_values
    UNION ALL
    SELECT 'accepted_values', unnest([
        'fact_applications.case_status', 'fact_applications.visa_class', 'fact_applications.seniority',
        'fact_applications.wage_level', 'stage_decisions.petition_type', 'stage_decisions.decision',
        'employer_outcomes.match_type'
    ]), 0
    UNION ALL SELECT 'relationship', target, row_count FROM check_relationships
    UNION ALL SELECT 'relationship', unnest(['fact_applications.role_family', 'employer_outcomes.employer_key']), 0
    UNION ALL
    SELECT 'assertion', 'check_invalid_wage_share', count(*) FILTER (failed AND source_file IS NULL)
    FROM check_invalid_wage_share
    UNION ALL SELECT 'assertion', 'check_lost_cases', count(*) FILTER (failed) FROM check_lost_cases
    UNION ALL SELECT 'assertion', 'check_match_rate', count(*) FILTER (failed) FROM check_match_rate
)
SELECT check_kind, target, sum(found)::BIGINT AS violations, violations = 0 AS passed
FROM counts
GROUP BY check_kind, target
