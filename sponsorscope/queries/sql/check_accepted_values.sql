WITH seen (target, found, accepted) AS (
    SELECT 'fact_applications.case_status', case_status, ['Certified', 'Certified - Withdrawn', 'Withdrawn', 'Denied']
    FROM fact_applications
    UNION ALL
    SELECT 'fact_applications.visa_class', visa_class, ['H-1B', 'E-3 Australian', 'H-1B1 Chile', 'H-1B1 Singapore']
    FROM fact_applications
    UNION ALL
    SELECT 'fact_applications.seniority', seniority, ['intern', 'entry', 'mid', 'senior', 'manager', 'director']
    FROM fact_applications
    UNION ALL SELECT 'fact_applications.wage_level', wage_level, ['I', 'II', 'III', 'IV'] FROM fact_applications
    UNION ALL
    SELECT 'stage_decisions.petition_type', petition_type,
           ['new_employment', 'change_of_employer', 'continuation', 'change_with_same_employer', 'new_concurrent',
            'amended']
    FROM stage_decisions
    UNION ALL SELECT 'stage_decisions.decision', decision, ['approval', 'denial'] FROM stage_decisions
    UNION ALL
    SELECT 'employer_outcomes.match_type', match_type, ['name_and_tax_id', 'name_only'] FROM employer_outcomes
)
SELECT target, found AS bad_value, count(*) AS row_count FROM seen WHERE NOT list_contains(accepted, found) GROUP BY ALL
