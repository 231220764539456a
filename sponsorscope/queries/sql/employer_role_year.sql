WITH grouped AS (
    SELECT employer_key, fiscal_year, role_family, is_data_role,
           count(*) AS certified_applications,
           sum(worker_positions)::BIGINT AS worker_positions,
           count(*) FILTER (is_new_employment) AS new_employment,
           count(*) FILTER (is_change_employer) AS change_employer,
           count(*) FILTER (seniority = 'entry' OR wage_level = 'I') AS entry_level,
           count(DISTINCT worksite_state) AS worksite_states,
           list(paid_wage ORDER BY paid_wage NULLS LAST) AS sorted,
           [sorted[floor(place)::BIGINT + 1]
                + (sorted[ceil(place)::BIGINT + 1] - sorted[floor(place)::BIGINT + 1]) * (place - floor(place))
            FOR place IN [p * (count(paid_wage) - 1) FOR p IN [0.5, 0.25, 0.75]::DOUBLE[]]] AS wages
    FROM sponsored_cases
    GROUP BY employer_key, fiscal_year, role_family, is_data_role
)
SELECT employer_key, display_name, hq_state, grouped.* EXCLUDE (employer_key, sorted, wages),
       wages[1] AS median_wage, wages[2] AS p25_wage, wages[3] AS p75_wage
FROM grouped
JOIN employer_dimension USING (employer_key)
