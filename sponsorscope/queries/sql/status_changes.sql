WITH versions AS (
    SELECT DISTINCT case_number, case_status, fiscal_year, employer_key, annual_wage,
           dense_rank() OVER (PARTITION BY case_number ORDER BY source_fiscal_year, source_quarter) AS edition
    FROM stage_applications
)
SELECT earlier.case_status AS old_status, later.case_status AS new_status,
       count(*) AS step_count, count(DISTINCT later.case_number) AS cases,
       count(*) FILTER (earlier.fiscal_year IS DISTINCT FROM later.fiscal_year) AS year_changes,
       count(*) FILTER (earlier.employer_key IS DISTINCT FROM later.employer_key) AS employer_changes,
       count(*) FILTER (earlier.annual_wage IS DISTINCT FROM later.annual_wage) AS wage_changes
FROM versions earlier
JOIN versions later ON later.case_number = earlier.case_number AND later.edition = earlier.edition + 1
GROUP BY ALL
