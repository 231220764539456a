SELECT date_trunc('month', decision_date)::DATE AS decision_month, role_family, fiscal_year,
       count(*) AS applications, sum(worker_positions)::BIGINT AS worker_positions,
       count(*) FILTER (is_new_employment) AS new_hires
FROM sponsored_cases
GROUP BY ALL
