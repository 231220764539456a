SELECT (row_number() OVER (ORDER BY certified_applications DESC, employer, fiscal_year, role_family))::INTEGER
           AS row_position,
       employer, fiscal_year, role_family, certified_applications, median_wage, total_approved,
       count(*) OVER () > 200 AS truncated
FROM gold_employer_state_role_year
LEFT JOIN gold_employer_approvals USING (employer, fiscal_year)
WHERE role_family IN ('data_analyst', 'bi_analyst') AND worksite_state = 'TX'
QUALIFY row_position <= 200
