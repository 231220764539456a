SELECT fiscal_year, role, role_group, wage_level, applications, COLUMNS('_wage$')
FROM gold_role_wages
JOIN reported_roles USING (role_family)
WHERE worksite_state = 'ALL' AND wage_level IN ('I', 'II', 'III', 'IV', 'ALL')
