SELECT fiscal_year, state, role_family, certified_applications AS apps, median_wage
FROM gold_state_role_year
JOIN reported_roles USING (role_family)
WHERE certified_applications >= 5
