SELECT fiscal_year, role_family, wage_level, worksite_state, applications,
       p10_wage AS p10, p25_wage AS p25, median_wage AS p50, p75_wage AS p75, p90_wage AS p90
FROM gold_role_wages
JOIN reported_roles USING (role_family)
WHERE applications >= 10
