SELECT shared.fiscal_year, role_family, months,
       count(*) FILTER (cases.fiscal_year = shared.fiscal_year - 1) AS prior_count,
       count(*) FILTER (cases.fiscal_year = shared.fiscal_year) AS current_count
FROM shared_months shared
JOIN comparable_years USING (fiscal_year)
JOIN sponsored_cases cases ON month(decision_date) = month_number
JOIN role_labels USING (role_family)
GROUP BY shared.fiscal_year, role_family, months
