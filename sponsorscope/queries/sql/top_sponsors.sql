SELECT fiscal_year, role_family, rank_in_role, employer, certified_applications, entry_level, new_hires,
       median_wage, fiscal_year = (SELECT default_year FROM default_year) AS is_default_year
FROM ranked_sponsors
WHERE rank_in_role <= 15
