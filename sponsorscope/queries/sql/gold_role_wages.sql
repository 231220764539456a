SELECT fiscal_year, role_family, wage_level, worksite_state, applications, floor(COLUMNS('_wage$') + 0.500001)
FROM wage_distribution
