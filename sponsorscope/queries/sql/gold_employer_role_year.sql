SELECT display_name AS employer, hq_state, fiscal_year, role_family, certified_applications, new_employment,
       change_employer, entry_level, worksite_states, floor(COLUMNS('_wage$') + 0.500001)
FROM employer_role_year
