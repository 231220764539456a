SELECT employer_key, role_family, display_name AS employer, hq_state, fiscal_year, role, role_group,
       certified_applications, entry_level, new_employment AS new_hires,
       floor(median_wage + 0.500001) AS median_wage,
       new_employment_approved AS uscis_new_approved, new_employment_denied AS uscis_new_denied,
       (row_number() OVER (
           PARTITION BY fiscal_year, role_family ORDER BY certified_applications DESC, display_name
       ))::INTEGER AS rank_in_role
FROM employer_role_year
JOIN reported_roles USING (role_family)
LEFT JOIN employer_outcomes USING (employer_key, fiscal_year)
