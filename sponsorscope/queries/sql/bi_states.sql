SELECT fiscal_year, role, role_group, state, certified_applications, median_wage,
       (row_number() OVER (PARTITION BY fiscal_year, role ORDER BY certified_applications DESC, state))::INTEGER
           AS rank_in_role
FROM gold_state_role_year
JOIN reported_roles USING (role_family)
