SELECT fiscal_year, comparison, role_label AS role, role_group, prior_count AS prior_year,
       current_count AS this_year, pct_change
FROM role_changes
JOIN comparable_years USING (fiscal_year)
JOIN role_labels USING (role_family)
