SELECT fiscal_year, role_family,
       (row_number() OVER (PARTITION BY fiscal_year, role_family ORDER BY apps DESC, state))::INTEGER AS rank_in_role,
       state, apps, median_wage
FROM feed_states
QUALIFY rank_in_role <= 10
