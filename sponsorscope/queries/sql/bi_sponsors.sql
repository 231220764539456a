SELECT * EXCLUDE (employer_key, role_family, rank_in_role),
       (row_number() OVER (PARTITION BY fiscal_year, role ORDER BY certified_applications DESC, employer))::INTEGER
           AS rank_in_role
FROM ranked_sponsors
