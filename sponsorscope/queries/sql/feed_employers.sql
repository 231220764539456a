SELECT row_number() OVER (ORDER BY certified_applications DESC, employer_key, fiscal_year, role_family)
           AS row_position,
       employer AS name, hq_state AS hq, fiscal_year AS fy, role_family AS role, certified_applications AS apps,
       entry_level AS entry, new_hires, median_wage, uscis_new_approved AS uscis_new_ok, uscis_new_denied
FROM ranked_sponsors
WHERE employer_key IN (SELECT employer_key FROM ranked_sponsors GROUP BY ALL HAVING sum(certified_applications) >= 3)
