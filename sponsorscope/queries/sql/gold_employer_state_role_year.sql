SELECT display_name AS employer, fiscal_year, role_family, worksite_state, count(*) AS certified_applications,
       floor(median(paid_wage) + 0.500001) AS median_wage
FROM sponsored_cases
JOIN employer_dimension USING (employer_key)
WHERE worksite_state IS NOT NULL
GROUP BY ALL
