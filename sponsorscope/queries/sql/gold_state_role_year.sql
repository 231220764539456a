SELECT fiscal_year, worksite_state AS state, role_family, count(*) AS certified_applications,
       count(DISTINCT employer_key) AS employers, floor(median(paid_wage) + 0.500001) AS median_wage
FROM sponsored_cases
WHERE worksite_state IS NOT NULL
GROUP BY ALL
