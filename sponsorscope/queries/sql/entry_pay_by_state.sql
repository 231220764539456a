WITH entry_jobs AS (
    SELECT * FROM sponsored_cases WHERE paid_wage IS NOT NULL AND (seniority = 'entry' OR wage_level = 'I')
),
national AS (SELECT fiscal_year, role_family, median(paid_wage) AS national_median FROM entry_jobs GROUP BY ALL)
SELECT fiscal_year, role_family, worksite_state, count(*) AS applications, count(DISTINCT employer_key) AS employers,
       median(paid_wage) AS median_wage, national_median, median(paid_wage) / national_median AS pay_index
FROM entry_jobs
JOIN national USING (fiscal_year, role_family)
WHERE worksite_state IS NOT NULL
GROUP BY fiscal_year, role_family, worksite_state, national_median
