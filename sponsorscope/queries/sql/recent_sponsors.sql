WITH counted AS (
    SELECT *, count(naics_sector) OVER (PARTITION BY employer_key, naics_sector) AS sector_uses,
           fiscal_year = max(fiscal_year) OVER () AS is_latest
    FROM recent_cases
    LEFT JOIN role_labels USING (role_family)
)
SELECT employer_key, count(*) AS filings_all,
       count(*) FILTER (profile_group = 'analyst') AS filings_analyst,
       count(*) FILTER (profile_group = 'data_science') AS filings_data_science,
       count(*) FILTER (profile_group = 'ai') AS filings_ai,
       count(*) FILTER (profile_group = 'data_engineering') AS filings_data_engineering,
       count(*) FILTER (profile_group = 'software') AS filings_software,
       count(DISTINCT last_day(decision_date)) AS active_months,
       count(*) FILTER (is_new_employment AND is_latest) AS new_hires_latest_fy,
       (2000 * count(*) FILTER (is_new_employment) + count(*)) // (2 * count(*)) / 1000 AS new_hire_share,
       floor(median(annual_wage) FILTER (is_data_role AND is_wage_valid) + 0.500001) AS median_wage_data,
       max(decision_date) AS last_filing,
       max(is_willful_violator) AS willful_violator,
       first(naics_sector ORDER BY sector_uses DESC, naics_sector) AS naics_sector,
       string_agg(DISTINCT worksite_state, ',' ORDER BY worksite_state) AS worksite_states
FROM counted
WHERE employer_key IS NOT NULL
GROUP BY employer_key
