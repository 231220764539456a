WITH results AS (
    SELECT * FROM employer_outcomes WHERE fiscal_year = (SELECT latest_complete_year FROM default_year)
)
SELECT employer_key, display_name AS employer,
       recent_sponsors.* EXCLUDE (employer_key, willful_violator, worksite_states),
       (SELECT count(DISTINCT last_day(decision_date)) FROM recent_cases) AS months_covered,
       coalesce(new_employment_approved, 0) AS uscis_new_approved,
       coalesce(new_employment_denied, 0) AS uscis_new_denied,
       -- Name fragments, and the sector of education, that suggest exemption from the cap.
       naics_sector = '61' OR regexp_matches(
           display_name, 'universit|college|institute|hospital|medical cent|health system|research|foundation', 'i'
       ) AS possibly_cap_exempt
FROM recent_sponsors
JOIN employer_dimension USING (employer_key)
LEFT JOIN results USING (employer_key)
WHERE filings_all >= 3 AND willful_violator = false
