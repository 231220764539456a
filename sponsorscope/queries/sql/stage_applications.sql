WITH parsed AS (
    SELECT *,
           [if(regexp_full_match(t, '(?s)[[:space:]]*\d{4}(-\d\d?-|/\d\d?/)\d\d?([ T].*|[[:space:]]*)'),
               try_cast(replace(regexp_extract(t, '[\d/-]+'), '/', '-') AS DATE), NULL)
            FOR t IN [received_date, decision_date, begin_date, end_date]] AS days,
           [if(regexp_full_match(t, '[[:space:]]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[[:space:]]*')
               AND isfinite(try_cast(t AS DOUBLE)), try_cast(t AS DOUBLE), NULL)
            FOR t IN [wage_rate_of_pay_from, wage_rate_of_pay_to, prevailing_wage, total_worker_positions,
                      new_employment, change_employer, continued_employment]] AS numbers,
           [MAP {'Year': 1, 'Month': 12, 'Bi-Weekly': 26, 'Week': 52, 'Hour': 2080}[t]
            FOR t IN [wage_unit_of_pay, pw_unit_of_pay]] AS periods,
           [regexp_replace(t, '^\p{Zs}+|\p{Zs}+$', '', 'g')
            FOR t IN [employer_name, employer_state, job_title, worksite_city, worksite_state]] AS trimmed
    FROM lca_filings
)
SELECT case_number, case_status, visa_class,
       days[1] AS received_date, days[2] AS decision_date, days[3] AS begin_date, days[4] AS end_date,
       trimmed[1] AS employer_name, employer_key, upper(trimmed[2]) AS employer_state, employer_fein,
       naics_code[:2] AS naics_sector, naics_code,
       trimmed[3] AS job_title, lower(trimmed[3]) AS job_title_lower, soc_code[:7] AS soc_code, soc_title,
       full_time_position = 'Y' AS is_full_time,
       coalesce(try_cast(round_even(numbers[4], 0) AS INTEGER), 1) AS worker_positions,
       (numbers[5] > 0) IS TRUE AS is_new_employment,
       (numbers[6] > 0) IS TRUE AS is_change_employer,
       (numbers[7] > 0) IS TRUE AS is_continued_employment,
       upper(trimmed[4]) AS worksite_city, upper(trimmed[5]) AS worksite_state,
       worksite_postal_code[:5] AS worksite_zip,
       numbers[1] AS wage_from, numbers[2] AS wage_to, wage_unit_of_pay AS wage_unit,
       numbers[3] AS prevailing_wage, pw_unit_of_pay AS prevailing_wage_unit,
       nullif(pw_wage_level, 'N/A') AS wage_level, willful_violator = 'Y' AS is_willful_violator,
       source_fiscal_year, source_quarter, source_file,
       (year(days[2]) + (month(days[2]) >= 10)::INTEGER)::INTEGER AS fiscal_year,
       numbers[1] * periods[1] AS annual_wage,
       numbers[3] * periods[2] AS annual_prevailing_wage,
       case_status IN ('Certified', 'Certified - Withdrawn') AS is_certified,
       (numbers[1] * periods[1] BETWEEN 15000 AND 1000000) IS TRUE AS is_wage_valid
FROM parsed
LEFT JOIN employer_keys USING (employer_name)
