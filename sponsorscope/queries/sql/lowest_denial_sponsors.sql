WITH rated AS (
    SELECT fiscal_year, role_family, certified_applications >= 50 AS is_big, display_name AS employer,
           certified_applications, new_employment_approved + new_employment_denied AS decisions,
           new_employment_denial_rate AS denial_rate
    FROM employer_role_year
    JOIN employer_outcomes USING (employer_key, fiscal_year)
)
SELECT fiscal_year, role_family, is_big,
       (row_number() OVER (
           PARTITION BY fiscal_year, role_family, is_big ORDER BY denial_rate, certified_applications DESC, employer
       ))::INTEGER AS row_position,
       employer, certified_applications, decisions, denial_rate
FROM rated
WHERE decisions >= 20
QUALIFY row_position <= 25
