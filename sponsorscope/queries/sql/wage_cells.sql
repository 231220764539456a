WITH wages AS (
    SELECT fiscal_year, role_family, paid_wage,
           if(wage_level <> 'ALL', wage_level, 'Unknown') AS wage_level,
           if(worksite_state <> 'ALL', worksite_state, 'UNKNOWN') AS worksite_state
    FROM sponsored_cases
    WHERE paid_wage IS NOT NULL
)
SELECT * FROM wages
UNION ALL
SELECT * REPLACE ('ALL' AS worksite_state) FROM wages
UNION ALL
SELECT * REPLACE ('ALL' AS wage_level, 'ALL' AS worksite_state) FROM wages
