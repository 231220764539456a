WITH cells AS (
    SELECT fiscal_year, role_family, wage_level, worksite_state, count(*) AS applications,
           list(paid_wage ORDER BY paid_wage NULLS LAST) AS sorted,
           [sorted[floor(place)::BIGINT + 1]
                + (sorted[ceil(place)::BIGINT + 1] - sorted[floor(place)::BIGINT + 1]) * (place - floor(place))
            FOR place IN [p * (count(paid_wage) - 1) FOR p IN [0.1, 0.25, 0.5, 0.75, 0.9]::DOUBLE[]]] AS wages
    FROM wage_cells
    GROUP BY fiscal_year, role_family, wage_level, worksite_state
)
SELECT * EXCLUDE (sorted, wages), wages[1] AS p10_wage, wages[2] AS p25_wage, wages[3] AS median_wage,
       wages[4] AS p75_wage, wages[5] AS p90_wage
FROM cells
