SELECT source_file, count(*) AS applications, count(*) FILTER (NOT is_wage_valid) AS invalid_wages,
       invalid_wages / nullif(applications, 0) AS invalid_share, 100 * invalid_wages > applications AS failed
FROM sponsored_cases
GROUP BY ROLLUP (source_file)
