WITH roles AS (SELECT role_family, (SELECT default_year FROM default_year) AS fiscal_year FROM role_labels),
volume AS (
    SELECT role_family, fiscal_year, count(*) AS cases, median(paid_wage) AS median_wage,
           median(paid_wage) FILTER (wage_level = 'I') AS level_one_wage
    FROM sponsored_cases
    GROUP BY ALL
),
ahead AS (SELECT role_family, fiscal_year - 1 AS fiscal_year, pct_change AS next_pct_change FROM role_changes),
largest AS (
    SELECT DISTINCT ON (role_family, fiscal_year) role_family, fiscal_year, display_name, certified_applications
    FROM employer_role_year
    ORDER BY certified_applications DESC, display_name
)
SELECT role_family, fiscal_year, coalesce(cases, 0) AS applications, median_wage, level_one_wage, pct_change,
       next_pct_change, display_name AS top_employer, certified_applications / cases AS top_share
FROM roles
LEFT JOIN volume USING (role_family, fiscal_year)
LEFT JOIN role_changes USING (role_family, fiscal_year)
LEFT JOIN ahead USING (role_family, fiscal_year)
LEFT JOIN largest USING (role_family, fiscal_year)
