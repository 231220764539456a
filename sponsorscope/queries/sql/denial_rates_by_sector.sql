WITH sectors AS (
    SELECT DISTINCT ON (employer_key) employer_key, naics_sector
    FROM fact_applications
    GROUP BY employer_key, naics_sector
    ORDER BY count(naics_sector) DESC, naics_sector
),
pooled AS (
    SELECT fiscal_year, naics_sector, count(*) AS employers,
           sum(coalesce(total_approved, 0))::BIGINT AS approved, sum(coalesce(total_denied, 0))::BIGINT AS denied
    FROM employer_outcomes
    LEFT JOIN sectors USING (employer_key)
    WHERE fiscal_year IS NOT NULL
    GROUP BY ALL
)
SELECT *, if(approved + denied >= 20, denied / (approved + denied), NULL) AS denial_rate,
       if(sum(approved + denied) OVER whole >= 20, sum(denied) OVER whole / sum(approved + denied) OVER whole, NULL)
           AS overall_rate
FROM pooled
WINDOW whole AS (PARTITION BY fiscal_year)
