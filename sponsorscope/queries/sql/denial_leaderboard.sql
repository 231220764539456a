WITH rated AS (
    SELECT *, coalesce(uscis_new_approved, 0) + coalesce(uscis_new_denied, 0) AS decisions,
           uscis_new_denied / (uscis_new_approved + uscis_new_denied) AS denial_rate
    FROM bi_sponsors
)
SELECT fiscal_year, role,
       (row_number() OVER (PARTITION BY fiscal_year, role ORDER BY denial_rate DESC NULLS LAST, rank_in_role))::INTEGER
           AS row_position,
       employer, rank_in_role, decisions, denial_rate
FROM rated
WHERE rank_in_role <= 25 AND decisions >= 20
