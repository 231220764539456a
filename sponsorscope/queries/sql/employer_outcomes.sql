WITH totals AS (
    SELECT employer_key, fiscal_year, min(match_type) AS match_type, sum(COLUMNS('_(approved|denied)$'))::BIGINT
    FROM employer_match
    WHERE match_type <> 'unmatched'
    GROUP BY employer_key, fiscal_year
)
SELECT *,
       new_employment_denied / nullif(new_employment_approved + new_employment_denied, 0)
           AS new_employment_denial_rate,
       total_denied / nullif(total_approved + total_denied, 0) AS total_denial_rate
FROM totals
