WITH counts AS (
    SELECT shared.fiscal_year, role_family, worksite_state,
           count(*) FILTER (cases.fiscal_year < shared.fiscal_year) AS prior_count,
           count(*) FILTER (cases.fiscal_year = shared.fiscal_year) AS current_count
    FROM shared_months shared
    JOIN sponsored_cases cases
      ON month(decision_date) = month_number AND shared.fiscal_year - cases.fiscal_year IN (0, 1)
    GROUP BY shared.fiscal_year, role_family, worksite_state
)
SELECT *, if(prior_count >= 20, current_count / prior_count - 1, NULL) AS pct_change,
       if(sum(prior_count) OVER country >= 20,
          sum(current_count) OVER country / sum(prior_count) OVER country - 1, NULL) AS national_pct_change
FROM counts
WINDOW country AS (PARTITION BY fiscal_year, role_family)
QUALIFY worksite_state IS NOT NULL
