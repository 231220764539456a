SELECT fiscal_year, month(decision_date) AS month_number FROM fact_applications
INTERSECT
SELECT fiscal_year + 1, month(decision_date) FROM fact_applications
