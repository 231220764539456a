SELECT fiscal_year, min(decision_date) AS first_decision, max(decision_date) AS last_decision,
       count(DISTINCT month(decision_date)) AS months_covered, months_covered = 12 AS is_complete,
       count(*) AS applications, count(*) FILTER (is_certified AND is_h1b) AS certified_h1b
FROM fact_applications
GROUP BY fiscal_year
