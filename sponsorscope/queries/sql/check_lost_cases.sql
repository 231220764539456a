WITH counts AS (
    SELECT (SELECT count(DISTINCT case_number) FROM stage_applications WHERE fiscal_year IS NOT NULL) AS bronze_cases,
           (SELECT count(*) FROM fact_applications) AS fact_cases
)
SELECT *, bronze_cases - fact_cases AS lost_cases, lost_cases <> 0 AS failed FROM counts
