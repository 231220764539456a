WITH counts AS (
    SELECT soc_code, lower(job_title) AS title, count(*) AS applications, count(DISTINCT employer_key) AS employers
    FROM sponsored_cases
    WHERE role_family = 'other' AND job_title IS NOT NULL
    GROUP BY ALL
)
SELECT soc_code,
       (row_number() OVER (PARTITION BY soc_code ORDER BY applications DESC, title))::INTEGER AS title_rank,
       title, applications, employers
FROM counts
QUALIFY title_rank <= 20
