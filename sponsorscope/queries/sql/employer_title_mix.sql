WITH counts AS (
    SELECT employer_key, role_group, lower(job_title) AS title, count(*) AS applications,
           count(*) / sum(count(*)) OVER (PARTITION BY employer_key, role_group) AS title_share
    FROM sponsored_cases
    JOIN reported_roles USING (role_family)
    GROUP BY employer_key, role_group, title
)
SELECT employer_key, role_group,
       (row_number() OVER (PARTITION BY employer_key, role_group ORDER BY applications DESC, title))::INTEGER
           AS title_rank,
       title, applications, title_share
FROM counts
WHERE employer_key IS NOT NULL AND title IS NOT NULL
QUALIFY title_rank <= 3
