WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY employer_key, employer_name) AS name_uses,
           count(employer_state) OVER (PARTITION BY employer_key, employer_state) AS state_uses
    FROM fact_applications
    WHERE employer_key IS NOT NULL
)
SELECT employer_key,
       first(employer_name ORDER BY name_uses DESC, employer_name) AS display_name,
       first(employer_state ORDER BY state_uses DESC, employer_state) AS hq_state,
       count(DISTINCT employer_name) AS name_variants,
       count(*) AS total_applications,
       count(*) FILTER (is_certified AND is_h1b) AS certified_h1b,
       count(*) FILTER (is_certified AND is_h1b AND is_data_role) AS certified_h1b_data_roles,
       min(decision_date) AS first_seen, max(decision_date) AS last_seen,
       max(is_willful_violator) AS ever_willful_violator
FROM counted
GROUP BY employer_key
