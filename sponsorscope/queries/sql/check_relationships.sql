SELECT 'fact_applications.role_family' AS target, role_family AS orphan_value, count(*) AS row_count
FROM fact_applications
ANTI JOIN role_rules USING (role_family)
WHERE role_family <> 'other'
GROUP BY role_family
UNION ALL
SELECT 'employer_outcomes.employer_key', employer_key, count(*)
FROM employer_outcomes
ANTI JOIN employer_dimension USING (employer_key)
GROUP BY employer_key
