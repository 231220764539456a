SELECT fiscal_year, role_family, count(*) AS certified, count(DISTINCT employer_key) AS employers
FROM sponsored_cases
JOIN reported_roles USING (role_family)
GROUP BY ALL
