SELECT job_title_lower, priority, role_family
FROM (SELECT DISTINCT job_title_lower FROM latest_cases)
JOIN role_rules ON regexp_matches(job_title_lower, title_pattern)
