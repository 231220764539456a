SELECT rule_family AS winning_family, role_family AS matching_family, count(*) AS titles,
       sum(cases)::BIGINT AS cases, first(job_title_lower ORDER BY cases DESC, job_title_lower) AS example_title
FROM classify_titles
JOIN (SELECT DISTINCT job_title_lower, role_family FROM title_matches) USING (job_title_lower)
GROUP BY rule_family, role_family
