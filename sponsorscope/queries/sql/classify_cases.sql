WITH labeled AS (
    SELECT case_number, seniority,
           coalesce(rule_family, if(
               soc_code = '15-1212' AND regexp_matches(job_title_lower, 'secur|threat|vulnerab|risk|privacy|forensic'),
               'cybersecurity', 'other'
           )) AS role_family
    FROM latest_cases
    LEFT JOIN classify_titles USING (job_title_lower)
)
SELECT case_number, role_family, coalesce(seniority, 'mid') AS seniority,
       role_family IN (SELECT role_family FROM role_rules WHERE is_data_role) AS is_data_role
FROM labeled
