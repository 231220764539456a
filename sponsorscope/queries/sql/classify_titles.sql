WITH titles AS (
    SELECT job_title_lower, count(*) AS cases FROM latest_cases WHERE job_title_lower IS NOT NULL GROUP BY ALL
),
winners AS (SELECT job_title_lower, arg_min(role_family, priority) AS rule_family FROM title_matches GROUP BY ALL),
-- The seniority levels, with the words or word pairs, the fragments and the final grades that mark each.
levels (precedence, seniority, phrases, fragment, grades) AS (
    VALUES (1, 'intern', ['intern'], 'internship', []),
           (2, 'director', ['director', 'vp', 'vice president', 'head of'], NULL, []),
           (3, 'manager', ['manager'], NULL, []),
           (4, 'senior', ['senior', 'sr', 'lead', 'principal', 'staff'], NULL, ['iii', 'iv', 'v']),
           (5, 'entry', ['junior', 'jr', 'entry', 'associate', 'graduate', 'new grad'], NULL, ['i'])
),
-- A title as its words and what lies between them, in turns.
spelled AS (
    SELECT job_title_lower,
           regexp_extract_all(regexp_replace(job_title_lower, '[[:space:]]+$', ''), '\w+|\W+') AS runs
    FROM titles
),
marked AS (
    SELECT job_title_lower, arg_min(seniority, precedence) AS seniority
    FROM spelled
    JOIN levels
      ON list_has_any(phrases, runs || [array_to_string(runs[i:i + 2], '') FOR i IN range(1, len(runs))])
      OR contains(job_title_lower, fragment)
      OR list_contains(grades, runs[-1])
    GROUP BY ALL
)
SELECT job_title_lower, rule_family, coalesce(seniority, 'mid') AS seniority, cases
FROM titles
LEFT JOIN winners USING (job_title_lower)
LEFT JOIN marked USING (job_title_lower)
