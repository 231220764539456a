WITH RECURSIVE holders AS (
    SELECT DISTINCT employer_key, regexp_replace(employer_fein, '\D', '', 'g') AS tax_id
    FROM stage_applications
    WHERE employer_key IS NOT NULL
),
linked AS (
    SELECT one.employer_key AS here, other.employer_key AS there
    FROM holders one JOIN holders other USING (tax_id)
    WHERE length(tax_id) = 9 AND tax_id <> repeat(tax_id[1], 9)
),
reachable AS (
    SELECT employer_key, employer_key AS here FROM holders
    UNION
    SELECT employer_key, there FROM reachable JOIN linked USING (here)
),
certified AS (SELECT employer_key AS here, count(*) AS cases FROM sponsored_cases GROUP BY ALL)
SELECT employer_key, min(here) AS group_key, count(*) AS group_size,
       coalesce(sum(cases), 0)::BIGINT AS group_certified
FROM reachable
LEFT JOIN certified USING (here)
GROUP BY employer_key
