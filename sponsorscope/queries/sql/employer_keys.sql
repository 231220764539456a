WITH spellings AS (
    SELECT employer_name, 'filing' AS origin FROM lca_filings
    UNION ALL
    SELECT employer_name, 'petition' FROM petition_counts
)
SELECT employer_name,
       nullif(trim(regexp_replace(
           rtrim(upper(regexp_replace(replace(employer_name, '&', ' AND '), '[^A-Za-z0-9]+', ' ', 'g'))),
           -- Legal forms that may end a name.
           '( (L ?L ?C|L ?L ?P|L ?P|P ?C|PLLC|INC|INCORPORATED|CORP|CORPORATION|CO|COMPANY|LTD|LIMITED))+$', ''
       )), '') AS employer_key,
       count(*) FILTER (origin = 'filing') AS filing_rows,
       count(*) FILTER (origin = 'petition') AS petition_rows
FROM spellings
WHERE employer_name IS NOT NULL
GROUP BY employer_name
