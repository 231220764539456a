WITH parsed AS (
    SELECT *,
           [if(regexp_full_match(t, '[[:space:]]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[[:space:]]*'),
               try_cast(round(try_cast(t AS DOUBLE)) AS INTEGER), NULL)
            FOR t IN [fiscal_year, measure_value]] AS numbers,
           regexp_replace(tax_id_last4, '\D', '', 'g') AS digits,
           regexp_extract(measure_name, ' (Approval|Denial)$') AS ending
    FROM petition_counts
)
SELECT employer_name, employer_key,
       if(digits = '', NULL, right('000' || digits[:4], 4)) AS tax_id_last4,
       numbers[1] AS fiscal_year,
       upper(petitioner_state) AS petitioner_state,
       lower(regexp_replace(
           regexp_replace(left(measure_name, length(measure_name) - length(ending)), '^\p{Zs}+|\p{Zs}+$', '', 'g'),
           '[[:space:]]+', '_', 'g'
       )) AS petition_type,
       nullif(lower(trim(ending)), '') AS decision,
       coalesce(numbers[2], 0) AS petitions,
       source_file
FROM parsed
JOIN employer_keys USING (employer_name)
