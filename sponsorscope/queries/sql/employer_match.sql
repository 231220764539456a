SELECT *,
       CASE WHEN EXISTS (FROM filed_tax_digits WHERE filer = employer_key AND digits = tax_id_last4)
                THEN 'name_and_tax_id'
            WHEN employer_key IN (SELECT employer_key FROM fact_applications) THEN 'name_only'
            ELSE 'unmatched' END AS match_type
FROM decision_pivot
