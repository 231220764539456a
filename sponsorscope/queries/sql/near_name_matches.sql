WITH unmatched AS (
    SELECT employer_key, tax_id_last4, coalesce(sum(total_approved), 0)::BIGINT AS approvals
    FROM employer_match
    WHERE match_type = 'unmatched' AND tax_id_last4 IS NOT NULL
    GROUP BY ALL
)
SELECT employer_key, tax_id_last4, approvals, count(filer) AS candidates,
       first(filer ORDER BY levenshtein(filer, employer_key), filer) AS suggested_key,
       min(levenshtein(filer, employer_key))::INTEGER AS edits
FROM unmatched
LEFT JOIN filed_tax_digits ON digits = tax_id_last4 AND levenshtein(filer, employer_key) <= 2
GROUP BY ALL
