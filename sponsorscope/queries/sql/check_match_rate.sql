SELECT fiscal_year, sum(coalesce(total_approved, 0))::BIGINT AS approved,
       sum(if(match_type = 'name_and_tax_id', coalesce(total_approved, 0), 0))::BIGINT AS matched,
       matched / nullif(approved, 0) AS match_share,
       approved >= 10000 AND 100 * matched < 85 * approved AS failed
FROM employer_match
GROUP BY fiscal_year
