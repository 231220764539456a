SELECT DISTINCT ON (case_number) *
FROM stage_applications
ORDER BY source_fiscal_year DESC, source_quarter DESC
