SELECT case_number, source_file, received_date, decision_date, begin_date, end_date, fiscal_year
FROM stage_applications
