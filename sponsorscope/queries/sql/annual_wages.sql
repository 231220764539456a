SELECT case_number, source_file, wage_from, wage_to, prevailing_wage, annual_wage, annual_prevailing_wage,
       is_wage_valid
FROM stage_applications
