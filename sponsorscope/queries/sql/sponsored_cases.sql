SELECT *, if(is_wage_valid AND is_full_time, annual_wage, NULL) AS paid_wage
FROM fact_applications
WHERE is_certified AND is_h1b
