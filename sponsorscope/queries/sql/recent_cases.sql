SELECT * FROM sponsored_cases WHERE fiscal_year + 1 >= (SELECT max(fiscal_year) FROM fact_applications)
