WITH measures AS (SELECT *, petition_type || ' ' || decision AS measure FROM stage_decisions)
SELECT employer_key, tax_id_last4, fiscal_year,
       sum(if(measure = 'new_employment approval', petitions, NULL))::BIGINT AS new_employment_approved,
       sum(if(measure = 'new_employment denial', petitions, NULL))::BIGINT AS new_employment_denied,
       sum(if(measure = 'change_of_employer approval', petitions, NULL))::BIGINT AS change_of_employer_approved,
       sum(if(measure = 'change_of_employer denial', petitions, NULL))::BIGINT AS change_of_employer_denied,
       sum(if(measure = 'continuation approval', petitions, NULL))::BIGINT AS continuation_approved,
       sum(if(measure = 'continuation denial', petitions, NULL))::BIGINT AS continuation_denied,
       sum(if(decision = 'approval', petitions, NULL))::BIGINT AS total_approved,
       sum(if(decision = 'denial', petitions, NULL))::BIGINT AS total_denied
FROM measures
WHERE employer_key IS NOT NULL
GROUP BY employer_key, tax_id_last4, fiscal_year
