SELECT display_name AS employer, hq_state, fiscal_year, match_type, COLUMNS('_(approved|denied)$'),
       floor(COLUMNS('_denial_rate$') * 10000 + 0.500000001) / 10000
FROM employer_outcomes
JOIN employer_dimension USING (employer_key)
