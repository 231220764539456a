SELECT * FROM bi_states WHERE rank_in_role <= 15
