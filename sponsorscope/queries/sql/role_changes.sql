SELECT *, current_count / nullif(prior_count, 0) - 1 AS pct_change FROM same_month_growth
