SELECT * EXCLUDE (months), if(pct_change < 0, 'Shrinking', 'Growing') AS direction,
       prior_count >= 20 AS enough_base,
       (row_number() OVER (PARTITION BY fiscal_year ORDER BY pct_change DESC, current_count DESC, role_family))::INTEGER
           AS row_position
FROM role_changes
WHERE prior_count > 0
