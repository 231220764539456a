WITH national AS (SELECT * FROM feed_wages WHERE wage_level = 'ALL' AND worksite_state = 'ALL'),
cells AS (SELECT *, unnest((SELECT list(role_family) FROM reported_roles)) AS role_family FROM fiscal_coverage)
SELECT fiscal_year, role_family,
       'FY' || fiscal_year || if(
           is_complete, '', format(' ({}–{} only)', strftime(first_decision, '%b'), strftime(last_decision, '%b'))
       ) AS year_label,
       certified, employers, p25, p50, p75, pct_change, trend_period
FROM cells
LEFT JOIN role_totals USING (fiscal_year, role_family)
LEFT JOIN national USING (fiscal_year, role_family)
LEFT JOIN role_changes USING (fiscal_year, role_family)
LEFT JOIN comparable_years USING (fiscal_year)
