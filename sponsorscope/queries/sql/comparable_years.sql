WITH years AS (
    SELECT fiscal_year, string_agg(month_number::VARCHAR, ',' ORDER BY month_number) AS months,
           list(strftime(make_date(2000, month_number, 1), '%b') ORDER BY month_number < 10, month_number) AS named
    FROM shared_months
    GROUP BY fiscal_year
)
SELECT fiscal_year, months,
       format('FY{} vs FY{} ({})', fiscal_year, fiscal_year - 1,
              if(len(named) = 12, 'full year', format('same {} months', len(named)))) AS comparison,
       if(len(named) = 12,
          format('full year FY{} vs FY{}', fiscal_year, fiscal_year - 1),
          format('{}–{} of FY{} vs the same months of FY{}', named[1], named[-1], fiscal_year, fiscal_year - 1)
       ) AS trend_period
FROM years
