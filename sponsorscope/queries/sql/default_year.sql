SELECT max(fiscal_year) AS latest_year,
       max(fiscal_year) FILTER (certified_h1b > 0) AS latest_sponsored_year,
       max(fiscal_year) FILTER (is_complete) AS latest_complete_year,
       first(fiscal_year ORDER BY is_complete DESC, fiscal_year DESC) AS default_year
FROM fiscal_coverage
