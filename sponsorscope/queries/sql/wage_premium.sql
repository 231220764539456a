SELECT employer_key, fiscal_year, count(*) AS applications,
       median(paid_wage / annual_prevailing_wage) AS median_premium,
       count(*) FILTER (abs(paid_wage - annual_prevailing_wage) <= 0.005) AS at_prevailing,
       count(*) FILTER (paid_wage - annual_prevailing_wage < -0.005) AS below_prevailing
FROM sponsored_cases
WHERE paid_wage IS NOT NULL AND employer_key IS NOT NULL AND annual_prevailing_wage BETWEEN 15000 AND 1000000
GROUP BY ALL
