SELECT source, action AS status, count(*) AS files FROM ingest_plan GROUP BY ALL
