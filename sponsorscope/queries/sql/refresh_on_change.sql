WITH facts AS (
    SELECT (SELECT count(*) FROM refresh_diff) AS changes,
           (SELECT count(*) FROM fact_applications) AS cases,
           (SELECT count(*) FROM warehouse_checks WHERE NOT passed) AS failures,
           unnest([1, 2, 3]) AS run_number
)
SELECT run_number,
       if(run_number = 1 OR (run_number = 2 AND failures > 0), changes, 0) AS changed_files,
       changed_files > 0 AS rebuilt,
       if(rebuilt, cases, NULL) AS fact_rows,
       if(rebuilt, failures, NULL) AS failed_checks,
       rebuilt AND (failures = 0 OR run_number = 2) AS published
FROM facts
