WITH named AS (
    SELECT file_path, etag, modified_at, split_part(file_path, '/', 1) AS source,
           split_part(file_path, '/', -1) AS source_file,
           if(file_path LIKE 'lca/%',
              regexp_extract(lower(file_path), 'lca_disclosure_data_fy(\d{4}_q[1-4])\.xlsx$', 1),
              regexp_extract(lower(file_path), 'uscis_h1b_employers_fy(\d{4})\.csv$', 1)) AS period
    FROM raw_files
    WHERE file_path LIKE 'lca/%' OR file_path LIKE 'uscis/%'
)
SELECT file_path, source,
       CASE WHEN period = '' THEN 'ignored'
            WHEN source_etag IS NULL THEN 'new'
            WHEN source_etag <> etag THEN 'replaced'
            WHEN reader_version = if(source = 'lca', 'xlsx-2', 'csv-2') THEN 'unchanged'
            ELSE 'outdated' END AS action,
       try_cast(period[:4] AS INTEGER) AS fiscal_year,
       try_cast(period[7:] AS INTEGER) AS fiscal_quarter,
       if(period = '', NULL, coalesce(processed_at < modified_at, true)) AS due_by_time
FROM named
LEFT JOIN ingest_manifests USING (source_file)
