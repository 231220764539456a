SELECT source, planned.fiscal_year, planned.fiscal_quarter, count(*) AS expected_files,
       count(*) FILTER (action = 'unchanged') AS current_files,
       coalesce(sum(row_count) FILTER (action = 'unchanged'), 0)::BIGINT AS recorded_rows,
       coalesce(sum(octet_length(content)) FILTER (action <> 'unchanged'), 0)::BIGINT AS pending_bytes,
       expected_files = current_files AS is_done
FROM ingest_plan planned
JOIN raw_files USING (file_path)
LEFT JOIN ingest_manifests ON source_file = split_part(file_path, '/', -1)
WHERE action <> 'ignored'
GROUP BY source, planned.fiscal_year, planned.fiscal_quarter
