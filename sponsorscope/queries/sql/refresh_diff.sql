SELECT source_file,
       CASE WHEN built.row_count IS NULL THEN 'added' WHEN lake.row_count IS NULL THEN 'removed' ELSE 'changed' END
           AS change,
       lake.sha256 AS lake_sha256, built.sha256 AS build_sha256
FROM ingest_manifests lake
FULL JOIN build_sources built USING (source_file)
WHERE coalesce(lake.sha256 <> built.sha256, true)
