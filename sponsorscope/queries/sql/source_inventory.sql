SELECT 'manifest' AS basis, source_file, sha256, row_count FROM ingest_manifests
UNION ALL
SELECT 'filings', source_file, NULL, count(*) FROM lca_filings GROUP BY source_file
