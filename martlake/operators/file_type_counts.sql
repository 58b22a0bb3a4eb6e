-- Files per extension.
WITH p AS (SELECT data_file AS path FROM lake_files
           UNION ALL SELECT delete_file FROM lake_files WHERE delete_file IS NOT NULL AND delete_file <> ''),
e AS (SELECT '.' || split_part(path, '.', -1) AS ext FROM p)
SELECT ext, CASE WHEN length(ext) < 10 THEN ext ELSE 'Other' END AS label, count(*)::BIGINT AS file_count,
       (SELECT count(*) FROM p)::BIGINT AS total_files
FROM e GROUP BY ext ORDER BY file_count DESC, ext
