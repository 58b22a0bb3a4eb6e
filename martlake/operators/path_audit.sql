-- Relative and absolute stored paths per table.
WITH p AS (SELECT table_name, data_file AS path, 'data' AS kind FROM lake_files WHERE data_file IS NOT NULL AND data_file <> ''
           UNION ALL SELECT table_name, delete_file, 'delete' FROM lake_files WHERE delete_file IS NOT NULL AND delete_file <> ''),
a AS (SELECT *, (starts_with(path, '/') OR substr(path, 2, 1) = ':') AS is_abs FROM p)
SELECT table_name, count(*) FILTER (WHERE kind = 'data')::BIGINT AS data_paths,
       count(*) FILTER (WHERE kind = 'delete')::BIGINT AS delete_paths,
       count(*) FILTER (WHERE is_abs)::BIGINT AS absolute_paths,
       count(*) FILTER (WHERE NOT is_abs)::BIGINT AS relative_paths,
       count(*) FILTER (WHERE is_abs) > 0 AS has_absolute
FROM a GROUP BY table_name ORDER BY table_name
