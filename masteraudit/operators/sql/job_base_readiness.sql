-- Per job: how many of its folders have a current Base file, the status
-- word, and the folders without one in job order.
WITH base AS (
  SELECT DISTINCT folder FROM export_files
  WHERE regexp_full_match(folder, '38[0-9]{2}') AND suffix(file_name, '.xlsx')
    AND NOT starts_with(file_name, '~$') AND NOT starts_with(file_name, '.')
    AND strpos(file_name, 'Base') > 0),
s AS (
  SELECT DISTINCT job, folder, pos, folder IN (SELECT folder FROM base) AS has_base FROM audit_scopes)
SELECT job,
       CASE WHEN count(*) FILTER (WHERE has_base) = count(*) THEN 'ready'
            WHEN count(*) FILTER (WHERE has_base) = 0 THEN 'empty' ELSE 'partial' END AS status,
       count(*) AS n_folders,
       count(*) FILTER (WHERE has_base) AS n_with_base,
       coalesce(list(folder ORDER BY pos) FILTER (WHERE NOT has_base), []) AS folders_without_base
FROM s GROUP BY job
