-- The newest Base role file of each folder (ties: the smaller path) and the
-- number of Base role files there.
WITH base AS (
  SELECT folder, file_id, path, modified_at
  FROM export_files
  WHERE regexp_full_match(folder, '38[0-9]{2}') AND suffix(file_name, '.xlsx')
    AND NOT starts_with(file_name, '~$') AND NOT starts_with(file_name, '.')
    AND strpos(file_name, 'Base') > 0),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY folder ORDER BY modified_at DESC, path ASC) AS rn,
         count(*) OVER (PARTITION BY folder) AS n_base_files
  FROM base)
SELECT folder, file_id, path, modified_at, n_base_files FROM ranked WHERE rn = 1
