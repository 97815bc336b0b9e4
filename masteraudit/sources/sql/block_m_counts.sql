-- Per current Base file: rows whose first and second block, stripped and
-- upper-cased, are 'M', and whether the second has strictly more.
WITH base AS (
  SELECT folder, file_id, path, modified_at
  FROM export_files
  WHERE regexp_full_match(folder, '38[0-9]{2}') AND suffix(file_name, '.xlsx')
    AND NOT starts_with(file_name, '~$') AND NOT starts_with(file_name, '.')
    AND strpos(file_name, 'Base') > 0),
cur AS (
  SELECT folder, file_id FROM (
    SELECT *, row_number() OVER (PARTITION BY folder ORDER BY modified_at DESC, path ASC) AS rn FROM base)
  WHERE rn = 1),
m AS (
  SELECT file_id,
         count(*) FILTER (WHERE upper(trim(coalesce(block1, ''))) = 'M') AS m1,
         count(*) FILTER (WHERE upper(trim(coalesce(block2, ''))) = 'M') AS m2
  FROM base_rows GROUP BY file_id)
SELECT c.folder, c.file_id, coalesce(m.m1, 0) AS m1, coalesce(m.m2, 0) AS m2,
       coalesce(m.m2, 0) > coalesce(m.m1, 0) AS swapped
FROM cur c LEFT JOIN m USING (file_id)
