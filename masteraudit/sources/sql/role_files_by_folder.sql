-- Export files by folder and role: spreadsheet role files of 38NN folders
-- (not lock or hidden files; roles matched case-sensitively in the name),
-- plus every file named exactly Exception.xlsx.
WITH roles(role) AS (VALUES ('Base'), ('BP'), ('PY'), ('ZY'))
SELECT f.folder, r.role, f.file_id, f.path, f.length, f.modified_at
FROM export_files f JOIN roles r ON strpos(f.file_name, r.role) > 0
WHERE regexp_full_match(f.folder, '38[0-9]{2}')
  AND suffix(f.file_name, '.xlsx')
  AND NOT starts_with(f.file_name, '~$')
  AND NOT starts_with(f.file_name, '.')
UNION ALL
SELECT folder, 'Exception', file_id, path, length, modified_at
FROM export_files WHERE file_name = 'Exception.xlsx'
