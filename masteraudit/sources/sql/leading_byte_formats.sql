-- Format of every export file from its first 16 bytes: zip, OLE compound
-- file, markup after ASCII white space, or unknown.
WITH h AS (SELECT file_id, path, substring(hex(content), 1, 32) AS head FROM export_files)
SELECT file_id, path,
       CASE WHEN starts_with(head, '504B') THEN 'xlsx_zip'
            WHEN starts_with(head, 'D0CF11E0') THEN 'xls_ole'
            WHEN regexp_matches(head, '^(20|09|0D|0A|0B|0C)*3C') THEN 'html_or_xml'
            ELSE 'unknown' END AS format
FROM h
