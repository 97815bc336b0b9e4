-- Each distinct group or block cell with its code: stripped, upper-cased,
-- null words blank.
WITH raw AS (
  SELECT cgrp AS raw FROM base_rows UNION SELECT block1 FROM base_rows UNION SELECT block2 FROM base_rows),
c AS (SELECT raw, upper(trim(coalesce(raw, ''), E' \t\n\r\x0b\x0c')) AS u FROM raw)
SELECT raw, CASE WHEN u IN ('NAN', '<NA>', 'NONE') THEN '' ELSE u END AS code FROM c
