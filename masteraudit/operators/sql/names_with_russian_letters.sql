-- Each distinct non-null name and whether it holds a Russian letter.
SELECT DISTINCT name, regexp_matches(name, '[А-Яа-яЁё]') AS has_cyrillic
FROM base_rows WHERE name IS NOT NULL
