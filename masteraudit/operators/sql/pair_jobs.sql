-- The configured pair jobs (named a_b) with their ordered folders.
SELECT DISTINCT job, folder, CAST(pos AS INTEGER) AS pos
FROM audit_scopes
WHERE regexp_full_match(job, '[^_]+_[^_]+')
