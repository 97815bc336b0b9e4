"""Input side of the audit: export tables, file checks, headers, decoding and conformed rows."""
