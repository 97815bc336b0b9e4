"""DuckDB SQL that states some query results independently of Spark.

Each statement lives in a ``.sql`` file beside the code of the query it
checks and is named for what it computes; the tests run it on DuckDB over the
same Parquet tables and compare with the Spark result.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# Query name -> SQL file (relative to the package), for the queries that have one.
SQL_FILES: dict[str, str] = {
    "export_manifest": "sources/sql/role_files_by_folder.sql",
    "latest_base_file": "sources/sql/newest_base_per_folder.sql",
    "file_format_class": "sources/sql/leading_byte_formats.sql",
    "block_swap_detection": "sources/sql/block_m_counts.sql",
    "input_readiness": "operators/sql/job_base_readiness.sql",
    "audit_scope_assignment": "operators/sql/pair_jobs.sql",
    "code_normalisation": "operators/sql/group_and_block_codes.sql",
    "cyrillic_name_flag": "operators/sql/names_with_russian_letters.sql",
}


def load(name: str) -> str:
    return (_HERE / SQL_FILES[name]).read_text(encoding="utf-8")


ORACLE_SQL = {name: load(name) for name in SQL_FILES}
