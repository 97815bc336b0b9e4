"""Audit exports that arrive as delimited text, the form of exports too large for a spreadsheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from masteraudit.plans.audit import Audit
from masteraudit.session import write_once
from masteraudit.sources.delimited import delimited_table
from masteraudit.sources.ingest import ATTRIBUTES
from masteraudit.sources.tables import ExportTables

# The text columns of each row table; a row's number is its place in the file.
TEXT_COLUMNS = {
    "base_rows": ["folder", "so", "customer", *ATTRIBUTES, "block1", "block2"],
    "partner_links": ["folder", "role", "customer", "partner"],
    "exception_rows": ["so", "customer", "comment_om"],
}
REPORT = ("job", "folder", "customer", "name", "tax_id", "block1", "block2", "bp", "py", "zy", "comment_md_analyst", "comment_om")


def audit_text_exports(spark: SparkSession, root: str, export_files: DataFrame, audit_scopes: DataFrame) -> DataFrame:
    """The mismatch report of the files below ``root/<table>``; the exception list is saved first."""
    rows = {name: write_once(delimited_table(spark, f"{root}/{name}", columns), name) for name, columns in TEXT_COLUMNS.items()}
    audit = Audit(ExportTables(export_files=export_files, audit_scopes=audit_scopes, **rows))
    audit.exceptions = write_once(audit.exceptions, "exceptions")
    return audit.mismatches.select(*REPORT)
