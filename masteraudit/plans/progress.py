"""How the mismatches of an audit moved since an earlier date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masteraudit.plans.audit import Audit
from masteraudit.sources.tables import ROW_TABLES, ExportTables


def tables_at(tables: ExportTables, date: dt.datetime) -> ExportTables:
    """The tables as if only the files modified up to ``date`` existed."""
    listed = tables.export_files.where(F.col("modified_at") <= F.lit(date))
    ids = listed.select("file_id")
    rows = {name: getattr(tables, name).join(ids, "file_id", "left_semi") for name in ROW_TABLES}
    return tables.with_tables(export_files=listed, **rows)


def mismatch_progress(before: Audit, now: Audit) -> DataFrame:
    """Per job, folder and customer with a mismatch in either audit: what became of it.

    Only folders that both audits could check are compared.
    """
    key = ["job", "folder", "customer"]
    both_times = now.audited_scopes.join(before.audited_scopes, ["job", "folder"], "left_semi").select("job", "folder")

    def labels(audit: Audit, name: str) -> DataFrame:
        rows = audit.mismatches.select(*key, "comment_md_analyst").join(both_times, ["job", "folder"], "left_semi")
        return rows.groupBy(*key).agg(F.sort_array(F.collect_set("comment_md_analyst")).alias(name))

    compared = labels(before, "old_labels").join(labels(now, "new_labels"), key, "full")
    change = (
        F.when(F.col("old_labels").isNull(), "new")
        .when(F.col("new_labels").isNull(), "resolved")
        .when(F.col("old_labels") == F.col("new_labels"), "open")
        .otherwise("changed")
    )
    none = F.array().cast("array<string>")
    return compared.select(
        *key, change.alias("change"), F.coalesce("old_labels", none).alias("old_labels"), F.coalesce("new_labels", none).alias("new_labels")
    )
