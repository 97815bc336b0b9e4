"""Export files: which file plays which role, which is current, which is readable.

``export_files`` has one row per file found under the export roots.  All
tables here are as small as the file listing, whatever the data volume; the
zip check is the one step that runs Python, on the file bytes only.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from masteraudit.session import write_once

# Roles a customer-master or partner export takes from its file name.
ROLE_NAMES = ("Base", "BP", "PY", "ZY")
PARTNER_ROLES = ("BP", "PY", "ZY")
EXCEPTION_ROLE = "Exception"
EXCEPTION_FILE_NAME = "Exception.xlsx"
GLOBAL_EXCEPTION_PATH = "data/Exception.xlsx"

# Sales-organisation folders are named 38NN.
SALES_ORG_FOLDER = r"^38[0-9]{2}$"
# Every folder but the one of the global exception list, for landing areas with other numbers.
ANY_FOLDER_BUT_DATA = r"^(?!data$)"

# Smallest byte length of a usable workbook.
MIN_WORKBOOK_BYTES = 100

# Hex of leading bytes: zip archive, OLE compound file, and the ASCII white
# space allowed before '<' in an HTML or XML export.
ZIP_MAGIC_HEX = "504B"
OLE_MAGIC_HEX = "D0CF11E0"
MARKUP_HEX = r"^(?:20|09|0D|0A|0B|0C)*3C"

STATUS_OK = "ok"


def role_files(export_files: DataFrame, folders: str = SALES_ORG_FOLDER) -> DataFrame:
    """One row per role (Base, BP, PY, ZY) a spreadsheet file in a folder like ``folders`` holds.

    Lock files (``~$``) and hidden files (``.``) are skipped; role names are
    matched case-sensitively in the file name, and one file may hold several.
    """
    name = F.col("file_name")
    roles = F.filter(F.array(*[F.lit(r) for r in ROLE_NAMES]), lambda r: F.instr(name, r) > 0)
    return (
        export_files.where(
            F.col("folder").rlike(folders)
            & name.endswith(".xlsx")
            & ~name.startswith("~$")
            & ~name.startswith(".")
        )
        .select("*", F.explode(roles).alias("role"))
    )


def exception_files(export_files: DataFrame) -> DataFrame:
    """Files named exactly ``Exception.xlsx``, in any folder."""
    return export_files.where(F.col("file_name") == EXCEPTION_FILE_NAME).withColumn(
        "role", F.lit(EXCEPTION_ROLE)
    )


def export_manifest(export_files: DataFrame) -> DataFrame:
    """Export files by folder and role, as the audit's readers select them."""
    cols = ["folder", "role", "file_id", "path", "length", "modified_at"]
    return role_files(export_files).select(*cols).unionByName(exception_files(export_files).select(*cols))


def latest_base_file(export_files: DataFrame, folders: str = SALES_ORG_FOLDER) -> DataFrame:
    """The current customer master file per folder: newest, then smaller path."""
    bases = role_files(export_files, folders).where(F.col("role") == "Base")
    newest = Window.partitionBy("folder").orderBy(F.col("modified_at").desc(), F.col("path").asc())
    return (
        bases.select(
            "folder",
            "file_id",
            "path",
            "modified_at",
            F.row_number().over(newest).alias("_rank"),
            F.count("*").over(Window.partitionBy("folder")).alias("n_base_files"),
        )
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def file_format(content: Column | str = "content") -> Column:
    """Format of a file from its first 16 bytes: xlsx_zip, xls_ole, html_or_xml or unknown."""
    c = F.col(content) if isinstance(content, str) else content
    head = F.hex(F.substring(c, 1, 16))
    return (
        F.when(head.startswith(ZIP_MAGIC_HEX), F.lit("xlsx_zip"))
        .when(head.startswith(OLE_MAGIC_HEX), F.lit("xls_ole"))
        .when(head.rlike(MARKUP_HEX), F.lit("html_or_xml"))
        .otherwise(F.lit("unknown"))
    )


def file_format_class(export_files: DataFrame) -> DataFrame:
    """Format class of every export file."""
    return export_files.select("file_id", "path", file_format("content").alias("format"))


def zip_status(content: bytes | None) -> str:
    """'bad_zip' for an unreadable archive, 'not_workbook' without ``xl/`` parts, else 'ok'."""
    try:
        with zipfile.ZipFile(io.BytesIO(content or b"")) as archive:
            names = archive.namelist()
    except (zipfile.BadZipFile, OSError, ValueError, EOFError):
        return "bad_zip"
    return STATUS_OK if any(n.startswith("xl/") for n in names) else "not_workbook"


@F.pandas_udf(StringType())
def _zip_status_udf(content: pd.Series) -> pd.Series:
    return content.map(zip_status)


def file_health(files: DataFrame) -> DataFrame:
    """Add ``status``: the first of too_small, legacy_xls, html_or_xml, unknown,
    bad_zip, not_workbook that holds, else ok.

    Only zip archives of a usable size go through the Python zip check.
    """
    fmt = file_format("content")
    cheap = (
        F.when(F.col("length") < MIN_WORKBOOK_BYTES, F.lit("too_small"))
        .when(fmt == "xls_ole", F.lit("legacy_xls"))
        .when(fmt == "html_or_xml", F.lit("html_or_xml"))
        .when(fmt != "xlsx_zip", F.lit("unknown"))
    )
    staged = files.withColumn("status", cheap)
    decided = staged.where(F.col("status").isNotNull())
    archives = staged.where(F.col("status").isNull()).withColumn("status", _zip_status_udf("content"))
    return decided.unionByName(archives)


def landing_health_audit(export_files: DataFrame, audit_scopes: DataFrame) -> DataFrame:
    """Every role file of every audited folder with its health status.

    A role without files gives one row with a null path: ``missing_folder``
    when the folder has no export file at all, else ``missing_role``.
    """
    checked = file_health(role_files(export_files)).select("folder", "role", "path", "status")
    roles = F.array(*[F.lit(r) for r in ROLE_NAMES])
    grid = audit_scopes.select("folder").distinct().select("folder", F.explode(roles).alias("role"))
    present = export_files.select("folder").distinct().withColumn("_present", F.lit(True))
    counts = checked.groupBy("folder", "role").agg(F.count("*").alias("n_role_files"))
    return (
        grid.join(checked, ["folder", "role"], "left")
        .join(counts, ["folder", "role"], "left")
        .join(present, "folder", "left")
        .select(
            "folder",
            "role",
            "path",
            F.when(F.col("path").isNotNull(), F.col("status"))
            .when(F.col("_present"), F.lit("missing_role"))
            .otherwise(F.lit("missing_folder"))
            .alias("status"),
            F.coalesce(F.col("n_role_files"), F.lit(0)).cast("bigint").alias("n_role_files"),
        )
    )


def unreadable_exception_files(export_files: DataFrame) -> DataFrame:
    """Exception lists that cannot be read as workbooks; their rows are missing from the consolidation."""
    listed = exception_files(export_files).select("file_id", "folder", "path", "length", "content")
    return file_health(listed).where(F.col("status") != STATUS_OK).select("file_id", "folder", "path", "status")


def count_bad_files(health: DataFrame) -> int:
    """Number of listed files whose status is not ok; a run should fail when above zero."""
    return health.where(F.col("path").isNotNull() & (F.col("status") != STATUS_OK)).count()


def folder_status(export_files: DataFrame) -> DataFrame:
    """Per folder: whether the files the audit reads are all healthy.

    A folder reads its current Base and every BP, PY and ZY file.  ``state`` is
    'failed' when one of them is unhealthy, else 'no_base' without a Base,
    else 'ok'.  ``error`` names the failing file with the smallest path.
    """
    # Files are checked where they are read; only their status moves on.
    listed = export_files.select("file_id", "folder", "file_name", "path", "length", "modified_at", "content")
    return folder_states(file_health(listed).drop("content"))


def folder_states(export_files: DataFrame) -> DataFrame:
    """``folder_status`` of files whose health is known: ``status`` says it."""
    latest = latest_base_file(export_files).select("file_id", F.lit(True).alias("_current"))
    read = (
        role_files(export_files)
        .join(latest, "file_id", "left")
        .where(F.col("role").isin(*PARTNER_ROLES) | F.col("_current"))
        .select("file_id")
        .distinct()
    )
    failures = (
        export_files.join(read, "file_id")
        .where(F.col("status") != STATUS_OK)
        .groupBy("folder")
        .agg(F.min(F.struct("path", "status")).alias("_first"))
    )
    folders = (
        role_files(export_files).select("folder")
        .unionByName(export_files.select("folder"))
        .distinct()
    )
    has_base = latest_base_file(export_files).select("folder", F.lit(True).alias("_has_base"))
    return folders.join(failures, "folder", "left").join(has_base, "folder", "left").select(
        "folder",
        F.when(F.col("_first").isNotNull(), F.lit("failed"))
        .when(F.col("_has_base").isNull(), F.lit("no_base"))
        .otherwise(F.lit("ok"))
        .alias("state"),
        F.coalesce(F.concat(F.col("_first.path"), F.lit(": "), F.col("_first.status")), F.lit("")).alias("error"),
    )


def partial_failure_status(export_files: DataFrame, audit_scopes: DataFrame) -> DataFrame:
    """Per job and folder: folder state and error, and the job's overall state."""
    status = folder_status(export_files)
    rows = audit_scopes.select("job", "folder").dropDuplicates().join(status, "folder", "left").select(
        "job",
        "folder",
        F.coalesce("state", F.lit("no_base")).alias("state"),
        F.coalesce("error", F.lit("")).alias("error"),
    )
    per_job = rows.groupBy("job").agg(
        F.count_if(F.col("state") == "ok").alias("_ok"), F.count("*").alias("_n")
    )
    return rows.join(per_job, "job").select(
        "job",
        "folder",
        "state",
        "error",
        F.when(F.col("_ok") == F.col("_n"), F.lit("ok"))
        .when(F.col("_ok") == 0, F.lit("failed"))
        .otherwise(F.lit("partial"))
        .alias("job_state"),
    )


def run_outcome(status: DataFrame) -> DataFrame:
    """One row for a whole run: jobs, jobs that are not ok, and ``flagged`` when there are any.

    ``status`` is what ``partial_failure_status`` returns.
    """
    not_ok = F.count_distinct(F.when(F.col("job_state") != "ok", F.col("job")))
    return status.agg(
        F.count_distinct("job").alias("n_jobs"), not_ok.alias("n_not_ok"), (not_ok > 0).alias("flagged")
    )


def failed_folders(export_files: DataFrame) -> DataFrame:
    """Folders whose exports cannot be read; every audit output leaves them out.

    Written once, so that the planner knows how few they are: rows that are
    joined to them then stay where they are, instead of moving to one task a folder.
    """
    return write_once(folder_status(export_files).where(F.col("state") == "failed").select("folder"), "failed-folders")


def file_snapshot(files: DataFrame) -> DataFrame:
    """Identity of each file at one moment: path, size and modification time."""
    return files.select("path", "length", "modified_at")


def changed_files(before: DataFrame, after: DataFrame) -> DataFrame:
    """Files whose size or modification time differ between two snapshots, or that vanished."""
    b = file_snapshot(before).alias("b")
    a = file_snapshot(after).alias("a")
    return (
        b.join(a, "path", "left")
        .where(
            F.col("a.length").isNull()
            | (F.col("a.length") != F.col("b.length"))
            | (F.col("a.modified_at") != F.col("b.modified_at"))
        )
        .select(
            "path",
            F.col("b.length").alias("length_before"),
            F.col("a.length").alias("length_after"),
            F.col("b.modified_at").alias("modified_before"),
            F.col("a.modified_at").alias("modified_after"),
        )
    )


def guarded_read(listing: Callable[[], DataFrame], read: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``read`` makes of the files, written once; fails if a file changed meanwhile.

    ``listing`` lists the files anew each time: before the read, for it and after it.
    """
    before = write_once(file_snapshot(listing()), "listing")
    result = write_once(read(listing()), "guarded-read")
    guard_unchanged(before, listing())
    return result


class InputChangedError(RuntimeError):
    """An export file changed while it was being read."""


def guard_unchanged(before: DataFrame, after: DataFrame) -> DataFrame:
    """Raise ``InputChangedError`` when any file changed between the snapshots.

    Returns the (empty) change table otherwise, so callers can log it.
    """
    changes = changed_files(before, after)
    first = changes.select("path").limit(1).collect()
    if first:
        raise InputChangedError(f"export file changed during the read: {first[0]['path']}")
    return changes
