"""Audit a landing folder of workbooks and write one report workbook per sales organisation.

Layout below the target folder, everything under ``run_date=D``:

``exceptions``             the approved exceptions, saved before any report
``bad_files``              files that cannot be read, with folder, role and status
``workbooks/<folder>.xlsx``  mismatches and bill-to suggestions on sheets of their own
``folders``                one row per folder: its state, files and report rows
``outcome``                one row: how many files are bad and folders failed, ``flagged`` if any is

A run replaces what an earlier one of the same date wrote.  A folder that has
failed since keeps its old workbook, but ``folders`` counts no rows for it.
"""

from __future__ import annotations

import datetime as dt
import io
import logging
import re
import uuid
import zipfile
from collections.abc import Iterator
from itertools import groupby
from xml.etree import ElementTree
from xml.sax.saxutils import escape, quoteattr

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from masteraudit.functions import export_value
from masteraudit.operators.suggest import status_rank
from masteraudit.plans.reports import BILL_TO_SHEET, MISMATCH_SHEET
from masteraudit.plans.workbooks import StoredAudit, WorkbookStore
from masteraudit.session import new_work_dir, write_once
from masteraudit.sources import files
from masteraudit.sources.landing import landing_files

SHEETS = (("Mismatches", MISMATCH_SHEET), ("Bill-to suggestions", BILL_TO_SHEET))
# The most rows that a sheet can hold; what is left goes on to another sheet of the same name and a number.
SHEET_ROWS = 1_048_576

SPREADSHEET = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
OFFICE = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE = "http://schemas.openxmlformats.org/package/2006"
# Characters that XML cannot hold; workbooks write them as _xHHHH_.
NOT_XML = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f￾￿]")

logger = logging.getLogger(__name__)


def _row_xml(cells: list[str | None]) -> str:
    texts = (escape(NOT_XML.sub(lambda m: f"_x{ord(m.group()):04X}_", c or "")) for c in cells)
    return "<row>" + "".join(f'<c t="inlineStr"><is><t xml:space="preserve">{t}</t></is></c>' for t in texts) + "</row>"


def write_workbook(target: io.RawIOBase, lines: Iterator[tuple[int, list[str | None]]]) -> None:
    """Write ``(sheet, cells)`` lines, ordered by sheet, as they come; each sheet starts with its headers."""
    titles: list[str] = []
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as book:
        for number, rows in groupby(lines, key=lambda line: line[0]):
            title, layout = SHEETS[number]
            more, part = next(rows, None), 0
            while part == 0 or more is not None:
                part += 1
                titles.append(title if part == 1 else f"{title} {part}")
                with book.open(f"xl/worksheets/sheet{len(titles)}.xml", "w", force_zip64=True) as sheet:
                    sheet.write(f'<worksheet xmlns="{SPREADSHEET}"><sheetData>'.encode())
                    sheet.write(_row_xml([header for header, _ in layout]).encode())
                    written = 1
                    while more is not None and written < SHEET_ROWS:
                        if more[1] is not None:
                            sheet.write(_row_xml(more[1]).encode("utf-8", "replace"))
                            written += 1
                        more = next(rows, None)
                    sheet.write(b"</sheetData></worksheet>")
        numbers = range(1, len(titles) + 1)
        names = "".join(f'<sheet name={quoteattr(t)} sheetId="{n}" r:id="rId{n}"/>' for n, t in zip(numbers, titles))
        links = "".join(f'<Relationship Id="rId{n}" Type="{OFFICE}/worksheet" Target="worksheets/sheet{n}.xml"/>' for n in numbers)
        kind = "application/vnd.openxmlformats-officedocument.spreadsheetml"
        kinds = "".join(f'<Override PartName="/xl/worksheets/sheet{n}.xml" ContentType="{kind}.worksheet+xml"/>' for n in numbers)
        parts = {
            "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET}" xmlns:r="{OFFICE}"><sheets>{names}</sheets></workbook>',
            "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{PACKAGE}/relationships">{links}</Relationships>',
            "_rels/.rels": f'<Relationships xmlns="{PACKAGE}/relationships">'
            f'<Relationship Id="rId1" Type="{OFFICE}/officeDocument" Target="xl/workbook.xml"/></Relationships>',
            "[Content_Types].xml": f'<Types xmlns="{PACKAGE}/content-types"><Default Extension="xml" ContentType="application/xml"/>'
            '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            f'<Override PartName="/xl/workbook.xml" ContentType="{kind}.sheet.main+xml"/>{kinds}</Types>',
        }
        for name, text in parts.items():
            book.writestr(name, f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>{text}')


def rows_by_sheet(content: bytes) -> list[int]:
    """Data rows of a report workbook for each of ``SHEETS``, over all its parts."""
    counts = [0] * len(SHEETS)
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        titles = [s.get("name") for s in ElementTree.fromstring(book.read("xl/workbook.xml")).iter(f"{{{SPREADSHEET}}}sheet")]
        for number, title in enumerate(titles, 1):
            with book.open(f"xl/worksheets/sheet{number}.xml") as sheet:
                rows = -1
                for _, row in ElementTree.iterparse(sheet):
                    if row.tag == f"{{{SPREADSHEET}}}row":
                        rows += 1
                        row.clear()
            counts[next(i for i, (name, _) in enumerate(SHEETS) if title.startswith(name))] += rows
    return counts


def report_lines(audit: StoredAudit, readable: DataFrame) -> DataFrame:
    """``folder``, ``sheet``, ``place`` in reading order and ``cells``; a line without cells opens every sheet."""
    mismatches = audit.mismatches.withColumn("place", F.array("comment_md_analyst", "customer", "bp", "py", "zy"))
    ranked = F.array("tax_id", "customer", status_rank("bp_status").cast("string"), "bp_customer")
    suggestions = audit.suggestion_report.withColumn("place", ranked)
    opening = readable.select("folder", F.explode(F.array(F.lit(0), F.lit(1))).alias("sheet"), F.array().cast("array<string>").alias("place"))
    lines = opening.withColumn("cells", F.lit(None).cast("array<string>"))
    by_folder = (mismatches, suggestions.withColumn("folder", F.col("so")))
    for sheet, (rows, (_, layout)) in enumerate(zip(by_folder, SHEETS)):
        cells = F.array(*[export_value(column) for _, column in layout]).alias("cells")
        lines = lines.unionByName(rows.select("folder", F.lit(sheet).alias("sheet"), "place", cells))
    return lines


def write_workbooks(lines: DataFrame, target: str) -> None:
    """One workbook per folder below ``target``, written row by row in the task that has the folder's lines."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = FileSystem.from_uri(target)
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        for folder, some in groupby(rows, key=lambda row: row.folder):
            # Renamed when whole, so that a task that is stopped or runs twice leaves no broken workbook.
            unfinished = f"{root}/.{folder}-{uuid.uuid4().hex}"
            with system.open_output_stream(unfinished) as stream:
                write_workbook(stream, ((row.sheet, None if row.cells is None else list(row.cells)) for row in some))
            system.move(unfinished, f"{root}/{folder}.xlsx")
            yield pd.DataFrame({"folder": [folder]})

    FileSystem.from_uri(target)[0].create_dir(FileSystem.from_uri(target)[1], recursive=True)
    ordered = lines.repartition("folder").sortWithinPartitions("folder", "sheet", "place", "cells")
    ordered.mapInPandas(run, "folder string").write.format("noop").mode("overwrite").save()


def run_landing_folder(
    spark: SparkSession, source: str, target: str, run_date: dt.date, store: WorkbookStore | None = None
) -> DataFrame:
    """Audit every folder below ``source`` on its own; returns the ``folders`` table of this run.

    ``target`` is the address of a shared folder.  With the ``store`` of an
    earlier run only new and changed workbooks are decoded.  A file that
    changes while it is read fails its folder.
    """
    root = f"{target.rstrip('/')}/run_date={run_date}"
    store = store or WorkbookStore.create(spark, new_work_dir(spark, "workbook-store"))
    store.refresh(lambda: landing_files(spark, source))
    audit = StoredAudit(store)
    write = {"mode": "overwrite"}
    audit.exceptions.write.parquet(f"{root}/exceptions", **write)
    audit.exceptions = spark.read.parquet(f"{root}/exceptions")

    listing = landing_files(spark, source)
    roles = files.role_files(listing, files.ANY_FOLDER_BUT_DATA)
    health = files.file_health(roles).where(F.col("status") != files.STATUS_OK).select("folder", "role", "path", "status")
    changed = audit.unreadable.where(F.col("role") != files.EXCEPTION_ROLE)
    health.unionByName(changed).dropDuplicates(["folder", "role", "path"]).write.parquet(f"{root}/bad_files", **write)
    bad = spark.read.parquet(f"{root}/bad_files")

    readable = audit.folder_status.where(F.col("state") == "ok").select("folder")
    audit.checked = write_once(audit.checked, "checked")
    write_workbooks(report_lines(audit, readable), f"{root}/workbooks")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(path.rsplit("/", 1)[-1].removesuffix(".xlsx"), *rows_by_sheet(content)) for path, content in zip(batch["path"], batch["content"])]
            yield pd.DataFrame(rows, columns=["folder", "n_mismatches", "n_suggestions"])

    books = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(f"{root}/workbooks").select("path", "content")
    counts = books.mapInPandas(count, "folder string, n_mismatches bigint, n_suggestions bigint").join(readable, "folder", "left_semi")
    all_files = listing.where(~F.col("folder").isin("data", "")).groupBy("folder").agg(F.count("*").alias("n_files"))
    n_bad = bad.groupBy("folder").agg(F.count_distinct("path").alias("n_bad"))
    none = F.lit(0).cast("bigint")
    folders = all_files.join(audit.folder_status, "folder", "left").join(n_bad, "folder", "left").join(counts, "folder", "left")
    folders.select(
        "folder",
        F.coalesce("state", F.lit("no_base")).alias("state"),
        "n_files",
        *[F.coalesce(c, none).alias(c) for c in ("n_bad", "n_mismatches", "n_suggestions")],
    ).write.parquet(f"{root}/folders", **write)
    done = spark.read.parquet(f"{root}/folders")
    n_bad, n_failed = F.coalesce(F.sum("n_bad"), none), F.count_if(F.col("state") == "failed")
    outcome = done.agg(n_bad.alias("n_bad_files"), n_failed.alias("n_failed"), ((n_bad > 0) | (n_failed > 0)).alias("flagged"))
    outcome.write.parquet(f"{root}/outcome", **write)
    result = spark.read.parquet(f"{root}/outcome").first()
    if result.flagged:
        logger.warning("%d files are bad and %d folders failed; see %s/bad_files", result.n_bad_files, result.n_failed, root)
    return done
