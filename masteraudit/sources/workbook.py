"""Decode spreadsheet exports on the executors.

Workbooks are zip archives of XML parts and are not splittable, so each file
is decoded by one task, in parallel across files, with ``mapInPandas``.  The
first worksheet becomes one row per spreadsheet row: its 1-based row number
and its cells as text (shared and inline text as it stands, numbers as plain
digits; skipped columns are kept as nulls).  A file that cannot be decoded gives one row with an error
that names its path, role and folder.
"""

from __future__ import annotations

import io
import re
import zipfile
import zlib
from collections.abc import Iterator
from decimal import Decimal, InvalidOperation
from itertools import islice
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DECODED_SCHEMA = "file_id bigint, folder string, role string, path string, row_no bigint, cells array<string>, error string"

_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"
# Spreadsheet numbers have at most 309 digits before the decimal point.
_LONGEST_NUMBER = 309
# Spreadsheet rows handed on at once.
_ROWS_AT_ONCE = 20_000
_CELL_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(node: ElementTree.Element | None) -> str:
    """The text of a string item, its formatting runs joined; pronunciation hints are no text."""
    if node is None:
        return ""
    parts = [*node.findall(f"{_NS}t"), *node.findall(f"{_NS}r/{_NS}t")]
    return "".join(t.text or "" for t in parts)


def plain_number(text: str) -> str:
    """A stored number without exponent or needless decimals; other text unchanged."""
    try:
        number = Decimal(text)
    except InvalidOperation:
        return text
    if not number.is_finite() or abs(number.adjusted()) > _LONGEST_NUMBER:
        return text
    return str(int(number)) if number == number.to_integral_value() else format(number, "f")


def _shared_strings(archive: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in archive.namelist():
        return []
    root = ElementTree.fromstring(archive.read("xl/sharedStrings.xml"))
    return [_text_of(si) for si in root.iter(f"{_NS}si")]


def _first_sheet(archive: zipfile.ZipFile) -> str:
    names = archive.namelist()
    try:
        book = ElementTree.fromstring(archive.read("xl/workbook.xml"))
        rels = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
        sheet = next(book.iter(f"{_NS}sheet"))
        rid = sheet.get(f"{_REL_NS}id")
        target = next(r.get("Target") for r in rels.iter(f"{_PKG_REL_NS}Relationship") if r.get("Id") == rid)
        path = target.lstrip("/") if target.startswith("/") else f"xl/{target}"
        if path in names:
            return path
    except (KeyError, StopIteration, ElementTree.ParseError):
        pass
    sheets = sorted(n for n in names if n.startswith("xl/worksheets/") and n.endswith(".xml"))
    if not sheets:
        raise ValueError("no worksheet in the archive")
    return sheets[0]


def decode_workbook(content: bytes) -> Iterator[tuple[int, list[str | None]]]:
    """Rows of the first worksheet as (row number, cells); cells keep column positions."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        shared = _shared_strings(archive)
        with archive.open(_first_sheet(archive)) as sheet:
            row_no = 0
            for _, row in ElementTree.iterparse(sheet):
                if row.tag != f"{_NS}row":
                    continue
                row_no = int(row.get("r") or row_no + 1)
                cells: dict[int, str | None] = {}
                col = -1
                for c in row.iter(f"{_NS}c"):
                    ref = _CELL_REF.match(c.get("r") or "")
                    col = _column_index(ref.group(1)) if ref else col + 1
                    kind = c.get("t")
                    v = c.find(f"{_NS}v")
                    if kind == "inlineStr":
                        value = _text_of(c.find(f"{_NS}is"))
                    elif v is None or v.text is None:
                        value = None
                    elif kind == "s":
                        value = shared[int(v.text)]
                    elif kind in (None, "n"):
                        value = plain_number(v.text)
                    else:
                        value = v.text
                    cells[col] = value
                if cells:
                    width = max(cells) + 1
                    yield row_no, [cells.get(j) for j in range(width)]
                row.clear()


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["file_id", "folder", "role", "path", "row_no", "cells", "error"]
    for batch in batches:
        for rec in batch.itertuples(index=False):
            file = (rec.file_id, rec.folder, rec.role, rec.path)
            try:
                rows = decode_workbook(rec.content)
                while part := [(*file, row_no, cells, None) for row_no, cells in islice(rows, _ROWS_AT_ONCE)]:
                    yield pd.DataFrame(part, columns=columns).astype({"row_no": "Int64"})
            except (zipfile.BadZipFile, ElementTree.ParseError, zlib.error, LookupError, ValueError, OSError, EOFError) as exc:
                error = f"cannot decode {rec.path} (role {rec.role}, folder {rec.folder}): {exc}"
                yield pd.DataFrame([(*file, None, None, error)], columns=columns).astype({"row_no": "Int64"})


def workbook_decode(files: DataFrame) -> DataFrame:
    """Decode (file_id, folder, role, path, content) rows into spreadsheet rows.

    Files are spread over tasks first, so large workbooks decode in parallel.
    """
    spread = files.select("file_id", "folder", "role", "path", "content").repartition("file_id")
    return spread.mapInPandas(_decode_batches, DECODED_SCHEMA)


def decoded_header(decoded: DataFrame) -> DataFrame:
    """The header row (the first spreadsheet row) of each decoded file."""
    rows = decoded.where(F.col("error").isNull())
    first = rows.groupBy("file_id").agg(F.min("row_no").alias("row_no"))
    return rows.join(first, ["file_id", "row_no"]).select("file_id", F.col("cells").alias("header"))
