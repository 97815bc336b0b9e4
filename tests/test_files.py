"""File-level sources: formats, health, manifest, current Base, headers, block layouts, decoding.

File bytes and names below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from masteraudit.sources import files, workbook
from masteraudit.sources.files import InputChangedError

from tests.conftest import FILES_SCHEMA, SCOPE_SCHEMA, export_file, workbook_bytes

SHEET = (
    '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
    '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="D1" t="inlineStr"><is><t>OrBlk</t></is></c></row>'
    '<row r="2"><c r="A2"><v>102345678</v></c><c r="B2" t="s"><v>2</v></c></row>'
    "</sheetData></worksheet>"
)
SHARED = (
    '<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
    "<si><t>Customer</t></si><si><t>Name</t></si><si><r><t>Аль</t></r><r><t>фа</t></r></si></sst>"
)


def _files(spark, rows):
    return spark.createDataFrame(rows, FILES_SCHEMA)


def test_format_and_health(spark):
    zipped = workbook_bytes()
    no_xl = workbook_bytes({"word/document.xml": "<doc/>" + " " * 200})
    rows = [
        export_file(1, "exports/3801/Base_ok.xlsx", content=zipped),
        export_file(2, "exports/3801/BP_small.xlsx", content=b"PK\x03\x04"),
        export_file(3, "exports/3801/PY_old.xlsx", content=b"\xd0\xcf\x11\xe0" + b"\0" * 200),
        export_file(4, "exports/3801/ZY_html.xlsx", content=b" \r\n\t<html>" + b"x" * 200),
        export_file(5, "exports/3801/BP_text.xlsx", content=b"Customer;Partner\n" * 20),
        export_file(6, "exports/3801/PY_cut.xlsx", content=zipped[: len(zipped) // 2] + b"\0" * 100),
        export_file(7, "exports/3801/ZY_doc.xlsx", content=no_xl),
    ]
    df = _files(spark, rows)
    fmt = {r["file_id"]: r["format"] for r in files.file_format_class(df).collect()}
    assert fmt == {1: "xlsx_zip", 2: "xlsx_zip", 3: "xls_ole", 4: "html_or_xml", 5: "unknown", 6: "xlsx_zip", 7: "xlsx_zip"}
    status = {r["file_id"]: r["status"] for r in files.file_health(df).collect()}
    assert status == {1: "ok", 2: "too_small", 3: "legacy_xls", 4: "html_or_xml", 5: "unknown", 6: "bad_zip", 7: "not_workbook"}


def test_manifest_roles_and_latest_base(spark):
    rows = [
        export_file(1, "exports/3801/Base_3801_old.xlsx", modified=dt.datetime(2026, 10, 1)),
        export_file(2, "exports/3801/Base_3801_new.xlsx", modified=dt.datetime(2026, 12, 1)),
        export_file(3, "exports/3801/~$Base_3801_new.xlsx"),
        export_file(4, "exports/3801/.Base_hidden.xlsx"),
        export_file(5, "exports/3801/BP_PY_both.xlsx"),
        export_file(6, "exports/3801/bp_lower.xlsx"),
        export_file(7, "exports/3801/archive/Exception.xlsx"),
        export_file(8, "data/Exception.xlsx"),
        export_file(9, "exports/3801/notes.txt"),
        export_file(10, "exports/3802/Base_a.xlsx", modified=dt.datetime(2026, 12, 1)),
        export_file(11, "exports/3802/Base_b.xlsx", modified=dt.datetime(2026, 12, 1)),
    ]
    df = _files(spark, rows)
    manifest = {(r["file_id"], r["role"]) for r in files.export_manifest(df).collect()}
    assert manifest == {
        (1, "Base"), (2, "Base"), (5, "BP"), (5, "PY"), (7, "Exception"), (8, "Exception"), (10, "Base"), (11, "Base"),
    }
    latest = {r["folder"]: (r["file_id"], r["n_base_files"]) for r in files.latest_base_file(df).collect()}
    assert latest == {"3801": (2, 2), "3802": (10, 2)}


def test_landing_health_missing_roles_and_folders(spark):
    rows = [
        export_file(1, "exports/3801/Base_3801.xlsx"),
        export_file(2, "exports/3801/BP_3801.xlsx", content=b"tiny"),
        export_file(3, "exports/3801/PY_3801.xlsx"),
    ]
    scopes = spark.createDataFrame([("3801_3899", "3801", 0), ("3801_3899", "3899", 1)], SCOPE_SCHEMA)
    out = {(r["folder"], r["role"]): (r["path"], r["status"], r["n_role_files"]) for r in files.landing_health_audit(_files(spark, rows), scopes).collect()}
    assert out[("3801", "Base")] == ("exports/3801/Base_3801.xlsx", "ok", 1)
    assert out[("3801", "BP")][1] == "too_small"
    assert out[("3801", "ZY")] == (None, "missing_role", 0)
    assert out[("3899", "Base")] == (None, "missing_folder", 0)
    status = {r["folder"]: (r["state"], r["job_state"]) for r in files.partial_failure_status(_files(spark, rows), scopes).collect()}
    assert status == {"3801": ("failed", "failed"), "3899": ("no_base", "failed")}
    assert files.count_bad_files(files.landing_health_audit(_files(spark, rows), scopes)) == 1


def test_workbook_decode(spark):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/worksheets/sheet1.xml", SHEET)
        z.writestr("xl/sharedStrings.xml", SHARED)
    rows = [
        export_file(1, "exports/3801/Base_x.xlsx", content=buf.getvalue()),
        export_file(2, "exports/3801/BP_bad.xlsx", content=b"not a zip at all" * 10),
    ]
    df = _files(spark, rows).withColumn("role", F.when(F.col("file_id") == 1, "Base").otherwise("BP"))
    out = workbook.workbook_decode(df).orderBy("file_id", "row_no").collect()
    good = [(r["row_no"], list(r["cells"])) for r in out if r["file_id"] == 1]
    assert good == [(1, ["Customer", "Name", None, "OrBlk"]), (2, ["102345678", "Альфа"])]
    bad = [r for r in out if r["file_id"] == 2]
    assert len(bad) == 1 and "BP_bad.xlsx" in bad[0]["error"] and "role BP" in bad[0]["error"] and "folder 3801" in bad[0]["error"]
    hdr = workbook.decoded_header(workbook.workbook_decode(df)).first()
    assert list(hdr["header"]) == ["Customer", "Name", None, "OrBlk"]


def test_changed_input_guard(spark):
    before = _files(spark, [export_file(1, "exports/3801/Base_x.xlsx")])
    assert files.guard_unchanged(before, before).count() == 0
    after = before.withColumn("length", F.col("length") + 1)
    with pytest.raises(InputChangedError):
        files.guard_unchanged(before, after)
