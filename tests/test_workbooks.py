"""Real workbooks: decoding, the stored tables and the audit that reads them."""

from __future__ import annotations

import datetime as dt
import io
import zipfile
from xml.sax.saxutils import escape

import pytest
from pyspark.sql import functions as F

from masteraudit.plans.audit import Audit
from masteraudit.plans.workbooks import StoredAudit, WorkbookStore, publish_workbook_audit
from masteraudit.session import new_work_dir
from masteraudit.sources.files import InputChangedError, guarded_read
from masteraudit.sources.tables import ExportTables
from masteraudit.sources.workbook import decode_workbook, plain_number

FILES = "file_id bigint, path string, folder string, file_name string, length bigint, modified_at timestamp, content binary"
HEADERS = {
    "Base": ["VKORG", "KUNNR", "NAME1", "STCD", "CGrp", "Group4", "Search Term 2", "SDst", "A7", "OrBlk", "OrBlk"],
    "partner": ["Sold-to party", "KUNN2"],
    "Exception": ["SO", "customer ", "Комментарий"],
}


def sheet_bytes(rows) -> bytes:
    """A workbook with these rows as inline text, made up for the tests; null cells are left out."""

    def cell(i: int, n: int, text: str | None) -> str:
        if text is None:
            return ""
        return f'<c r="{chr(65 + i)}{n}" t="inlineStr"><is><t xml:space="preserve">{escape(text)}</t></is></c>'

    lines = [f'<row r="{n}">{"".join(cell(i, n, x) for i, x in enumerate(row))}</row>' for n, row in rows]
    space = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as book:
        book.writestr("xl/worksheets/sheet1.xml", f"<worksheet {space}><sheetData>{''.join(lines)}</sheetData></worksheet>")
    return buffer.getvalue()


def as_workbooks(tables: ExportTables) -> list[tuple]:
    """The export files with their table rows inside; files that are no workbooks stay as they are."""
    rows: dict[tuple[int, str], list] = {}
    for r in tables.base_rows.orderBy("file_id", "row_no").dropDuplicates(["file_id", "row_no"]).collect():
        rows.setdefault(r.file_id, []).append((r.row_no, list(r[3:])))
    for r in tables.partner_links.collect():
        found = rows.setdefault(r.file_id, [])
        found.append((len(found) + 2, [r.customer, r.partner]))
    for r in tables.exception_rows.dropDuplicates(["file_id", "row_no"]).collect():
        rows.setdefault(r.file_id, []).append((r.row_no, [r.so, r.customer, r.comment_om]))
    out = []
    for f in tables.export_files.where(F.col("folder").rlike("^(38[0-9]{2}|data)$")).collect():
        content = bytes(f.content)
        if f.header is not None:
            kind = "Base" if "Base" in f.file_name else "Exception" if "Exception" in f.file_name else "partner"
            content = sheet_bytes([(1, HEADERS[kind]), *sorted(rows.get(f.file_id, []), key=lambda x: x[0])])
        out.append((f.file_id, f.path, f.folder, f.file_name, len(content), f.modified_at, bytearray(content)))
    return out


def test_workbook_audit_equals_the_audit_of_the_same_rows(spark, data_dir):
    tables = ExportTables.read_parquet(spark, f"{data_dir}/sf0.001")
    files = as_workbooks(tables)
    store = WorkbookStore.create(spark, new_work_dir(spark, "store"))
    store.refresh(lambda: spark.createDataFrame(files, FILES))
    root = new_work_dir(spark, "reports")
    publish_workbook_audit(StoredAudit(store), root)
    expected = Audit.single(tables)
    for name, report in (("mismatches", expected.mismatches), ("suggestions", expected.suggestion_report)):
        found = spark.read.parquet(f"{root}/{name}")
        assert found.count() > 0
        assert sorted(map(tuple, found.select(report.columns).collect())) == sorted(map(tuple, report.collect())), name
    failed = expected.failed.count()
    assert tuple(spark.read.parquet(f"{root}/outcome").first()) == (failed, failed > 0)


def _file(file_id: int, path: str, rows, day: int) -> tuple:
    content = sheet_bytes([(i + 1, r) for i, r in enumerate(rows)])
    _, folder, name = path.split("/")
    return (file_id, path, folder, name, len(content), dt.datetime(2026, 12, day), bytearray(content))


def _log(store: WorkbookStore) -> dict:
    return {(r.file_id, r.role): (r.status, r.n_rows, r.n_blank, r.n_keys, r.load) for r in store.log().collect()}


def test_refresh_reads_only_new_files_and_drops_replaced_ones(spark):
    first = _file(1, "exports/4001/Base_a.xlsx", [["Customer"], ["5"], ["05"], [""]], 1)
    links = _file(2, "exports/4001/BP_a.xlsx", [["KUNNR", "BP"], ["5", "7"], ["5", " "]], 1)
    newer = _file(3, "exports/4001/Base_b.xlsx", [["Customer"], ["6"]], 2)
    store = WorkbookStore.create(spark, new_work_dir(spark, "store"))
    store.refresh(lambda: spark.createDataFrame([first, links], FILES))
    before = _log(store)
    assert before[1, "Base"][:4] == ("ok", 3, 1, 1) and before[2, "BP"][:4] == ("ok", 2, 1, 1)
    store.refresh(lambda: spark.createDataFrame([first, links, newer], FILES))
    after = _log(store)
    assert after.keys() == {(2, "BP"), (3, "Base")}
    assert after[2, "BP"] == before[2, "BP"]
    assert [r.customer for r in store.rows("base").collect()] == ["6"]
    store.refresh(lambda: spark.createDataFrame([], FILES))
    assert _log(store) == {} and store.rows("links").count() == 0


def test_a_file_that_changes_while_read_brings_no_rows_until_it_is_still(spark):
    old, new = (_file(1, "exports/4001/Base_a.xlsx", [["Customer"], ["5"]], day) for day in (1, 2))
    looks = iter([old, old, new])
    store = WorkbookStore.create(spark, new_work_dir(spark, "store"))
    store.refresh(lambda: spark.createDataFrame([next(looks)], FILES))
    assert _log(store)[1, "Base"][:4] == ("changed", 0, 0, 0) and store.rows("base").count() == 0
    assert StoredAudit(store).failed.count() == 1
    store.refresh(lambda: spark.createDataFrame([new], FILES))
    assert _log(store)[1, "Base"][:4] == ("ok", 1, 0, 1)


def test_guarded_read_fails_when_a_file_changes_meanwhile(spark):
    old, new = (_file(1, "exports/4001/Base_a.xlsx", [["Customer"]], day) for day in (1, 2))
    looks = iter([old, old, new])
    with pytest.raises(InputChangedError):
        guarded_read(lambda: spark.createDataFrame([next(looks)], FILES), lambda files: files.select("file_id"))
    assert guarded_read(lambda: spark.createDataFrame([old], FILES), lambda files: files.select("file_id")).count() == 1


def test_cells_as_text():
    sheet = (
        '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData><row>'
        '<c><v>1.02345678E8</v></c><c t="inlineStr"><is><r><t>a</t></r><r><t xml:space="preserve"> b</t></r>'
        '<rPh sb="0" eb="1"><t>hint</t></rPh></is></c><c r="D1" t="e"><v>#N/A</v></c><c t="str"><v>1E2</v></c></row></sheetData></worksheet>'
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as book:
        book.writestr("xl/worksheets/sheet1.xml", sheet)
    assert list(decode_workbook(buffer.getvalue())) == [(1, ["102345678", "a b", None, "#N/A", "1E2"])]
    assert [plain_number(x) for x in ("7.0", "0.5", "1e999999", "x")] == ["7", "0.5", "1e999999", "x"]
