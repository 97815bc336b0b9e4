"""A landing folder of real files: listed with hidden and empty ones, audited, and reported in workbooks.  All files are made up."""

from __future__ import annotations

import datetime as dt
import io
import os

from masteraudit.plans import landing
from masteraudit.plans.reports import BILL_TO_SHEET, MISMATCH_SHEET
from masteraudit.sources.landing import landing_files
from masteraudit.sources.workbook import decode_workbook
from tests.test_workbooks import HEADERS, sheet_bytes

DAY = dt.date(2026, 12, 2)


def workbook(kind: str, rows: list[list[str]]) -> bytes:
    return sheet_bytes([(i, row) for i, row in enumerate([HEADERS[kind], *rows], 1)])


def base(folder: str, *customers: tuple[str, str, str]) -> bytes:
    return workbook("Base", [[folder, number, f"Firm {number}", tax, "", "", "", "", "", block, ""] for number, tax, block in customers])


def put(root, path: str, content: bytes, time: int = 1_700_000_000) -> None:
    target = root / path
    target.parent.mkdir(parents=True, exist_ok=True)
    target.write_bytes(content)
    os.utime(target, (time, time))


def exports(root) -> None:
    put(root, "exports/4001/Base_4001.xlsx", base("4001", ("1000001", "77", "M"), ("1000002", "77", ""), ("1000003", "78", "")))
    put(root, "exports/4001/BP 4001 [new].xlsx", workbook("partner", [["1000003", "1000001"]]))
    put(root, "exports/4001/.hidden.xlsx", b"x")
    put(root, "exports/4001/archive/empty.txt", b"")
    put(root, "exports/4002/Base_4002.xlsx", base("4002", ("1000009", "90", "")))
    put(root, "exports/4002/~$Base_4002.xlsx", b"lock")
    put(root, "data/Exception.xlsx", workbook("Exception", [["4001", "1", "approved"]]))


def test_every_file_is_listed_with_its_own_size_and_time(spark, tmp_path):
    exports(tmp_path)
    listed = {r.path: r for r in landing_files(spark, f"file:{tmp_path}").collect()}
    assert {p: (r.folder, r.file_name, r.length) for p, r in listed.items()} == {
        str(f.relative_to(tmp_path)): (f.relative_to(tmp_path).parts[:-1][:2][-1], f.name, f.stat().st_size) for f in tmp_path.rglob("*") if f.is_file()
    }
    assert listed["exports/4001/.hidden.xlsx"].content is None and bytes(listed["exports/4002/~$Base_4002.xlsx"].content) == b"lock"
    assert {r.modified_at for r in listed.values()} == {dt.datetime.fromtimestamp(1_700_000_000)}
    assert len({r.file_id for r in listed.values()}) == len(listed)


def test_each_folder_gets_a_workbook_and_a_changing_file_fails_its_folder(spark, tmp_path, monkeypatch):
    source, target = tmp_path / "landing", tmp_path / "reports"
    exports(source)
    put(source, "exports/4003/PY_4003.xlsx", b"PK broken " * 20)
    first = {tuple(r) for r in landing.run_landing_folder(spark, f"file:{source}", f"file:{target}", DAY).collect()}
    assert {r[:4] for r in first} == {("4001", "ok", 4, 0), ("4002", "ok", 2, 0), ("4003", "failed", 1, 1)}
    run = target / f"run_date={DAY}"
    assert {f.name for f in (run / "workbooks").iterdir() if not f.name.startswith(".")} == {"4001.xlsx", "4002.xlsx"}
    rows = list(decode_workbook((run / "workbooks/4001.xlsx").read_bytes()))
    assert rows[0][1] == [header for header, _ in MISMATCH_SHEET]
    found = [(cells[31], cells[1]) for _, cells in rows[1:]]  # by verdict, then customer
    assert found == sorted(found) and {customer for _, customer in found} == {"1000001", "1000002", "1000003"}
    assert next(r[4] for r in first if r[0] == "4001") == 3
    assert tuple(spark.read.parquet(f"file:{run}/outcome").first()) == (1, 1, True)

    looks = []

    def replacing(*args):
        looks.append(1)
        if len(looks) == 3:  # after the listing and the first scan of the content
            put(source, "exports/4002/Base_4002.xlsx", base("4002", ("1000008", "91", "")), time=1_700_000_100)
        return landing_files(*args)

    monkeypatch.setattr(landing, "landing_files", replacing)
    second = {r.folder: r for r in landing.run_landing_folder(spark, f"file:{source}", f"file:{target}", DAY).collect()}
    assert tuple(second["4001"]) in first
    assert second["4002"].state == "failed" and second["4002"].n_mismatches == 0


def test_a_sheet_that_is_full_goes_on_in_another(monkeypatch):
    monkeypatch.setattr(landing, "SHEET_ROWS", 4)
    book = io.BytesIO()
    lines = [(0, None), *[(0, [f"\x01<{i}>"] * len(MISMATCH_SHEET)) for i in range(7)], (1, None)]
    landing.write_workbook(book, iter(lines))
    assert landing.rows_by_sheet(book.getvalue()) == [7, 0]
    assert [r[1][0] for r in decode_workbook(book.getvalue())] == ["SO", "_x0001_<0>", "_x0001_<1>", "_x0001_<2>"]
    assert len(BILL_TO_SHEET) == 22
