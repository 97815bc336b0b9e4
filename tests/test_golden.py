"""A hand-built audit covering every verdict, every candidate status and pair versus single scope.

All rows are made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from masteraudit.operators.ordering import mismatch_report_order
from masteraudit.plans.audit import Audit
from masteraudit.rules import VERDICT_LABELS

from tests.conftest import export_file, make_tables

BASE_HEADER = ["SOrg#", "Customer", "Name", "Tax Number 1", "CGrp", "OrBlk", "OrBlk2"]

# folder, customer, name, tax_id, cgrp, block1, block2, BP, PY, ZY (lists of partners)
ROWS = [
    ("3801", "0000000100", "Alpha", "7701", "A", "M", "M", ["100"], ["100"], ["100"]),
    ("3801", "100.0", "Альфа", "9999", "A", "", "", [], [], []),
    ("3801", "101", "Shop 1", "7701", "A", "", "", ["100"], ["100"], ["100"]),
    ("3801", "102", "Shop 2", "7701", "A", "", "", ["102"], ["102"], ["102"]),
    ("3801", "103", "Shop 3", "7701", "A", "", "", ["100"], ["101"], ["100"]),
    ("3801", "104", "Shop 4", "7702", "A", "", "", ["100"], ["100"], []),
    ("3801", "105", "Shop 5", "7702", "A", "", "", ["999"], ["999"], ["999"]),
    ("3801", "106", "Shop 6", "", "A", "", "", [], [], []),
    ("3801", "107", "Payer 2", "7701", "A", "M", "", ["100"], ["100"], ["100"]),
    ("3801", "108", "Shop 8", "7701", "A", "", "", ["101"], ["101"], ["101"]),
    ("3801", "109", "Payer 3", "7701", "A", "M", "S", [], [], []),
    ("3801", "110", "Contest Ltd", "7703", "A", "", "", [], [], []),
    ("3801", "111", "Shop 11", "7704", "A", "", "", [], [], []),
    ("3801", "112", "Shop 12", "7701", "A", "", "", ["100", "112"], ["112"], ["112"]),
    ("3801", "113", "Shop 13", "7705", "z", "", "", [], [], []),
    ("3801", "114", "Shop 14", "771111111111", "A", "", "", [], [], []),
    # 3803 arrives with its two block columns exchanged.
    ("3803", "100", "Alpha East", "8801", "A", "", "M", ["100"], ["100"], ["100"]),
    ("3803", "200", "Shop 20", "7701", "A", "", "", ["100"], ["100"], ["100"]),
    ("3803", "201", "Shop 21", "7701", "A", "", "", ["201"], ["201"], ["201"]),
]


@pytest.fixture(scope="module")
def golden(spark):
    file_ids = {"3801": {"Base": 1, "BP": 2, "PY": 3, "ZY": 4}, "3803": {"Base": 5, "BP": 6, "PY": 7, "ZY": 8}}
    files = [export_file(9, "data/Exception.xlsx", ["SO", "Customer", "Comment OM"])]
    for folder, roles in file_ids.items():
        for role, fid in roles.items():
            header = BASE_HEADER if role == "Base" else ["KUNNR", "KTONR"]
            files.append(export_file(fid, f"exports/{folder}/{role}_{folder}.xlsx", header))
    base, links = [], []
    for i, (folder, cust, name, tax, cgrp, b1, b2, bp, py, zy) in enumerate(ROWS):
        base.append((file_ids[folder]["Base"], folder, i + 2, folder, cust, name, tax, cgrp, None, None, None, None, b1, b2))
        for role, partners in (("BP", bp), ("PY", py), ("ZY", zy)):
            for p in partners:
                links.append((file_ids[folder][role], folder, role, cust.zfill(10), p))
    exceptions = [(9, 2, "3801", "0111", "approved")]
    scopes = [("3801_3803", "3801", 0), ("3801_3803", "3803", 1)]
    return make_tables(spark, files, base, links, exceptions, scopes)


def _label_code(label):
    return {v: k for k, v in VERDICT_LABELS.items()}.get(label, "")


def test_mismatches_in_report_order(golden):
    audit = Audit(golden)
    ordered = mismatch_report_order(audit.mismatches).orderBy("folder", "seq").collect()
    got = [(r["folder"], r["customer"], _label_code(r["comment_md_analyst"])) for r in ordered]
    assert got == [
        ("3801", "106", "V4"),
        ("3801", "107", "V5"),
        ("3801", "108", "V6"),
        ("3801", "103", "V1"),
        ("3801", "112", "V1"),
        ("3801", "104", "V2"),
        ("3801", "105", "V3"),
        ("3803", "100", "V3"),
    ]


def test_report_columns_and_blanks(golden):
    rows = {r["customer"]: r for r in Audit(golden).mismatches.where(F.col("folder") == "3801").collect()}
    assert rows["105"]["bp"] == "999" and rows["105"]["bp_name"] == ""
    assert rows["106"]["bp"] == "" and rows["106"]["check_roles"] == "TRUE"
    assert rows["104"]["zy"] == "" and rows["104"]["check_tax"] == "FALSE"
    assert all(r["comment_om"] == "" and r["so"] == "3801" for r in rows.values())


def test_survivor_takes_first_row_and_cyrillic_name(golden):
    c = Audit(golden).customers.where((F.col("folder") == "3801") & (F.col("customer") == "100")).first()
    assert (c["name"], c["tax_id"], c["block1"], c["n_rows"]) == ("Альфа", "7701", "M", 2)


def test_suggestions_with_statuses(golden):
    rows = Audit(golden).suggestion_report.collect()
    got = sorted((r["customer"], r["bp_customer"], r["bp_status"]) for r in rows)
    assert got == sorted(
        (c, cand, status)
        for c in ("102", "112")
        for cand, status in (("100", "active"), ("109", "block"), ("107", "Ошибка для OB"))
    )
    assert all(r["so"] == "3801" and r["bp_now"] == r["customer"] and r["check_cust_bp"] == "TRUE" for r in rows)


def test_single_scope_changes_master(golden):
    single = Audit.single(golden).checked
    verdicts = {(r["folder"], r["customer"], r["bp"]): r["verdict"] for r in single.collect()}
    assert verdicts[("3803", "100", "100")] == ""
    assert verdicts[("3803", "200", "100")] == "V3"


def test_fanout_law(golden):
    audit = Audit(golden)
    chain = audit.chain.groupBy("customer", "folder").count().collect()
    counts = {(r["folder"], r["customer"]): r["count"] for r in chain}
    assert counts[("3801", "112")] == 2
    assert counts[("3801", "106")] == 1
    assert ("3801", "111") not in counts


def test_report_sheets(golden):
    from masteraudit.plans.reports import BILL_TO_SHEET, MISMATCH_SHEET, bill_to_sheet, mismatch_sheet

    audit = Audit(golden)
    sheet = mismatch_sheet(audit.mismatches)
    assert sheet.columns == ["job", "folder", *[h for h, _ in MISMATCH_SHEET]]
    assert len(MISMATCH_SHEET) == 33 and len(BILL_TO_SHEET) == 22
    row = sheet.where(F.col("Customer") == "105").first()
    assert (row["SO"], row["BP"], row["Comment MD Analyst"], row["Комментарий OM"]) == (
        "3801", "999", VERDICT_LABELS["V3"], ""
    )
    bt = bill_to_sheet(audit.suggestion_report)
    assert bt.columns == ["job", "folder", *[h for h, _ in BILL_TO_SHEET]]
    assert bt.count() == 6
