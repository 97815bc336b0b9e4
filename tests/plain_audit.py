"""A plain pandas/Python version of the audit, written straight from its rules.

It runs on one machine, row by row, and exists only to check the Spark jobs
on small tables: every function here recomputes a result the library
computes with DataFrame operations.
"""

from __future__ import annotations

import io
import re
import zipfile
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
from itertools import product

import pandas as pd

ODD_SPACE = re.compile("[\u00a0\u2000-\u200b\ufeff]+")
SCI = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)[eE][+-]?[0-9]+")
NULL_EXACT = {"nan", "None", "none", "<NA>"}
BLACKLIST = ("sampling", "сэмплинг", "самплинг", "семплинг", "dummy", "дамми", "внутреннее", "внп", "bf_", "test", "тест")
LABELS = {
    "V1": "Несоответствие BP-PY-ZY",
    "V2": "Несоответствие BP-PY-ZY; несоответствие ИНН Cust и BP",
    "V3": "Несоответствие ИНН Cust и BP",
    "V4": "BP помечен на удаление",
    "V5": "Bill-to прикреплён к другому Bill-to",
    "V6": "Ship-to прикреплён к BP без OB M",
}
CYR = re.compile("[А-Яа-яЁё]")


def clean(v):
    if v is None:
        return ""
    return ODD_SPACE.sub(" ", v).strip()


def py_id(v):
    if v is None:
        return ""
    s = clean(v)
    if s.lower() in ("nan", "none", "<na>", "nat"):
        return ""
    if "e" in s.lower():
        c = s.replace(" ", "")
        if SCI.fullmatch(c):
            try:
                d = Decimal(c)
                n = d.to_integral_value(rounding=ROUND_HALF_UP)
                if abs(d - n) < Decimal("0.000001") and len(str(abs(int(n)))) <= 38:
                    return str(int(n))
            except (InvalidOperation, OverflowError, ValueError):
                pass
    if s.endswith(".0"):
        s = s[:-2]
    return s


def py_key(v):
    s = py_id(v)
    if s and s.isascii() and s.isdigit():
        return s.lstrip("0") or "0"
    return s


def code(v):
    s = (v or "").strip().upper()
    return "" if s in ("NAN", "<NA>", "NONE") else s


def blank_nulls(v):
    return "" if v is None or v in NULL_EXACT else v


def zip_ok(content: bytes) -> str:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as z:
            names = z.namelist()
    except (zipfile.BadZipFile, OSError, ValueError, EOFError):
        return "bad_zip"
    return "ok" if any(n.startswith("xl/") for n in names) else "not_workbook"


def health(row) -> str:
    c = bytes(row["content"])
    head = c[:16]
    if row["length"] < 100:
        return "too_small"
    if head.startswith(b"\xd0\xcf\x11\xe0"):
        return "legacy_xls"
    if head.lstrip(b" \t\r\n\x0b\x0c").startswith(b"<"):
        return "html_or_xml"
    if not head.startswith(b"PK"):
        return "unknown"
    return zip_ok(c)


def role_files(files: pd.DataFrame) -> pd.DataFrame:
    out = []
    for _, r in files.iterrows():
        n = r["file_name"]
        if not re.fullmatch(r"38[0-9]{2}", r["folder"]) or not n.endswith(".xlsx") or n.startswith(("~$", ".")):
            continue
        for role in ("Base", "BP", "PY", "ZY"):
            if role in n:
                out.append({**r.to_dict(), "role": role})
    return pd.DataFrame(out)


def latest_base(rf: pd.DataFrame) -> dict:
    bases = rf[rf.role == "Base"].sort_values(["folder", "modified_at", "path"], ascending=[True, False, True])
    return {f: g.iloc[0]["file_id"] for f, g in bases.groupby("folder")}


def failed_folders(files: pd.DataFrame) -> set:
    rf = role_files(files)
    current = set(latest_base(rf).values())
    failed = set()
    for _, r in rf.iterrows():
        if (r["role"] != "Base" or r["file_id"] in current) and health(r) != "ok":
            failed.add(r["folder"])
    return failed


def base_ingest(files, base_rows) -> pd.DataFrame:
    rf = role_files(files)
    current = latest_base(rf)
    failed = failed_folders(files)
    rows = []
    for folder, fid in current.items():
        if folder in failed:
            continue
        part = base_rows[base_rows.file_id == fid]
        m1 = sum(code(v) == "M" for v in part.block1)
        m2 = sum(code(v) == "M" for v in part.block2)
        swap = m2 > m1
        for _, r in part.iterrows():
            b1, b2 = blank_nulls(r.block1), blank_nulls(r.block2)
            rows.append(
                {
                    "folder": r.folder,
                    "row_no": r.row_no,
                    "so": py_id(r.so),
                    "customer": py_key(r.customer),
                    **{c: blank_nulls(r[c]) for c in ("name", "tax_id", "cgrp", "grp4", "search_term2", "sdst", "a7")},
                    "block1": b2 if swap else b1,
                    "block2": b1 if swap else b2,
                }
            )
    return pd.DataFrame(rows)


def survivorship(base: pd.DataFrame) -> pd.DataFrame:
    out = []
    for (folder, cust), g in base.groupby(["folder", "customer"], sort=False):
        first = g.sort_values("row_no").iloc[0].to_dict()
        names = [n.strip() for n in g.name]
        cyr = sorted(n for n in names if CYR.search(n))
        nonblank = sorted(n for n in names if n)
        first["name"] = cyr[0] if cyr else (nonblank[0] if nonblank else "")
        first["n_rows"] = len(g)
        out.append(first)
    return pd.DataFrame(out)


def exceptions(files, exc_rows) -> dict:
    paths = dict(zip(files.file_id, files.path))
    best = {}
    for _, r in exc_rows.iterrows():
        so, cust = py_id(r.so), py_key(r.customer)
        if not so or not cust:
            continue
        path = paths.get(r.file_id, "")
        order = (path == "data/Exception.xlsx", path, r.row_no)
        if (so, cust) not in best or order > best[(so, cust)][0]:
            best[(so, cust)] = (order, r.comment_om if r.comment_om is not None else "")
    return {k: v[1] for k, v in best.items()}


def links(files, link_rows) -> set:
    failed = failed_folders(files)
    out = set()
    for _, r in link_rows.iterrows():
        if r.folder in failed:
            continue
        c, p = py_key(r.customer), py_key(r.partner)
        if c and p:
            out.add((r.folder, r.role, c, p))
    return out


def audit(files, base_rows, link_rows, exc_rows, scopes):
    """(mismatch rows, suggestion rows) as lists of tuples."""
    cust = survivorship(base_ingest(files, base_rows))
    exc = exceptions(files, exc_rows)
    lk = links(files, link_rows)
    scopes = scopes.drop_duplicates(["job", "folder"])
    by_folder = {f: g for f, g in cust.groupby("folder")}
    mism, sugg = [], []
    for job, sc in scopes.groupby("job"):
        master = {}
        for _, s in sc.sort_values("pos").iterrows():
            for _, c in by_folder.get(s.folder, pd.DataFrame()).iterrows():
                master.setdefault(c.customer, c)
        for folder in sc.folder:
            if folder not in by_folder:
                continue
            fl = {}
            for (f, role, c, p) in lk:
                if f == folder:
                    fl.setdefault((c, role), []).append(p)
            cands = by_folder[folder][[code(b) == "M" for b in by_folder[folder].block1]]
            for _, c in by_folder[folder].iterrows():
                eff = c.so if c.so else folder
                if (eff, c.customer) in exc:
                    continue
                name = c["name"].lower()
                tax = (c.tax_id or "").strip()
                if any(w in name for w in BLACKLIST) or code(c.cgrp) == "Z":
                    continue
                if code(c.block1) in ("S", "PR") or code(c.block2) in ("S", "PR"):
                    continue
                if "1111111111" in tax or "2222222222" in tax:
                    continue
                sides = [fl.get((c.customer, r), [""]) for r in ("BP", "PY", "ZY")]
                for bp, py, zy in product(*sides):
                    m = master.get(bp) if bp else None
                    bp_name = m["name"] if m is not None else ""
                    bp_tax = m["tax_id"] if m is not None else ""
                    bp_b1 = m["block1"] if m is not None else ""
                    roles = bp.strip() == py.strip() == zy.strip()
                    taxok = tax == (bp_tax or "").strip()
                    same = c.customer.strip() == bp.strip()
                    cb, bb = code(c.block1) == "M", code(bp_b1) == "M"
                    if not roles:
                        v = "V1" if taxok else "V2"
                    elif not taxok:
                        v = "V3"
                    elif not bp_name.strip():
                        v = "V4"
                    elif cb and not same:
                        v = "V5"
                    elif not cb and not bb and not same:
                        v = "V6"
                    else:
                        v = ""
                    if v:
                        mism.append((job, folder, c.customer, bp, py, zy, LABELS[v]))
                    elif not cb and same:
                        key = py_id(c.tax_id)
                        for _, k in cands.iterrows():
                            if py_id(k.tax_id) == key:
                                b2 = code(k.block2)
                                st = "active" if b2 == "M" else ("Ошибка для OB" if not (k.block2 or "").strip() else "block")
                                sugg.append((job, folder, c.customer, k.customer, st))
    return mism, sugg
