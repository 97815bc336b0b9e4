"""The Spark jobs against the plain Python version of the audit, on the small and odd data sets."""

from __future__ import annotations

from collections import Counter

import pandas as pd
import pytest

from masteraudit import jobs
from masteraudit.sources.tables import TABLE_NAMES
from tests import plain_audit as ref

DATA_SETS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=DATA_SETS)
def data(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    frames = {n: pd.read_parquet(f"{folder}/{n}.parquet") for n in TABLE_NAMES}
    for n in ("base_rows", "partner_links", "exception_rows", "export_files"):
        frames[n] = frames[n].astype(object).where(frames[n].notna(), None)
    return folder, frames


def test_identifier_repair(spark, data):
    folder, t = data
    got = {r["raw"]: r["id"] for r in jobs.identifier_repair(spark, folder).collect()}
    raws = set(t["base_rows"].customer) | set(t["base_rows"].so) | set(t["base_rows"].tax_id)
    raws |= set(t["partner_links"].customer) | set(t["partner_links"].partner)
    raws |= set(t["exception_rows"].so) | set(t["exception_rows"].customer)
    assert set(got) == raws
    wrong = {r: (got[r], ref.py_id(r)) for r in raws if got[r] != ref.py_id(r)}
    assert not wrong


def test_customer_survivorship(spark, data):
    folder, t = data
    want = ref.survivorship(ref.base_ingest(t["export_files"], t["base_rows"]))
    got = jobs.customer_survivorship(spark, folder).toPandas()
    cols = ["folder", "customer", "so", "name", "tax_id", "cgrp", "block1", "block2", "n_rows"]
    w = sorted(map(tuple, want[cols].astype(str).values.tolist()))
    g = sorted(map(tuple, got[cols].astype(str).values.tolist()))
    assert g == w


def test_exception_consolidation(spark, data):
    folder, t = data
    want = ref.exceptions(t["export_files"], t["exception_rows"])
    got = {(r["so"], r["customer"]): r["comment_om"] for r in jobs.exception_consolidation(spark, folder).collect()}
    assert got == want


def test_link_ingest(spark, data):
    folder, t = data
    want = ref.links(t["export_files"], t["partner_links"])
    got = jobs.link_ingest(spark, folder).collect()
    assert len(got) == len(want)
    assert {tuple(r) for r in got} == want


def test_mismatches_and_suggestions(spark, data):
    folder, t = data
    want_m, want_s = ref.audit(t["export_files"], t["base_rows"], t["partner_links"], t["exception_rows"], t["audit_scopes"])
    got_m = jobs.partner_mismatch_report(spark, folder).select(*jobs.REPORT_KEY).collect()
    assert Counter(tuple(r) for r in got_m) == Counter(want_m)
    got_s = jobs.bill_to_suggestion_report(spark, folder).select("job", "so", "customer", "bp_customer", "bp_status").collect()
    assert Counter(tuple(r) for r in got_s) == Counter(want_s)
