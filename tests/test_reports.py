"""Report sections, progress, company overview, status changes and split suggestions against plain counts."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from masteraudit import jobs
from masteraudit.operators.suggest import SHIP_TO_ATTRIBUTES, bill_to_suggestions
from masteraudit.plans.audit import Audit
from masteraudit.session import write_once
from masteraudit.sources.tables import ExportTables


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def audit(spark, folder) -> Audit:
    found = Audit(ExportTables.read_parquet(spark, folder))
    found.checked = write_once(found.checked, "checked")
    return found


def test_report_sections_hold_every_row_in_order(spark, folder, audit):
    lines = jobs.job_report_sections(spark, folder).collect()
    failed = {r.folder for r in audit.failed.collect()}
    found = Counter((r.job, r.folder) for r in audit.mismatches.select("job", "folder").collect())
    matched = Counter((r.job, r.so) for r in audit.suggestion_report.select("job", "so").collect())
    sizes, titles, seqs = {}, {}, defaultdict(list)
    for r in lines:
        titles[r.job, r.section] = r.title
        seqs[r.job, r.section].append(r.seq)
    members = defaultdict(list)
    for r in sorted(audit.scopes.collect(), key=lambda r: r.pos):
        members[r.job] += [r.folder] if r.folder not in failed else []
    expected = {}
    for job, folders in members.items():
        for i, f in enumerate(folders, 1):
            expected[job, i] = f"{f} Несоответствия"
            expected[job, i + len(folders)] = f"{f} Привязка Bill-to по ИНН"
            sizes[job, i], sizes[job, i + len(folders)] = found[job, f], matched[job, f]
        expected[job, 2 * len(folders) + 1] = "Exception"
        sizes[job, 2 * len(folders) + 1] = audit.exceptions.count()
    assert titles == expected
    for section, n in sizes.items():
        assert sorted(seqs[section]) == (list(range(1, n + 1)) or [0]), section


def test_nothing_moves_when_the_earlier_date_is_later_than_every_file(spark, folder, audit):
    rows = jobs.mismatch_progress(spark, folder, dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)).collect()
    assert {r.change for r in rows} == {"open"}
    assert {(r.job, r.folder, r.customer) for r in rows} == {tuple(r) for r in audit.mismatches.select("job", "folder", "customer").collect()}


def test_company_overview_equals_plain_counts(spark, folder, audit):
    from tests.plain_audit import py_id

    accounts, payers = defaultdict(set), defaultdict(set)
    for r in audit.links.where("role = 'BP'").collect():
        payers[r.folder, r.customer].add(r.partner)
    bill_tos = Counter()
    for r in audit.customers.collect():
        tax = py_id(r.tax_id)
        if r.customer and tax and "1111111111" not in tax and "2222222222" not in tax:
            accounts[tax].add((r.folder, r.customer))
            bill_tos[tax] += r.block1.strip().upper() == "M"
    expected = set()
    for tax, own in accounts.items():
        served = Counter(p for a in own for p in payers[a])
        main, n = min(served.items(), key=lambda x: (-x[1], x[0]), default=("", 0))
        foreign = len(served.keys() - {c for _, c in own})
        unlinked = sum(not payers[a] for a in own)
        expected.add((tax, len({f for f, _ in own}), len(own), bill_tos[tax], unlinked, len(served), foreign, main, n))
    assert {tuple(r) for r in jobs.company_billing_overview(spark, folder).collect()} == expected


def test_status_changes_come_from_changed_blocks(spark, folder):
    changed = {(r.folder, r.customer): set(r.fields) for r in jobs.base_snapshot_delta(spark, folder).collect()}
    folders = {f for f, _ in changed}
    rows = [r for r in jobs.bill_to_status_changes(spark, folder).collect() if r.folder in folders]
    assert rows and all(changed[r.folder, r.customer] & {"block1", "block2"} and r.old_status != r.new_status for r in rows)


def test_a_tax_id_with_many_candidates_still_gives_every_pair_once(spark):
    ships = [("J", "3801", tax, "1", *[f"s{i}"] * len(SHIP_TO_ATTRIBUTES)) for tax in ("", "77") for i in range(20)]
    ships = spark.createDataFrame(ships, ["job", "folder", "tax_key", "bp", *SHIP_TO_ATTRIBUTES])
    fields = ["so", "customer", "name", "tax_id", "cgrp", "block1", "block2", "bp_status"]
    many = [("3801", tax, *[f"c{i}"] * len(fields)) for tax, n in (("", 30), ("77", 2)) for i in range(n)]
    found = bill_to_suggestions(ships, spark.createDataFrame(many, ["folder", "tax_key", *fields]), per_part=4)
    pairs = Counter((r.tax_key, r.customer, r.bp_customer) for r in found.collect())
    assert len(pairs) == 20 * 30 + 20 * 2 and set(pairs.values()) == {1}


def test_run_summary_counts_the_suggestions(spark, folder, audit):
    counts = Counter((r.job, r.so) for r in audit.suggestion_report.select("job", "so").collect())
    summary = {(r.job, r.folder): r.n_suggestions for r in jobs.run_summary_alarm(spark, folder).collect()}
    assert sum(counts.values()) > 0 and all(n == counts[key] for key, n in summary.items()) and counts.keys() <= summary.keys()
