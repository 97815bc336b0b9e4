"""Audits over stored conformed tables: same results as over the rows, old files unread, no shuffle between customers and links."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from masteraudit import jobs
from masteraudit.operators.diagnostics import with_fanout
from masteraudit.plans.audit import Audit
from masteraudit.plans.conformed import ConformedStore, mismatch_ageing
from masteraudit.session import new_work_dir
from masteraudit.sources.files import partial_failure_status
from masteraudit.sources.tables import ExportTables
from tests.conftest import export_file, make_tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def stored(spark, data_dir, request):
    folder = f"{data_dir}/{request.param}"
    tables = ExportTables.read_parquet(spark, folder)
    return folder, tables, ConformedStore.load(tables, new_work_dir(spark, "conformed"), buckets=4)


def test_stored_tables_give_the_same_reports(spark, stored):
    folder, tables, store = stored
    audit = store.audit(tables.audit_scopes)
    assert sorted(map(tuple, audit.link_coverage.collect())) == sorted(map(tuple, jobs.link_coverage(spark, folder).collect()))
    report = jobs.partner_mismatch_report(spark, folder)
    assert sorted(map(str, audit.mismatches.collect())) == sorted(map(str, report.collect()))


def test_customers_meet_their_links_without_a_shuffle_and_old_files_are_not_read(stored):
    _, tables, store = stored
    audit = store.audit(tables.audit_scopes)
    counted = with_fanout(audit.customers.hint("merge"), audit.links)
    counted.collect()
    plan = counted._jdf.queryExecution().executedPlan().toString()
    shuffled = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert "SortMergeJoin" in plan and not [line for line in shuffled if "customer" in line]
    assert "dynamicpruning" in plan


def day(n: int) -> dt.datetime:
    return dt.datetime(2026, 12, n, 6, 0)


@pytest.fixture(scope="module")
def history(spark):
    """Made-up exports of five days: a broken Base on the second, a corrected one on the third, an exception on the fourth."""
    files = [
        export_file(1, "exports/3801/Base_1.xlsx", modified=day(1)),
        export_file(2, "exports/3801/BP.xlsx", modified=day(1)),
        export_file(3, "exports/3801/Base_2.xlsx", content=b"PK" + b"broken" * 40, modified=day(2)),
        export_file(4, "exports/3801/Base_3.xlsx", modified=day(3)),
        export_file(5, "data/Exception.xlsx", modified=day(4)),
        export_file(6, "exports/3803/Base_1.xlsx", modified=day(5)),
    ]

    def base(file_id: int, folder: str, row: int, customer: str, tax: str, block: str = ""):
        return (file_id, folder, row, folder, customer, f"Firm {customer}", tax, "", "", "", "", "", block, "")

    rows = [base(f, "3801", 2, "1000001", "77", "M") for f in (1, 3, 4)]
    rows += [base(1, "3801", 3, "1000002", "78"), base(1, "3801", 4, "1000003", "79"), base(1, "3801", 5, "1000004", "77")]
    rows += [base(4, "3801", 3, "1000002", "78"), base(4, "3801", 4, "1000004", "80"), base(4, "3801", 5, "1000005", "81")]
    rows += [base(6, "3803", 2, "1000009", "90")]
    links = [(2, "3801", "BP", c, "1000001") for c in ("1000001", "1000002", "1000003", "1000004")]
    scopes = [("3801_3803", "3801", 0), ("3801_3803", "3803", 1)]
    return make_tables(spark, files, rows, links, [(5, 2, "3801", "1000002", "approved")], scopes)


def test_ageing_equals_auditing_every_day(spark, history):
    days = [dt.date(2026, 12, n) for n in range(1, 6)]
    seen: dict[tuple, list] = {}
    for today in days:
        known = history.export_files.where(F.to_date("modified_at") <= F.lit(today))
        rows = {
            name: getattr(history, name).join(known.select("file_id"), "file_id", "left_semi").select(getattr(history, name).columns)
            for name in ("base_rows", "partner_links", "exception_rows")
        }
        then = history.with_tables(export_files=known, **rows)
        labels: dict[tuple, set] = {}
        for r in Audit(then).mismatches.collect():
            labels.setdefault((r.job, r.folder, r.customer), set()).add(r.comment_md_analyst)
        for s in partial_failure_status(known, history.audit_scopes).where("state = 'ok'").collect():
            seen.setdefault((s.job, s.folder), []).append((today, {k[2]: sorted(v) for k, v in labels.items() if k[:2] == (s.job, s.folder)}))
    wanted = []
    for (job, folder), turns in seen.items():
        for customer in {c for _, found in turns for c in found}:
            opened = None
            for i, (today, found) in enumerate(turns):
                if customer in found:
                    opened, last = opened or today, found[customer]
                    following = turns[i + 1] if i + 1 < len(turns) else None
                    if following is None or customer not in following[1]:
                        resolved = following and following[0]
                        wanted.append((job, folder, customer, opened, resolved, ((resolved or days[-1]) - opened).days, last))
                        opened = None
    store = ConformedStore.load(history, new_work_dir(spark, "conformed"), buckets=2)
    found = [tuple(r) for r in mismatch_ageing(store, history.audit_scopes).collect()]
    assert sorted(found, key=str) == sorted(wanted, key=str)
    assert {r[4] for r in found} == {None, dt.date(2026, 12, 3), dt.date(2026, 12, 4)}


def test_ageing_audits_only_days_with_exports(spark, history, monkeypatch):
    store = ConformedStore.load(history, new_work_dir(spark, "conformed"), buckets=2)
    made, audited = ConformedStore.audit, []
    monkeypatch.setattr(ConformedStore, "audit", lambda self, scopes, until=None: audited.append(until) or made(self, scopes, until))
    mismatch_ageing(store, history.audit_scopes)
    # The fourth day brought only an exception list.
    assert sorted(audited) == [dt.date(2026, 12, n) for n in (1, 2, 3, 5)]


def test_ageing_without_files_is_empty(spark, history):
    none = {name: getattr(history, name).where("false") for name in ("export_files", "base_rows", "partner_links", "exception_rows")}
    store = ConformedStore.load(history.with_tables(**none), new_work_dir(spark, "conformed"), buckets=2)
    assert mismatch_ageing(store, history.audit_scopes).collect() == []
