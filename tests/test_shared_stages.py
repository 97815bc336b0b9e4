"""Stages that several audits or reports need are made once."""

from __future__ import annotations

import datetime as dt

import pytest

from masteraudit import jobs
from masteraudit.plans import audit as audit_plan


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    return f"{data_dir}/sf0.001"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_two_groupings_read_the_exports_once(spark, folder, monkeypatch):
    made, calls = audit_plan.link_ingest, []
    monkeypatch.setattr(audit_plan, "link_ingest", lambda *a, **k: calls.append(1) or made(*a, **k))
    jobs.scope_verdict_diff(spark, folder)
    assert len(calls) == 1


def test_report_sections_read_written_verdicts(spark, folder, monkeypatch):
    given = []
    monkeypatch.setattr(jobs.reports, "report_sections", lambda *tables: given.extend(tables))
    jobs.job_report_sections(spark, folder)
    assert "Join" not in _plan(given[2])
