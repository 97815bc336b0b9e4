"""Physical plans of the core audit: JVM-only after ingest, no all-pairs joins, pruned scans."""

from __future__ import annotations

import datetime as dt
import hashlib
import re

import pytest

from masteraudit import jobs
from masteraudit.plans.audit import Audit
from masteraudit.sources.ingest import link_ingest
from masteraudit.sources.tables import TABLE_NAMES, ExportTables, in_small_parts
from tests.conftest import export_file, make_tables


@pytest.fixture(scope="module")
def audit(spark, data_dir):
    return Audit(ExportTables.read_parquet(spark, f"{data_dir}/sf0.001"))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("stage", ["mismatches", "suggestion_report", "checked", "enriched", "customers"])
def test_no_python_and_no_all_pairs_join(audit, stage):
    plan = _plan(getattr(audit, stage))
    for op in ("ArrowEvalPython", "BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert op not in plan, f"{stage} plans {op}"


def test_link_scan_reads_only_needed_columns(audit):
    plan = _plan(audit.links)
    assert "ReadSchema: struct<folder:string,role:string,customer:string,partner:string>" in plan


def test_exception_scan_reads_only_needed_columns(audit):
    plan = _plan(audit.exceptions)
    assert "ReadSchema: struct<file_id:bigint,row_no:bigint,so:string,customer:string,comment_om:string>" in plan


@pytest.fixture(scope="module")
def two_exports(spark, tmp_path_factory) -> str:
    """Two Base files and two partner files of one folder, with many rows each (made up for the test)."""
    files = [
        export_file(1, "exports/3801/Base_1.xlsx", modified=dt.datetime(2026, 10, 1)),
        export_file(2, "exports/3801/Base_2.xlsx"),
        export_file(3, "exports/3801/BP_old.xlsx", modified=dt.datetime(2026, 10, 1)),
        export_file(4, "exports/3801/BP.xlsx"),
    ]
    names = [hashlib.sha256(b"%d" % i).hexdigest() for i in range(1500)]
    base = [(f, "3801", i, "3801", str(i), names[i], "", "", "", "", "", "", "M" if (i + f) % 5 else "", "") for f in (1, 2) for i in range(2, 1500)]
    links = [(f, "3801", "BP", str(i), f"{i + f}.0") for f in (3, 4) for i in range(2, 1500)]
    exceptions = [(5, 2, "3801", "9999", "approved")]
    tables = make_tables(spark, files, base, links, exceptions, [("a", "3801", 0)])
    folder = str(tmp_path_factory.mktemp("two-exports"))
    for name in TABLE_NAMES:
        getattr(tables, name).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize(
    ("job", "n_rows"),
    [("stale_link_report", 1498), ("bill_to_status_changes", 600), ("stale_exception_report", 1), ("base_snapshot_delta", 600)],
)
def test_no_task_gets_all_rows_of_a_file_or_folder(spark, two_exports, job, n_rows):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    try:
        result = getattr(jobs, job)(spark, two_exports)
        assert result.count() == n_rows
        # A sorted join by these keys alone has as many busy tasks as there are files.
        assert not re.search(r"SortMergeJoin \[(file_id|folder)#\d+L?(, role#\d+)?\]", _plan(result))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_links_are_read_without_a_sorted_join_by_folder(spark, two_exports):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    try:
        tables = ExportTables.read_parquet(spark, two_exports)
        plan = _plan(link_ingest(tables.export_files, tables.partner_links))
        assert "SortMergeJoin" not in plan
        assert "ReadSchema: struct<folder:string,role:string,customer:string,partner:string>" in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_rows_are_conformed_once_for_all_stages(audit):
    for stage in (audit.mismatches, audit.suggestion_report, audit.checked_counts):
        plan = _plan(stage)
        assert "partner_links.parquet" not in plan and "base_rows.parquet" not in plan


def test_links_are_compared_only_after_they_are_dealt_out(spark, two_exports):
    tables = ExportTables.read_parquet(spark, two_exports)
    plan = _plan(link_ingest(tables.export_files, tables.partner_links))
    # Below the exchange, an aggregate would keep nearly all links of a split in memory.
    dealt = plan.index("REPARTITION_BY_COL")
    assert "HashAggregate" in plan[:dealt] and "HashAggregate" not in plan[dealt:]


def test_large_splits_of_base_rows_are_dealt_out(spark, two_exports):
    rows = spark.read.parquet(f"{two_exports}/base_rows.parquet")
    assert in_small_parts(rows).rdd.getNumPartitions() == rows.rdd.getNumPartitions()
    dealt = in_small_parts(rows, most=500)
    assert max(dealt.rdd.glom().map(len).collect()) <= 500
    assert dealt.exceptAll(rows).count() == 0 and dealt.count() == rows.count()


def test_links_are_enriched_once_for_all_roles(audit):
    # The job lookup picks a customer's first folder; only enrichment needs it.
    lookup = "min(struct(pos"
    assert lookup in _plan(audit.enriched) and lookup not in _plan(audit.mismatches)
