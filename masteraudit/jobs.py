"""Runnable audit jobs: each reads the export tables under a folder and returns a DataFrame.

Every function takes ``(spark, folder)`` where ``folder`` holds one Parquet
file per input table (``export_files``, ``base_rows``, ``partner_links``,
``exception_rows``, ``audit_scopes``).  The result is lazy unless the job's
purpose is to write (report store, streams), in which case it writes under
the session's checkpoint folder and returns what it wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from masteraudit.functions import code, customer_key, export_value, has_cyrillic, pad10, repair_id
from masteraudit.functions.ids import blank_id, with_repaired
from masteraudit.functions.text import clean_text
from masteraudit.operators import customers as cust
from masteraudit.operators import diagnostics as diag
from masteraudit.operators import exceptions as exc
from masteraudit.operators import graphs, ordering, partners, sketches
from masteraudit.operators import suggest
from masteraudit.operators.scopes import STRICT_PAIR_JOB, audit_scope_assignment as assign_scopes
from masteraudit.operators.scopes import input_readiness as readiness
from masteraudit.plans import progress, reports, store
from masteraudit.plans.audit import Audit
from masteraudit.plans.conformed import ConformedStore
from masteraudit.plans.conformed import mismatch_ageing as ageing
from masteraudit.plans.workbooks import StoredAudit, WorkbookStore, publish_workbook_audit
from masteraudit.rules import ROLES, AuditRules
from masteraudit.session import new_work_dir, write_once
from masteraudit.sources import files, headers, ingest, workbook
from masteraudit.sources.tables import ExportTables
from masteraudit.streaming import ingest as streams

REPORT_KEY = ("job", "folder", "customer", "bp", "py", "zy", "comment_md_analyst")


def _tables(spark: SparkSession, folder: str) -> ExportTables:
    return ExportTables.read_parquet(spark, folder)


def _audit(spark: SparkSession, folder: str, rules: AuditRules | None = None) -> Audit:
    return Audit(_tables(spark, folder), rules)


def _today() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


# ---- files and layouts --------------------------------------------------
def export_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Export files by sales organisation and role, as the readers select them."""
    return files.export_manifest(_tables(spark, folder).export_files)


def latest_base_file(spark: SparkSession, folder: str) -> DataFrame:
    """The current (newest) customer master file of each folder."""
    return files.latest_base_file(_tables(spark, folder).export_files)


def file_format_class(spark: SparkSession, folder: str) -> DataFrame:
    """Format of every export file from its leading bytes."""
    return files.file_format_class(_tables(spark, folder).export_files)


def landing_health_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Health of every role file of every audited folder, with missing roles and folders."""
    t = _tables(spark, folder)
    return files.landing_health_audit(t.export_files, t.audit_scopes)


def partial_failure_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per job and folder: whether its exports can be read; a bad file costs only its folder."""
    t = _tables(spark, folder)
    return files.partial_failure_status(t.export_files, t.audit_scopes)


def changed_input_guard(spark: SparkSession, folder: str) -> DataFrame:
    """Read every export file and tell its health; raises when a file changed during the read."""
    return files.guarded_read(
        lambda: spark.read.parquet(f"{folder}/export_files.parquet"),
        lambda listed: files.file_health(listed).select("file_id", "path", "status"),
    )


def input_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """Per job: ready, partial or empty, by which folders have a Base export."""
    t = _tables(spark, folder)
    return readiness(t.audit_scopes, files.latest_base_file(t.export_files))


def audit_scope_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """The jobs of a default ('pairs') run: every configured pair job, ordered folders."""
    t = _tables(spark, folder)
    return assign_scopes(t.audit_scopes, files.latest_base_file(t.export_files), mode="pairs")


def header_alias_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical field of every header cell of every export workbook."""
    return headers.header_alias_resolution(_tables(spark, folder).export_files)


def block_layout_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Positions of the two order-block columns in each Base file's header."""
    return headers.block_layout_resolution(_tables(spark, folder).export_files)


def block_swap_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Current Base files whose order-block columns were exported exchanged."""
    t = _tables(spark, folder)
    return ingest.block_swap_detection(t.export_files, t.base_rows)


def workbook_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Decode every role and exception workbook into numbered rows of cells, or an error."""
    t = _tables(spark, folder)
    listed = files.export_manifest(t.export_files).select("file_id", "role")
    return workbook.workbook_decode(t.export_files.join(listed, "file_id"))


def _loaded_workbooks(spark: SparkSession, folder: str) -> StoredAudit:
    loaded = WorkbookStore.create(spark, new_work_dir(spark, "workbook-store"))
    loaded.refresh(lambda: spark.read.parquet(f"{folder}/workbook_files.parquet"))
    return StoredAudit(loaded)


def decoded_base_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Conformed customer master rows, decoded from the current Base workbook of each folder."""
    return _loaded_workbooks(spark, folder).base.drop("file_id")


def workbook_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The mismatch report of real export workbooks, every folder audited on its own."""
    root = new_work_dir(spark, "workbook-reports")
    publish_workbook_audit(_loaded_workbooks(spark, folder), root)
    return spark.read.parquet(f"{root}/mismatches").drop("job")


# ---- ingest -----------------------------------------------------------------
def base_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Conformed rows of each folder's current customer master file, written as a table; older files are not read."""
    t = _tables(spark, folder)
    # There are as many current files as folders; their ids are pushed down to the scan.
    current = [r.file_id for r in files.latest_base_file(t.export_files).select("file_id").collect()]
    rows = t.base_rows.where(F.col("file_id").isin(current))
    return write_once(ingest.base_ingest(t.export_files, rows).drop("file_id"), "base-rows")


def link_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customer-to-partner links per folder and role, written as a table."""
    t = _tables(spark, folder)
    return write_once(ingest.link_ingest(t.export_files, t.partner_links), "links")


def exception_consolidation(spark: SparkSession, folder: str) -> DataFrame:
    """One approved exception per (so, customer), later files overriding earlier ones."""
    t = _tables(spark, folder)
    return ingest.exception_consolidation(t.exception_rows, t.export_files)


def rejected_link_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per folder and role, partner-link rows rejected for a blank customer or partner key."""
    t = _tables(spark, folder)
    return ingest.rejected_link_counts(t.export_files, t.partner_links)


def unreadable_exception_files(spark: SparkSession, folder: str) -> DataFrame:
    """Exception lists that cannot be read, so their approvals are missing."""
    return files.unreadable_exception_files(_tables(spark, folder).export_files)


def customer_survivorship(spark: SparkSession, folder: str) -> DataFrame:
    """One record per customer and folder: first physical row, preferred name."""
    return _audit(spark, folder).customers.drop("first_row_no", "first_name")


# ---- cell functions over the raw tables ----------------------------------------
def _distinct_raw(*cols: DataFrame) -> DataFrame:
    out = cols[0]
    for c in cols[1:]:
        out = out.unionByName(c)
    return out.distinct()


def identifier_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Repaired identifier text for every distinct raw identifier cell."""
    t = _tables(spark, folder)
    raw = _distinct_raw(
        *[t.base_rows.select(F.col(c).alias("raw")) for c in ("customer", "so", "tax_id")],
        *[t.partner_links.select(F.col(c).alias("raw")) for c in ("customer", "partner")],
        *[t.exception_rows.select(F.col(c).alias("raw")) for c in ("so", "customer")],
    )
    return raw.select("raw", repair_id("raw").alias("id"))


def customer_key_canonical(spark: SparkSession, folder: str) -> DataFrame:
    """Join key (repaired, without leading zeros) of every distinct customer or partner cell."""
    t = _tables(spark, folder)
    raw = _distinct_raw(
        t.base_rows.select(F.col("customer").alias("raw")),
        *[t.partner_links.select(F.col(c).alias("raw")) for c in ("customer", "partner")],
        t.exception_rows.select(F.col("customer").alias("raw")),
    )
    return raw.select("raw", customer_key("raw").alias("key"))


def key_zero_padding(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-digit form of every distinct non-blank key of the partner exports."""
    t = _tables(spark, folder)
    keys = _distinct_raw(
        *[t.partner_links.select(customer_key(c).alias("key")) for c in ("customer", "partner")]
    ).where(F.col("key") != "")
    return keys.select("key", pad10("key").alias("padded"))


def text_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned and export forms of every distinct customer name."""
    names = _tables(spark, folder).base_rows.select(F.col("name").alias("raw")).distinct()
    return names.select("raw", clean_text("raw").alias("clean"), export_value("raw").alias("export_value"))


def code_normalisation(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised code of every distinct group and block value."""
    b = _tables(spark, folder).base_rows
    raw = _distinct_raw(*[b.select(F.col(c).alias("raw")) for c in ("cgrp", "block1", "block2")])
    return raw.select("raw", code("raw").alias("code"))


def cyrillic_name_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each distinct name contains a Russian letter."""
    names = _tables(spark, folder).base_rows.where(F.col("name").isNotNull()).select("name").distinct()
    return names.select("name", has_cyrillic("name").alias("has_cyrillic"))


def effective_sales_org(spark: SparkSession, folder: str) -> DataFrame:
    """The sales organisation each customer is audited under."""
    return cust.effective_sales_org(_audit(spark, folder).customers)


# ---- audit stages --------------------------------------------------------------
def job_master_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Job-wide customer lookup; the earliest folder of the job wins a shared number."""
    return _audit(spark, folder).master


def exception_exclusion(spark: SparkSession, folder: str) -> DataFrame:
    """Per job, folder and customer: whether an approved exception removes it."""
    a = _audit(spark, folder)
    return exc.exception_exclusion(a.flagged, a.scopes)


def partner_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Each link of a job with its partner's master attributes from the job lookup."""
    return _audit(spark, folder).enriched


def role_chain_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-excepted customer joined to its BP, PY and ZY partners."""
    cols = ["job", "folder", "customer", *[c for r in ROLES for c in partners.role_columns(r)]]
    return _audit(spark, folder).chain.select(*cols)


def eligibility_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Which non-excepted customers are audited, and why the others are not."""
    return _audit(spark, folder).eligibility


def verdict_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Consistency flags and verdict of every checked row."""
    cols = ["job", "folder", "customer", "bp", "py", "zy", "cust_type", "bp_type", "roles_agree", "tax_agree", "cust_is_bp", "verdict", "label"]
    return _audit(spark, folder).checked.select(*cols)


def partner_mismatch_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every audited customer row with inconsistent or invalid billing partners, with the reason."""
    return _audit(spark, folder).mismatches


def single_folder_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The mismatch report with every folder audited alone (its own customers as lookup)."""
    return Audit.single(_tables(spark, folder)).mismatches.select(*REPORT_KEY)


def custom_rules_audit(spark: SparkSession, folder: str, rules: AuditRules | None = None) -> DataFrame:
    """The mismatch report under a user's own eligibility rules (defaults when none given)."""
    return _audit(spark, folder, rules or AuditRules()).mismatches.select(*REPORT_KEY)


def self_billed_ship_tos(spark: SparkSession, folder: str) -> DataFrame:
    """Clean ship-to rows billed to themselves, with their tax key."""
    return _audit(spark, folder).ship_tos.select("job", "folder", "customer", "bp", "py", "zy", "tax_key")


def bill_to_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Bill-to accounts of every folder with their block status."""
    return _audit(spark, folder).candidates


def bill_to_suggestion_report(spark: SparkSession, folder: str) -> DataFrame:
    """Bill-to accounts suggested for self-billed ship-tos, matched by tax ID within a folder."""
    return _audit(spark, folder).suggestion_report


def suggestions_nonblank_tax(spark: SparkSession, folder: str) -> DataFrame:
    """Bill-to suggestions without matches on a blank tax ID."""
    rows = _audit(spark, folder).suggestions(skip_blank_tax=True)
    return rows.select("job", "so", "customer", "tax_id", "bp_customer", "bp_status")


def suggestion_fanout_by_tax(spark: SparkSession, folder: str) -> DataFrame:
    """Suggestion pairs each tax key yields, from per-side counts."""
    a = _audit(spark, folder)
    return suggest.suggestion_fanout_by_tax(a.ship_tos, a.candidates, a.scopes)


# ---- exceptions ------------------------------------------------------------------
def exception_comment_attach(spark: SparkSession, folder: str) -> DataFrame:
    """Approval comment of each customer by its own sales organisation and number."""
    a = _audit(spark, folder)
    return exc.exception_comment_attach(a.customers, a.exceptions)


def exception_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Exception keys listed more than once, with their comments and the winner."""
    t = _tables(spark, folder)
    keyed = ingest.exception_keys(t.exception_rows, t.export_files)
    return exc.exception_conflicts(keyed, ingest.exception_consolidation(t.exception_rows, t.export_files))


def stale_exception_report(spark: SparkSession, folder: str) -> DataFrame:
    """Approved exceptions matching no customer of any folder with a Base."""
    t = _tables(spark, folder)
    everyone = cust.customer_survivorship(ingest.base_ingest(t.export_files, t.base_rows, include_failed=True))
    return exc.stale_exception_report(ingest.exception_consolidation(t.exception_rows, t.export_files), everyone)


# ---- reports ---------------------------------------------------------------------
def mismatch_report_order(spark: SparkSession, folder: str) -> DataFrame:
    """Reading order of the mismatch report within each job and folder."""
    return ordering.mismatch_report_order(_audit(spark, folder).mismatches)


def suggestion_report_order(spark: SparkSession, folder: str) -> DataFrame:
    """Reading order of the suggestion report within each job and sales organisation."""
    return ordering.suggestion_report_order(_audit(spark, folder).suggestion_report)


def issue_collapse(spark: SparkSession, folder: str) -> DataFrame:
    """The mismatch report collapsed to one row per issue."""
    return ordering.issue_collapse(_audit(spark, folder).mismatches)


def review_sample(spark: SparkSession, folder: str, n: int = 25, seed: int = 0) -> DataFrame:
    """A seeded random sample of mismatch rows per folder and verdict."""
    return ordering.review_sample(_audit(spark, folder).mismatches, n, seed)


def section_routing(spark: SparkSession, folder: str, fallback: bool = False) -> DataFrame:
    """Mismatch rows by report section, optionally refilling empty sections by sales organisation."""
    a = _audit(spark, folder)
    failed = files.failed_folders(a.tables.export_files)
    sections = a.scopes.join(failed, "folder", "left_anti").select("job", "folder")
    return ordering.section_routing(a.mismatches, sections, fallback)


def mismatch_report_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """The mismatch report with the headers of the analysts' sheet."""
    return reports.mismatch_sheet(_audit(spark, folder).mismatches)


def bill_to_report_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """The bill-to suggestions with the headers of the analysts' sheet."""
    return reports.bill_to_sheet(_audit(spark, folder).suggestion_report)


def job_report_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Every job's report line by line: titled sections in order, rows in reading order."""
    a = _audit(spark, folder)
    # Both reports read the verdicts, and each is read twice: to find the limits of its sorted parts, and to sort it.
    a.checked = write_once(a.checked, "checked")
    listed = ingest.last_exceptions(ingest.exception_keys(a.tables.exception_rows, a.tables.export_files))
    return reports.report_sections(a.scopes, a.failed, a.mismatches, a.suggestion_report, listed)


def mismatch_progress(spark: SparkSession, folder: str, previous: dt.datetime = dt.datetime(2026, 11, 15, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Customers with mismatches that are new, resolved, changed or open since the files of ``previous``."""
    t = _tables(spark, folder)
    return progress.mismatch_progress(Audit(progress.tables_at(t, previous)), Audit(t))


def audit_report_publish(spark: SparkSession, folder: str, run_date: dt.date | None = None, root: str | None = None) -> DataFrame:
    """Write the dated report store and return its section table."""
    root = root or new_work_dir(spark, "reports")
    return store.publish(_audit(spark, folder), root, run_date or _today())


def audit_restart_after_stop(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """Publish after an attempt that stopped part-way; the store ends as after one clean run.

    The stopped attempt is reproduced by publishing the first job only and
    the mismatch rows of the second, as a run cut short would leave them.
    """
    run_date = run_date or _today()
    root = new_work_dir(spark, "reports")
    audit = _audit(spark, folder)
    jobs = sorted(r["job"] for r in audit.scopes.select("job").distinct().collect())
    if jobs:
        store.publish(audit, root, run_date, jobs[:1])
    if len(jobs) > 1:
        partial = audit.of_jobs(jobs[1:2]).mismatches.drop("job")
        partial.write.mode("overwrite").partitionBy("folder").parquet(
            f"{root}/mismatches/run_date={run_date.isoformat()}/job={jobs[1]}"
        )
    return store.publish(_audit(spark, folder), root, run_date)


# ---- diagnostics -----------------------------------------------------------------
def _fanout(a: Audit) -> DataFrame:
    return diag.with_fanout(a.in_job.where(~F.col("excepted")), a.links)


def link_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per job, folder and role: rows that found a partner after each role's join."""
    a = _audit(spark, folder)
    return diag.link_coverage(_fanout(a), a.links, a.audited_scopes)


def unmatched_link_samples(spark: SparkSession, folder: str, n: int = 15) -> DataFrame:
    """The first customers left without a partner, per job, folder and role."""
    return diag.unmatched_link_samples(_fanout(_audit(spark, folder)), n)


def orphan_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    """Whether customers of partner-less mismatch rows appear in the link files at all."""
    a = _audit(spark, folder)
    return diag.orphan_diagnosis(a.mismatches, a.links)


def verdict_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict counts per job and folder, one column per verdict."""
    a = _audit(spark, folder)
    return diag.verdict_pivot(diag.verdict_counts(a.checked_counts), a.audited_scopes)


def stage_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Rows at each audit stage per job and folder, and the largest fan-out."""
    a = _audit(spark, folder)
    return diag.stage_funnel(_fanout(a), a.in_job, diag.verdict_counts(a.checked_counts), a.audited_scopes)


def run_summary_alarm(spark: SparkSession, folder: str) -> DataFrame:
    """Per audited folder: bill-tos, mismatches, V6 rows and suggestions, with the swap alarm."""
    a = _audit(spark, folder)
    layout = headers.block_layout_resolution(a.tables.export_files)
    current = files.latest_base_file(a.tables.export_files).select("folder", "file_id")
    layouts = current.join(layout, "file_id", "left").select("folder", F.col("block1_pos").isNotNull().alias("has_block1"))
    fanout = suggest.suggestion_fanout_by_tax(a.ship_tos, a.candidates, a.scopes)
    return diag.run_summary_alarm(
        a.customers, diag.verdict_counts(a.checked_counts), fanout, a.audited_scopes, layouts, a.rules.v6_alarm
    )


def flag_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of account types and the customer-equals-BP flag per folder."""
    return diag.flag_distribution(_audit(spark, folder).checked_counts)


def exclusion_reason_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Per job and folder, customers by the reason they were or were not audited."""
    return diag.exclusion_reason_breakdown(_audit(spark, folder).in_job)


def scope_verdict_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Checked rows whose verdict differs between the pair audit and the folder's own audit."""
    t = _tables(spark, folder)
    pair_scopes = t.audit_scopes.where(F.col("job").rlike(STRICT_PAIR_JOB))
    pairs = Audit(t, scopes=pair_scopes)
    pair, single = pairs.checked, pairs.regrouped(Audit.single(t).scopes).checked
    key = ["folder", "customer", "bp", "py", "zy"]
    return (
        pair.select("job", *key, F.col("verdict").alias("pair_verdict"))
        .join(single.select(*key, F.col("verdict").alias("single_verdict")), key)
        .where(F.col("pair_verdict") != F.col("single_verdict"))
        .select("job", *key, "pair_verdict", "single_verdict")
    )


def cross_folder_customer_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Customers of several folders of a job whose master data disagree with the winner's."""
    a = _audit(spark, folder)
    return cust.cross_folder_customer_conflicts(a.customers, a.scopes, a.master)


def duplicate_base_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Customers exported in several Base rows."""
    return cust.duplicate_base_rows_report(_audit(spark, folder).base)


def _two_newest_masters(t: ExportTables, skipped: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Customers of the newest and of the previous Base of each folder that has both, less the skipped folders."""
    bases = files.role_files(t.export_files).where(F.col("role") == "Base")
    newest = Window.partitionBy("folder").orderBy(F.col("modified_at").desc(), F.col("path").asc())
    ranked = bases.select(
        "folder", "file_id", F.row_number().over(newest).alias("rank"), F.count("*").over(Window.partitionBy("folder")).alias("n")
    ).where((F.col("n") >= 2) & (F.col("rank") <= 2))
    if skipped is not None:
        ranked = ranked.join(skipped, "folder", "left_anti")
    # Both have a row per file; written, the planner knows that, and no task gets all rows of a file.
    ranked = write_once(ranked, "newest-bases")
    swaps = write_once(ingest.block_swap_counts(t.base_rows, ranked), "block-swaps")
    rows = ingest.conform_base_rows(t.base_rows, swaps)
    found = cust.customer_survivorship(rows, by=("folder", "file_id")).join(ranked.select("file_id", "rank"), "file_id")
    return found.where(F.col("rank") == 1), found.where(F.col("rank") == 2)


def base_snapshot_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Customers added, removed or changed between a folder's two newest Base files."""
    t = _tables(spark, folder)
    newest, previous = _two_newest_masters(t, files.failed_folders(t.export_files))
    fields = ("name", "tax_id", "cgrp", "block1", "block2")
    new = newest.select("folder", "customer", *[F.col(f).alias(f"n_{f}") for f in fields], F.lit(True).alias("_new"))
    old = previous.select("folder", "customer", *[F.col(f).alias(f"o_{f}") for f in fields], F.lit(True).alias("_old"))
    both = new.join(old, ["folder", "customer"], "full")
    differing = F.filter(F.array(*[F.when(F.col(f"n_{f}") != F.col(f"o_{f}"), F.lit(f)) for f in fields]), lambda x: x.isNotNull())
    change = (
        F.when(F.col("_old").isNull(), F.lit("added"))
        .when(F.col("_new").isNull(), F.lit("removed"))
        .when(F.size(differing) > 0, F.lit("changed"))
    )
    return both.select(
        "folder",
        "customer",
        change.alias("change"),
        F.when(change == "changed", differing).otherwise(F.array().cast("array<string>")).alias("fields"),
    ).where(F.col("change").isNotNull())


def bill_to_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts whose bill-to status differs between a folder's previous and newest Base file."""
    newest, previous = _two_newest_masters(_tables(spark, folder))
    old = previous.select("folder", "customer", suggest.account_status().alias("old_status"))
    new = newest.select("folder", "customer", "name", suggest.account_status().alias("new_status"))
    both = new.join(old, ["folder", "customer"]).where(F.col("old_status") != F.col("new_status"))
    return both.select("folder", "customer", "name", "old_status", "new_status")


def dangling_partner_report(spark: SparkSession, folder: str) -> DataFrame:
    """Partners named by links but held by no customer master."""
    a = _audit(spark, folder)
    return partners.dangling_partner_report(a.links, a.customers)


def stale_link_report(spark: SparkSession, folder: str) -> DataFrame:
    """Links found only in older partner files of a folder and role."""
    t = _tables(spark, folder)
    kept = t.partner_links.join(files.failed_folders(t.export_files), "folder", "left_anti")
    listed = kept.where(~blank_id("customer") & ~blank_id("partner"))
    keyed = with_repaired(listed, keys={"customer": "customer", "partner": "partner"}).select(
        "file_id", "folder", "role", "customer", "partner"
    )
    return partners.stale_link_report(keyed, t.export_files)


def payer_load(spark: SparkSession, folder: str) -> DataFrame:
    """Bill-to partners ranked by the customers they serve per folder."""
    return partners.payer_load(_audit(spark, folder).links)


def mismatch_ageing(spark: SparkSession, folder: str) -> DataFrame:
    """When each mismatch appeared, when it was resolved and how long it stayed open, over all past export days."""
    t = _tables(spark, folder)
    return ageing(ConformedStore.load(t, new_work_dir(spark, "conformed")), t.audit_scopes)


def company_billing_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Per company, known by its tax ID in all folders: its accounts and who pays for them."""
    a = _audit(spark, folder)
    return partners.company_billing_overview(a.customers, a.links, a.rules.placeholder_tax)


def multi_link_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with more than one partner in a role."""
    return partners.multi_link_customers(_audit(spark, folder).links)


# ---- graphs and estimates ----------------------------------------------------------
def partner_chain_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Bill-to chains followed to any depth: reachable accounts, terminals and loops."""
    return graphs.partner_chain_resolution(_audit(spark, folder).links)


def account_family_components(spark: SparkSession, folder: str) -> DataFrame:
    """Families of accounts connected by partner links within each job."""
    a = _audit(spark, folder)
    return graphs.account_family_components(a.links, a.scopes)


def approx_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers and partner accounts per folder."""
    a = _audit(spark, folder)
    return sketches.approx_distinct_customers(a.base, a.links)


def approx_heavy_partners(spark: SparkSession, folder: str) -> DataFrame:
    """Partners naming at least 1% of a folder and role's links."""
    return sketches.approx_heavy_partners(_audit(spark, folder).links)


# ---- streams -------------------------------------------------------------------------
def link_stream_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the partner links into a distinct link table; returns the table."""
    root = new_work_dir(spark, "link-stream")
    t = _tables(spark, folder)
    rows = streams.read_table_stream(spark, f"{folder}/partner_links.parquet", streams.LINK_SCHEMA)
    streams.stream_link_dedup(rows, t.export_files, root)
    return spark.read.parquet(f"{root}/links")


def exception_stream_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Stream exception rows into the consolidated exception table, upserted by key."""
    root = new_work_dir(spark, "exception-stream")
    t = _tables(spark, folder)
    rows = streams.read_table_stream(spark, f"{folder}/exception_rows.parquet", streams.EXCEPTION_SCHEMA)
    streams.stream_exception_upsert(rows, t.export_files, root)
    return streams.read_upserted_exceptions(spark, root)


def export_landing_stream(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """Audit the export rows as a stream; returns the mismatch report kept in the store."""
    root = new_work_dir(spark, "landing-stream")
    t = _tables(spark, folder)
    streams.stream_landing_audit(
        spark,
        streams.read_table_stream(spark, f"{folder}/base_rows.parquet", streams.BASE_SCHEMA),
        streams.read_table_stream(spark, f"{folder}/partner_links.parquet", streams.LINK_SCHEMA),
        streams.read_table_stream(spark, f"{folder}/exception_rows.parquet", streams.EXCEPTION_SCHEMA),
        t.export_files,
        t.audit_scopes,
        root,
        run_date or _today(),
    )
    return store.read_table(spark, f"{root}/reports", "mismatches", run_date or _today()).select(*REPORT_KEY)

