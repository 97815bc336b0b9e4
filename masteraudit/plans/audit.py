"""The audit as one lazy plan over all jobs and folders.

``Audit`` builds each stage once, as a DataFrame, from the decoded export
tables.  Customers and links, which most stages read, are written when first
used; the rest runs when an output is written or collected.  ``folder``
and ``job`` are columns, not loops, so all organisations are checked in the
same Spark jobs and the work partitions by customer key, not by folder.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masteraudit.operators.checks import eligibility_filter, exclusion_reason, with_verdicts
from masteraudit.operators.customers import customer_survivorship, job_master_lookup
from masteraudit.operators.exceptions import flag_exceptions
from masteraudit.operators.partners import counted_chain, partner_enrichment, role_chain_join
from masteraudit.operators.scopes import audit_scope_assignment
from masteraudit.operators.suggest import bill_to_candidates, bill_to_suggestions, self_billed_ship_tos
from masteraudit.rules import AuditRules
from masteraudit.session import write_once
from masteraudit.sources.files import folder_status, latest_base_file
from masteraudit.sources.ingest import base_ingest, block_swap_counts, exception_consolidation, link_ingest
from masteraudit.sources.tables import ExportTables

MISMATCH_COLUMNS = (
    "job", "folder", "so", "customer", "name", "tax_id", "cgrp", "grp4", "search_term2", "sdst", "a7",
    "block1", "block2", "cust_type",
    "bp", "bp_name", "bp_tax_id", "bp_block1", "bp_block2", "bp_type",
    "py", "py_name", "py_tax_id", "py_block1", "py_block2",
    "zy", "zy_name", "zy_tax_id", "zy_block1", "zy_block2",
    "check_roles", "check_tax", "check_cust_bp", "comment_md_analyst", "comment_om",
)


def _flag_text(c: str):
    return F.when(F.col(c), F.lit("TRUE")).otherwise(F.lit("FALSE"))


class Audit:
    """All stages of a partner audit for a set of jobs.

    ``scopes`` (job, folder, pos) defaults to the configured ``audit_scopes``;
    pass ``Audit.single(...)`` or any ``audit_scope_assignment`` result to
    audit other groupings.  ``rules`` replaces the default eligibility rules.
    """

    def __init__(self, tables: ExportTables, rules: AuditRules | None = None, scopes: DataFrame | None = None):
        self.tables = tables
        self.rules = rules or AuditRules()
        self._scopes = scopes

    @classmethod
    def single(cls, tables: ExportTables, rules: AuditRules | None = None) -> "Audit":
        """Every folder with a Base audited on its own, as job named by the folder."""
        scopes = audit_scope_assignment(tables.audit_scopes, latest_base_file(tables.export_files), mode="single")
        return cls(tables, rules, scopes)

    def regrouped(self, scopes: DataFrame) -> "Audit":
        """The audit of other jobs over the same files, which are not read and conformed again."""
        other = Audit(self.tables, self.rules, scopes)
        for shared in ("folder_status", "latest_base", "customers", "links", "exceptions"):
            setattr(other, shared, getattr(self, shared))
        return other

    def of_jobs(self, jobs: Sequence[str]) -> "Audit":
        """The audit of some of the jobs."""
        return self.regrouped(self.scopes.where(F.col("job").isin(*jobs)))

    # ---- inputs -------------------------------------------------------
    # Scopes and the file-level tables below are as small as the file listing
    # (one row per job folder, folder or file) whatever the data volume, and
    # many stages join them; each is computed and written once.
    @cached_property
    def scopes(self) -> DataFrame:
        src = self._scopes if self._scopes is not None else self.tables.audit_scopes
        rows = src.select("job", "folder", F.col("pos").cast("int").alias("pos")).dropDuplicates(["job", "folder"])
        return write_once(rows, "scopes")

    @cached_property
    def folder_status(self) -> DataFrame:
        return write_once(folder_status(self.tables.export_files), "folder-status")

    @cached_property
    def failed(self) -> DataFrame:
        return self.folder_status.where(F.col("state") == "failed").select("folder")

    @cached_property
    def latest_base(self) -> DataFrame:
        return write_once(latest_base_file(self.tables.export_files), "current-base")

    @cached_property
    def swaps(self) -> DataFrame:
        return write_once(block_swap_counts(self.tables.base_rows, self.latest_base), "block-swaps")

    @cached_property
    def audited_scopes(self) -> DataFrame:
        """Job folders whose exports are readable and include a Base."""
        ok = self.folder_status.where(F.col("state") == "ok").select("folder")
        return self.scopes.join(ok, "folder", "left_semi")

    @cached_property
    def base(self) -> DataFrame:
        return base_ingest(self.tables.export_files, self.tables.base_rows, swaps=self.swaps, failed=self.failed)

    @cached_property
    def links(self) -> DataFrame:
        """Distinct links, written once: coverage, verdicts and lookups read them several times."""
        return write_once(link_ingest(self.tables.export_files, self.tables.partner_links, failed=self.failed), "links")

    @cached_property
    def exceptions(self) -> DataFrame:
        return exception_consolidation(self.tables.exception_rows, self.tables.export_files)

    # ---- customers ----------------------------------------------------
    @cached_property
    def customers(self) -> DataFrame:
        """One record per customer, written once: the job lookup and every report read them."""
        return write_once(customer_survivorship(self.base), "customers")

    @cached_property
    def master(self) -> DataFrame:
        return job_master_lookup(self.customers, self.scopes)

    @cached_property
    def flagged(self) -> DataFrame:
        """Customers with exception flag, comment and exclusion reason (per folder)."""
        return flag_exceptions(self.customers, self.exceptions).withColumn("reason", exclusion_reason(self.rules))

    @cached_property
    def in_job(self) -> DataFrame:
        return self.flagged.join(self.scopes.select("job", "folder"), "folder")

    @cached_property
    def eligibility(self) -> DataFrame:
        return eligibility_filter(self.in_job, self.rules)

    # ---- partners -----------------------------------------------------
    @cached_property
    def enriched(self) -> DataFrame:
        return partner_enrichment(self.links, self.scopes, self.master)

    @cached_property
    def role_links(self) -> DataFrame:
        """The enriched links, written once: the role chain reads them for every role."""
        return write_once(self.enriched, "enriched-links")

    @cached_property
    def chain(self) -> DataFrame:
        """Role chain of every customer kept after exceptions (eligible or not)."""
        return role_chain_join(self.in_job.where(~F.col("excepted")), self.role_links)

    @cached_property
    def checked(self) -> DataFrame:
        """Verdicts for every role-chain row of an eligible customer.

        The eligibility filter reads only customer columns, so it is applied
        before the partner joins and those joins see eligible customers only.
        """
        eligible = self.in_job.where(~F.col("excepted") & (F.col("reason") == ""))
        return with_verdicts(role_chain_join(eligible, self.role_links, to_check=True))

    @cached_property
    def checked_counts(self) -> DataFrame:
        """The rows of ``checked`` counted per customer, bill-to and verdict, without building them."""
        eligible = self.in_job.where(~F.col("excepted") & (F.col("reason") == ""))
        return with_verdicts(counted_chain(eligible, self.links, self.scopes, self.master))

    # ---- outputs ------------------------------------------------------
    @cached_property
    def mismatch_rows(self) -> DataFrame:
        """Checked rows with a verdict, with the report's flag texts."""
        return self.checked.where(F.col("verdict") != "").select(
            "*",
            _flag_text("roles_agree").alias("check_roles"),
            _flag_text("tax_agree").alias("check_tax"),
            _flag_text("cust_is_bp").alias("check_cust_bp"),
            F.col("label").alias("comment_md_analyst"),
        )

    @cached_property
    def mismatches(self) -> DataFrame:
        """The mismatch report.

        ``so`` falls back to the folder.  ``comment_om`` is the approval
        comment for (effective so, customer); it was attached while flagging
        exceptions, and is '' here because listed customers were excluded.
        """
        rows = self.mismatch_rows.withColumn("so", F.col("eff_so"))
        return rows.select(*MISMATCH_COLUMNS)

    @cached_property
    def candidates(self) -> DataFrame:
        return bill_to_candidates(self.customers)

    @cached_property
    def ship_tos(self) -> DataFrame:
        return self_billed_ship_tos(self.checked)

    def suggestions(self, skip_blank_tax: bool = False) -> DataFrame:
        return bill_to_suggestions(self.ship_tos, self.candidates, skip_blank_tax=skip_blank_tax)

    @cached_property
    def suggestion_report(self) -> DataFrame:
        return self.suggestions().drop("tax_key")
