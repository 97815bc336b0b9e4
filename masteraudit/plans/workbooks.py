"""Stored tables of decoded export workbooks, and the audit that reads them.

A store keeps the conformed rows of every workbook that audits read: the
current Base of each folder, all partner files and all exception lists.  A
refresh decodes only workbooks that are new or changed.  Layout under its root:

``base``, ``links``, ``exceptions``  conformed rows, with the file and the load they came from
``log``                              for every load, all files that were current after it

Tables only grow.  The newest log decides which rows count, and it is written
last, as one file: a load that stops part-way leaves the store as it was, and
the rows of files that were replaced are no longer part of the tables.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from masteraudit.plans.audit import Audit
from masteraudit.rules import AuditRules
from masteraudit.session import write_once
from masteraudit.sources import files
from masteraudit.sources.conform import field_positions, named_rows
from masteraudit.sources.ingest import BASE_COLUMNS, block_swap_counts, conform_base_rows, last_exceptions, link_keys, listed_exceptions
from masteraudit.sources.workbook import workbook_decode

ROW_TABLES = {
    "base": "file_id bigint, role string, load string, " + ", ".join(f"{c} {'bigint' if c == 'row_no' else 'string'}" for c in BASE_COLUMNS),
    "links": "file_id bigint, role string, load string, folder string, customer string, partner string",
    "exceptions": (
        "file_id bigint, role string, load string, so string, customer string, comment_om string, "
        "precedence struct<is_global: boolean, path: string, row_no: bigint>"
    ),
}
IDENTITY = ("file_id", "role", "folder", "file_name", "path", "length", "modified_at")
LOG = (
    "file_id bigint, role string, folder string, file_name string, path string, length bigint, modified_at timestamp, "
    "status string, n_rows bigint, n_blank bigint, n_keys bigint, load string, version int"
)
# A file that changed while it was read, and one whose sheet cannot be decoded.
CHANGED, UNREADABLE = "changed", "unreadable"

logger = logging.getLogger(__name__)


def files_to_read(listing: DataFrame) -> DataFrame:
    """The files an audit reads, by role: each folder's current Base, all partner files, all exception lists."""
    by_role = files.role_files(listing, files.ANY_FOLDER_BUT_DATA)
    current = files.latest_base_file(listing, files.ANY_FOLDER_BUT_DATA).select("file_id")
    bases = by_role.where(F.col("role") == "Base").join(current, "file_id", "left_semi")
    partners = by_role.where(F.col("role").isin(*files.PARTNER_ROLES))
    return reduce(DataFrame.unionByName, [d.select(*IDENTITY) for d in (bases, partners, files.exception_files(listing))])


def _key_counts(rows: DataFrame, *key: str) -> DataFrame:
    """Per file and role: data rows, rows with a blank key part, and distinct whole keys."""
    blank = reduce(Column.__or__, [F.col(k) == "" for k in key])
    return rows.groupBy("file_id", "role").agg(
        F.count("*").alias("n_rows"),
        F.count_if(blank).alias("n_blank"),
        F.count_distinct(F.when(~blank, F.struct(*key))).alias("n_keys"),
    )


class WorkbookStore:
    """The stored tables under ``root``; ``create`` starts an empty store there."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    @classmethod
    def create(cls, spark: SparkSession, root: str) -> "WorkbookStore":
        store = cls(spark, root)
        for table, schema in ROW_TABLES.items():
            spark.createDataFrame([], schema).write.parquet(f"{root}/{table}")
        store._write_log(spark.createDataFrame([], LOG), 0)
        return store

    def _write_log(self, log: DataFrame, version: int) -> None:
        # A row without a file marks the version, so that a log of no files counts too.
        mark = self.spark.createDataFrame([(version,)], "version int")
        rows = log.withColumn("version", F.lit(version)).unionByName(mark, allowMissingColumns=True)
        rows.coalesce(1).write.mode("append").parquet(f"{self.root}/log")

    def _newest(self) -> tuple[DataFrame, int]:
        log = self.spark.read.schema(LOG).parquet(f"{self.root}/log")
        version = log.agg(F.max("version")).first()[0]
        return log.where((F.col("version") == version) & F.col("file_id").isNotNull()).drop("version"), version

    def log(self) -> DataFrame:
        """One row per current file and role, with its status and what it brought."""
        return self._newest()[0]

    def rows(self, table: str) -> DataFrame:
        """The conformed rows of all current files of one table."""
        current = self.log().where(F.col("status") == files.STATUS_OK).select("file_id", "role", "load")
        stored = self.spark.read.schema(ROW_TABLES[table]).parquet(f"{self.root}/{table}")
        return stored.join(current, ["file_id", "role", "load"], "left_semi").drop("load")

    def refresh(self, listing: Callable[[], DataFrame]) -> None:
        """Bring the store up to the files that ``listing`` gives; it is called anew for every look at them.

        Files whose size and modification time are unchanged are not decoded
        again.  A file that changes while it is read brings no rows; the next
        refresh reads it again.
        """
        before = write_once(listing().select("file_id", "folder", "file_name", "path", "length", "modified_at"), "listing")
        wanted = files_to_read(before)
        old, version = self._newest()
        same = old.where(F.col("status") != CHANGED).join(wanted, list(IDENTITY), "left_semi")
        fresh = write_once(wanted.join(same, list(IDENTITY), "left_anti"), "fresh-files")
        load = uuid.uuid4().hex

        content = listing().select("file_id", "path", "length", "content")
        health = files.file_health(content.join(fresh.select("file_id").distinct(), "file_id", "left_semi"))
        health = write_once(health.select("file_id", "status"), "file-health")
        good = fresh.join(health.where(F.col("status") == files.STATUS_OK), "file_id", "left_semi")
        decoded = write_once(workbook_decode(content.select("file_id", "content").join(good, "file_id")), "cells")
        errors = decoded.where(F.col("error").isNotNull()).select("file_id", "role", "error")
        cells = decoded.join(errors, ["file_id", "role"], "left_anti")
        counts = self._write_rows(fresh, cells, load)

        changed = files.changed_files(before, listing()).select("path", F.lit(CHANGED).alias("_changed"))
        log = (
            fresh.join(health, "file_id", "left")
            .join(errors, ["file_id", "role"], "left")
            .join(changed, "path", "left")
            .join(counts, ["file_id", "role"], "left")
            .withColumn("status", F.coalesce("_changed", F.when(F.col("error").isNotNull(), F.lit(UNREADABLE)), "status", F.lit(CHANGED)))
        )
        kept = F.col("status") == files.STATUS_OK
        log = log.withColumns({n: F.when(kept & F.col(n).isNotNull(), F.col(n)).otherwise(0) for n in ("n_rows", "n_blank", "n_keys")})
        log = log.withColumn("load", F.lit(load)).select(*old.columns)
        self._write_log(same.unionByName(log), version + 1)

    def _write_rows(self, fresh: DataFrame, cells: DataFrame, load: str) -> DataFrame:
        """Conform and store the decoded rows; returns their counts by file and role."""
        raw = named_rows(cells, field_positions(fresh, cells))
        bases = fresh.where(F.col("role") == "Base").select("folder", "file_id")
        tables = {
            "base": conform_base_rows(raw["base_rows"], block_swap_counts(raw["base_rows"], bases)).withColumn("role", F.lit("Base")),
            "links": link_keys(raw["partner_links"]),
            "exceptions": listed_exceptions(raw["exception_rows"], fresh.where(F.col("role") == files.EXCEPTION_ROLE)).withColumn(
                "role", F.lit(files.EXCEPTION_ROLE)
            ),
        }
        keys = {"base": ["customer"], "links": ["customer", "partner"], "exceptions": ["so", "customer"]}
        counts = []
        for table, rows in tables.items():
            columns = self.spark.createDataFrame([], ROW_TABLES[table]).columns
            rows.withColumn("load", F.lit(load)).select(*columns).write.mode("append").parquet(f"{self.root}/{table}")
            stored = self.spark.read.schema(ROW_TABLES[table]).parquet(f"{self.root}/{table}")
            counts.append(_key_counts(stored.where(F.col("load") == load), *keys[table]))
        return reduce(DataFrame.unionByName, counts)


class StoredAudit(Audit):
    """The audit over a store's conformed rows, every folder with a Base as its own job."""

    def __init__(self, store: WorkbookStore, rules: AuditRules | None = None):
        self.store, self.rules = store, rules or AuditRules()

    @cached_property
    def log(self) -> DataFrame:
        return self.store.log()

    @cached_property
    def unreadable(self) -> DataFrame:
        """Files that brought no rows, with their folder, role and status."""
        return self.log.where(F.col("status") != files.STATUS_OK).select("folder", "role", "path", "status")

    @cached_property
    def latest_base(self) -> DataFrame:
        return self.log.where(F.col("role") == "Base").select("folder", "file_id", "path", "modified_at")

    @cached_property
    def folder_status(self) -> DataFrame:
        """State of every folder with Base or partner files: failed, no_base or ok."""
        bad = F.col("status") != files.STATUS_OK
        first = F.min(F.when(bad, F.struct("path", "status")))
        per_folder = self.log.where(F.col("role") != files.EXCEPTION_ROLE).groupBy("folder").agg(
            first.alias("_first"), F.bool_or(F.col("role") == "Base").alias("_has_base")
        )
        state = F.when(F.col("_first").isNotNull(), "failed").when(~F.col("_has_base"), "no_base").otherwise("ok")
        error = F.coalesce(F.concat("_first.path", F.lit(": "), "_first.status"), F.lit(""))
        return write_once(per_folder.select("folder", state.alias("state"), error.alias("error")), "folder-status")

    @cached_property
    def scopes(self) -> DataFrame:
        return self.latest_base.select(F.col("folder").alias("job"), "folder", F.lit(0).alias("pos"))

    @cached_property
    def base(self) -> DataFrame:
        return self.store.rows("base").join(self.failed, "folder", "left_anti").drop("role")

    @cached_property
    def links(self) -> DataFrame:
        whole = self.store.rows("links").where((F.col("customer") != "") & (F.col("partner") != ""))
        return whole.join(self.failed, "folder", "left_anti").select("folder", "role", "customer", "partner").distinct()

    @cached_property
    def exceptions(self) -> DataFrame:
        whole = self.store.rows("exceptions").where((F.col("so") != "") & (F.col("customer") != ""))
        return last_exceptions(whole).drop("precedence")


def publish_workbook_audit(audit: StoredAudit, root: str) -> None:
    """Write the exception list, then both reports, then the files left out and the run's outcome.

    ``outcome`` holds one row: failed folders, and ``flagged`` when there are any.
    """
    spark = audit.store.spark
    audit.exceptions.write.parquet(f"{root}/exceptions")
    audit.exceptions = spark.read.parquet(f"{root}/exceptions")
    audit.checked = write_once(audit.checked, "checked")
    audit.mismatches.write.parquet(f"{root}/mismatches")
    audit.suggestion_report.write.parquet(f"{root}/suggestions")
    audit.unreadable.write.parquet(f"{root}/unreadable")
    failed = F.count_if(F.col("state") == "failed")
    outcome = audit.folder_status.agg(failed.alias("n_failed"), (failed > 0).alias("flagged"))
    outcome.write.parquet(f"{root}/outcome")
    n_failed = spark.read.parquet(f"{root}/outcome").first()["n_failed"]
    if n_failed:
        logger.warning("%d folders were left out; their files are listed in %s/unreadable", n_failed, root)
