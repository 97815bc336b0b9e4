"""Conformed export rows stored once, as tables that many audits read.

``ConformedStore.load`` repairs keys and puts block columns right once for every
file.  Its tables are partitioned by file, so an audit reads only the files it
needs, and ``base`` and ``links`` are bucketed by folder and customer, so one
record per customer, link counts and the joins between them need no shuffle.

An audit can look back: ``audit(until=...)`` sees the files that existed at the
end of a day, as if it had run then.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from masteraudit.functions.ids import blank_id
from masteraudit.operators.customers import customer_survivorship
from masteraudit.operators.diagnostics import link_coverage, with_fanout
from masteraudit.operators.exceptions import flag_exceptions
from masteraudit.operators.partners import partner_enrichment
from masteraudit.plans.audit import Audit
from masteraudit.rules import AuditRules
from masteraudit.session import new_work_dir, write_once
from masteraudit.sources import files
from masteraudit.sources.ingest import block_swap_counts, conform_base_rows, exception_keys, last_exceptions, link_keys
from masteraudit.sources.tables import ExportTables

BUCKET_KEY = ("folder", "customer")
# Days that are audited at the same time.
AT_ONCE = 4


class ConformedStore:
    """Tables ``base``, ``links``, ``exceptions`` and ``files`` below ``root``; ``name`` starts their catalog names."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark, self.root, self.name = spark, root, name

    @classmethod
    def load(cls, tables: ExportTables, root: str, buckets: int | None = None) -> "ConformedStore":
        """Conform and store the rows of every file, older Base files included.

        ``buckets`` should give each task of an audit a few hundred megabytes;
        by default there are as many as shuffle partitions.
        """
        spark = tables.export_files.sparkSession
        store = cls(spark, root, f"conformed_{uuid.uuid4().hex[:12]}")
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        listing = tables.export_files.select("file_id", "folder", "file_name", "path", "length", "modified_at", "content")
        files.file_health(listing).drop("content").write.parquet(f"{root}/files")

        bases = files.role_files(store.files).where(F.col("role") == "Base").select("folder", "file_id")
        swaps = write_once(block_swap_counts(tables.base_rows, bases), "block-swaps")
        store._write("base", conform_base_rows(tables.base_rows, swaps), buckets)
        # Blank keys are told from the cells as they are, so that the repair is not done twice.
        whole = tables.partner_links.where(~blank_id("customer") & ~blank_id("partner"))
        store._write("links", link_keys(whole).drop("blank_key"), buckets, distinct=True)
        exception_keys(tables.exception_rows, store.files).write.partitionBy("file_id").parquet(f"{root}/exceptions")
        return store

    def _write(self, table: str, rows: DataFrame, buckets: int, distinct: bool = False) -> None:
        # Dealt out as the buckets are, so that every task writes one bucket and not a piece of each.
        dealt = rows.repartition(buckets, *BUCKET_KEY)
        (
            (dealt.distinct() if distinct else dealt)
            .write.partitionBy("file_id")
            .bucketBy(buckets, *BUCKET_KEY)
            .sortBy(*BUCKET_KEY)
            .option("path", f"{self.root}/{table}")
            .saveAsTable(f"{self.name}_{table}")
        )

    @property
    def files(self) -> DataFrame:
        """Every export file with its health, without its bytes."""
        return self.spark.read.parquet(f"{self.root}/files")

    def table(self, name: str) -> DataFrame:
        """All stored rows of ``base`` or ``links``."""
        return self.spark.table(f"{self.name}_{name}")

    def first_listed(self) -> DataFrame:
        """``listed``: the day of the first exception list that names a (so, customer)."""
        days = self.files.select("file_id", F.to_date("modified_at").alias("day")).where(F.col("day").isNotNull())
        listings = self.spark.read.schema("so string, customer string, file_id bigint").parquet(f"{self.root}/exceptions")
        rows = listings.join(F.broadcast(days), "file_id")
        return write_once(rows.groupBy("so", "customer").agg(F.min("day").alias("listed")), "first-listed")

    def audit(self, scopes: DataFrame, until: dt.date | None = None, rules: AuditRules | None = None) -> "ConformedAudit":
        """The audit of some jobs, as of the end of a day if one is given."""
        return ConformedAudit(self, scopes, until, rules)


class ConformedAudit(Audit):
    """The audit over a store's tables; it reads only files that were current on its day."""

    def __init__(self, store: ConformedStore, scopes: DataFrame, until: dt.date | None = None, rules: AuditRules | None = None):
        self.store, self._scopes, self.rules = store, scopes, rules or AuditRules()
        self.files = store.files if until is None else store.files.where(F.to_date("modified_at") <= F.lit(until))

    @cached_property
    def folder_status(self) -> DataFrame:
        return write_once(files.folder_states(self.files), "folder-status")

    @cached_property
    def latest_base(self) -> DataFrame:
        return files.latest_base_file(self.files)

    @cached_property
    def base(self) -> DataFrame:
        """Rows of the current Base files; partitions of older ones are pruned while the query runs."""
        readable = self.latest_base.join(self.failed, "folder", "left_anti").select("file_id")
        return self.store.table("base").join(F.broadcast(readable), "file_id", "left_semi")

    @cached_property
    def customers(self) -> DataFrame:
        """Not written, so that they keep the buckets of the stored rows."""
        return customer_survivorship(self.base)

    @cached_property
    def links(self) -> DataFrame:
        readable = self.files.where(F.col("file_name") != "").join(self.failed, "folder", "left_anti").select("file_id")
        rows = self.store.table("links").join(F.broadcast(readable), "file_id", "left_semi")
        return rows.select("folder", "role", "customer", "partner").distinct()

    @cached_property
    def enriched(self) -> DataFrame:
        return partner_enrichment(self.links, self.scopes, self.master, split_hot=True)

    @cached_property
    def exceptions(self) -> DataFrame:
        rows = self.store.spark.read.parquet(f"{self.store.root}/exceptions")
        return last_exceptions(rows.join(F.broadcast(self.files.select("file_id")), "file_id", "left_semi")).drop("precedence")

    @cached_property
    def fanout(self) -> DataFrame:
        """Customers kept after exceptions with their link counts, joined where both are stored."""
        counted = with_fanout(self.customers, self.links)
        kept = flag_exceptions(counted, self.exceptions).where(~F.col("excepted"))
        return kept.join(F.broadcast(self.scopes.select("job", "folder")), "folder")

    @cached_property
    def link_coverage(self) -> DataFrame:
        return link_coverage(self.fanout, self.links, self.audited_scopes)


def changed_scopes(listing: DataFrame, scopes: DataFrame) -> DataFrame:
    """``day`` and ``job``: the days that changed a job's report, by exports of its folders or an exception list of any folder.

    ``since`` is the last day up to then on which exports of the job arrived.
    """
    is_list = F.coalesce(F.col("file_name") == files.EXCEPTION_FILE_NAME, F.lit(False))
    arrived = listing.select(F.to_date("modified_at").alias("day"), "folder", is_list.alias("list")).where(F.col("day").isNotNull())
    own = arrived.where(~F.col("list")).join(scopes.select("job", "folder"), "folder").select("day", "job", F.col("day").alias("since"))
    lists = F.broadcast(arrived.where("list").select("day").distinct())
    by_list = scopes.select("job").distinct().join(lists, how="cross").select("day", "job", F.lit(None).cast("date").alias("since"))
    days = own.unionByName(by_list).groupBy("job", "day").agg(F.max("since").alias("since"))
    so_far = F.max("since").over(Window.partitionBy("job").orderBy("day"))
    return days.withColumn("since", so_far).where(F.col("since").isNotNull())


def mismatch_ageing(store: ConformedStore, scopes: DataFrame) -> DataFrame:
    """When each customer's mismatch appeared and was resolved, over all days on which files arrived.

    A job is audited again only on days that brought exports of its folders; in
    between its verdicts stay the same.  Exception lists only take customers out
    of the report, so these audits run without them, and a customer's mismatches
    count until the day it is first listed.  Days on which a folder cannot be
    audited are skipped for it.  One row per job, folder, customer and unbroken
    period.
    """
    spark = store.spark
    scopes = write_once(scopes.select("job", "folder", F.col("pos").cast("int").alias("pos")).dropDuplicates(["job", "folder"]), "scopes")
    changed = write_once(changed_scopes(store.files, scopes), "changed-jobs")
    latest = store.files.agg(F.max(F.to_date("modified_at"))).first()[0]
    root = new_work_dir(spark, "mismatches-by-day")

    def audit_day(day: dt.date) -> DataFrame:
        jobs = changed.where((F.col("day") == F.lit(day)) & (F.col("since") == F.lit(day))).select("job")
        audit = store.audit(scopes.join(jobs, "job", "left_semi"), until=day)
        audited = write_once(audit.audited_scopes.select("job", "folder", F.lit(day).alias("since")), "audited-day")
        if audited.limit(1).count():
            audit.exceptions = spark.createDataFrame([], "so string, customer string, comment_om string")
            # Read by the job lookup and by the audit itself.
            audit.customers, audit.links = write_once(audit.customers, "customers"), write_once(audit.links, "links")
            labels = F.sort_array(F.collect_set("comment_md_analyst")).alias("labels")
            audit.mismatches.groupBy("job", "folder", "so", "customer").agg(labels).write.parquet(f"{root}/since={day}")
        return audited

    found = spark.createDataFrame([], "job string, folder string, so string, customer string, labels array<string>, since date")
    audited = spark.createDataFrame([], "job string, folder string, since date")
    # The days do not depend on each other, and a single small day leaves most of a cluster idle.
    with ThreadPoolExecutor(AT_ONCE) as pool:
        audited = reduce(DataFrame.unionByName, pool.map(audit_day, [r.since for r in changed.select("since").distinct().collect()]), audited)
    if audited.limit(1).count():
        found = spark.read.schema(found.schema).parquet(root)
    return _periods(found.join(store.first_listed(), ["so", "customer"], "left"), audited.join(changed, ["job", "since"]), latest)


def _periods(found: DataFrame, audited: DataFrame, latest: dt.date | None) -> DataFrame:
    """Unbroken runs of audited days on which a customer has a mismatch and is not ``listed`` yet."""
    order = Window.partitionBy("job", "folder").orderBy("day")
    days = audited.select("*", F.row_number().over(order).alias("turn"), F.lead("day").over(order).alias("next_day"))
    by_customer = Window.partitionBy("job", "folder", "customer").orderBy("turn")
    kept = found.join(F.broadcast(days), ["job", "folder", "since"]).where(F.col("listed").isNull() | (F.col("day") < F.col("listed")))
    rows = kept.withColumn("run", F.col("turn") - F.row_number().over(by_customer))
    last = F.max_by(F.struct("next_day", "labels"), "turn").alias("last")
    return (
        rows.groupBy("job", "folder", "customer", "run")
        .agg(F.min("day").alias("opened"), last)
        .select(
            "job",
            "folder",
            "customer",
            "opened",
            F.col("last.next_day").alias("resolved"),
            F.date_diff(F.coalesce("last.next_day", F.lit(latest).cast("date")), "opened").alias("days_open"),
            F.col("last.labels").alias("labels"),
        )
    )
