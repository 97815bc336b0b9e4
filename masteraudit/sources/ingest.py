"""Conformed input rows: current customer masters, distinct links, exceptions.

These steps turn the decoded export rows into the canonical tables every
audit stage reads.  They are narrow projections plus one aggregation each;
the small per-file tables (current Base, swap flags, failed folders) are
joined in and left to the planner's size-checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masteraudit.functions import blank_nulls, code
from masteraudit.functions.ids import blank_id, with_repaired
from masteraudit.rules import BILL_TO_CODE
from masteraudit.session import write_once
from masteraudit.sources.files import GLOBAL_EXCEPTION_PATH, failed_folders, latest_base_file

ATTRIBUTES = ("name", "tax_id", "cgrp", "grp4", "search_term2", "sdst", "a7")
BASE_COLUMNS = ("folder", "row_no", "so", "customer", *ATTRIBUTES, "block1", "block2")


def block_swap_counts(base_rows: DataFrame, base_files: DataFrame) -> DataFrame:
    """For each given Base file: 'M' counts of both block columns and the swap flag.

    Every raw row counts, repeated customers and blank keys included.  The
    columns are exchanged only when the second has strictly more 'M'.
    """
    counts = (
        base_rows.join(base_files.select("file_id"), "file_id", "left_semi")
        .groupBy("file_id")
        .agg(
            F.count_if(code("block1") == BILL_TO_CODE).alias("m1"),
            F.count_if(code("block2") == BILL_TO_CODE).alias("m2"),
        )
    )
    return base_files.select("folder", "file_id").join(counts, "file_id", "left").select(
        "folder",
        "file_id",
        F.coalesce("m1", F.lit(0)).cast("bigint").alias("m1"),
        F.coalesce("m2", F.lit(0)).cast("bigint").alias("m2"),
        (F.coalesce("m2", F.lit(0)) > F.coalesce("m1", F.lit(0))).alias("swapped"),
    )


def block_swap_detection(export_files: DataFrame, base_rows: DataFrame) -> DataFrame:
    """Swap flags of the current Base file of every folder."""
    return block_swap_counts(base_rows, latest_base_file(export_files))


def conform_base_rows(base_rows: DataFrame, swaps: DataFrame) -> DataFrame:
    """Conform the rows of the Base files listed in ``swaps`` (file_id, swapped).

    ``so`` is repaired, ``customer`` becomes its join key, other cells only
    lose null words; block columns are exchanged for swapped files.
    """
    rows = with_repaired(base_rows.join(swaps.select("file_id", "swapped"), "file_id"), ids={"so": "so"}, keys={"customer": "customer"})
    swapped = F.col("swapped")
    return rows.select(
        "file_id",
        "folder",
        "row_no",
        "so",
        "customer",
        *[blank_nulls(c).alias(c) for c in ATTRIBUTES],
        F.when(swapped, blank_nulls("block2")).otherwise(blank_nulls("block1")).alias("block1"),
        F.when(swapped, blank_nulls("block1")).otherwise(blank_nulls("block2")).alias("block2"),
    )


def base_ingest(
    export_files: DataFrame,
    base_rows: DataFrame,
    *,
    include_failed: bool = False,
    swaps: DataFrame | None = None,
    failed: DataFrame | None = None,
) -> DataFrame:
    """Conformed rows of each folder's current Base file.

    Older Base files are never read.  Folders with an unreadable export are
    left out unless ``include_failed``.  ``swaps`` and ``failed`` may be
    passed in when already computed.
    """
    # Written, so that the planner knows its size and no task gets all rows of a file.
    swaps = swaps if swaps is not None else write_once(block_swap_detection(export_files, base_rows), "block-swaps")
    if not include_failed:
        swaps = swaps.join(failed if failed is not None else failed_folders(export_files), "folder", "left_anti")
    return conform_base_rows(base_rows, swaps)


def link_keys(partner_links: DataFrame) -> DataFrame:
    """Partner-link rows with repaired keys and a flag for blank keys."""
    flagged = partner_links.withColumn("blank_key", blank_id("customer") | blank_id("partner"))
    keyed = with_repaired(flagged, keys={"customer": "customer", "partner": "partner"})
    return keyed.select("file_id", "folder", "role", "customer", "partner", "blank_key")


def link_ingest(export_files: DataFrame, partner_links: DataFrame, failed: DataFrame | None = None) -> DataFrame:
    """Distinct customer-to-partner links per folder and role, old files included.

    Rows with a blank key are rejected (see ``rejected_link_counts``); folders
    with an unreadable export are left out.
    """
    failed = failed if failed is not None else failed_folders(export_files)
    keyed = link_keys(partner_links.join(failed, "folder", "left_anti"))
    link = ["folder", "role", "customer", "partner"]
    # Dealt out by link first: few links repeat, so a task that reads a large
    # piece of a file would keep nearly all of its links in memory to find them.
    return keyed.where(~F.col("blank_key")).select(*link).repartition(*link).dropDuplicates(link)


def rejected_link_counts(export_files: DataFrame, partner_links: DataFrame) -> DataFrame:
    """Per folder and role, how many link rows were rejected for a blank key."""
    keyed = link_keys(partner_links.join(failed_folders(export_files), "folder", "left_anti"))
    return keyed.groupBy("folder", "role").agg(F.count_if("blank_key").alias("n_rejected"))


def exception_order(export_files: DataFrame) -> DataFrame:
    """Precedence of exception files: by path, the global list last."""
    return export_files.select(
        "file_id",
        "path",
        (F.col("path") == GLOBAL_EXCEPTION_PATH).alias("is_global"),
    )


def exception_keys(exception_rows: DataFrame, export_files: DataFrame) -> DataFrame:
    """Exception rows with repaired keys and their precedence, blank keys dropped."""
    return listed_exceptions(exception_rows.where(~blank_id("so") & ~blank_id("customer")), export_files)


def listed_exceptions(exception_rows: DataFrame, export_files: DataFrame) -> DataFrame:
    """Exception rows with repaired keys and their precedence."""
    order = exception_order(export_files)
    rows = with_repaired(exception_rows, ids={"so": "so"}, keys={"customer": "customer"})
    return (
        rows.join(order, "file_id", "left")
        .select(
            "so",
            "customer",
            F.coalesce("comment_om", F.lit("")).alias("comment_om"),
            "file_id",
            F.struct(
                F.coalesce("is_global", F.lit(False)).alias("is_global"),
                F.coalesce("path", F.lit("")).alias("path"),
                "row_no",
            ).alias("precedence"),
        )
    )


def exception_consolidation(exception_rows: DataFrame, export_files: DataFrame) -> DataFrame:
    """One approved exception per (so, customer); the last listing wins.

    Files under the export root count in path order and the global list last;
    within a file the larger row number wins.
    """
    return last_exceptions(exception_keys(exception_rows, export_files)).drop("precedence")


def last_exceptions(keyed: DataFrame) -> DataFrame:
    """The last listing of each (so, customer), with its place among all listings."""
    last = F.max(F.struct("precedence", "comment_om")).alias("_last")
    return keyed.groupBy("so", "customer").agg(last).select("so", "customer", "_last.comment_om", "_last.precedence")
