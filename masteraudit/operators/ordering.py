"""Reading order, samples and collapsed views of the reports.

``sequence_within`` numbers rows 1..n inside each group in a global sort
order without a window over the whole group: rows are range-partitioned on
the sort key, numbered inside each partition, and each partition's offset
within a group comes from a small per-partition count table.  A folder that
holds a fifth of all rows is therefore numbered by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from masteraudit.operators.suggest import status_rank
from masteraudit.session import new_work_dir

_LOW_BITS = (1 << 33) - 1


def sequence_within(df: DataFrame, groups: Sequence[str], order: Sequence[Column | str], name: str = "seq") -> DataFrame:
    """Add ``name``: the 1-based position of each row inside its group, in ``order``.

    ``groups`` and ``order`` together should cover every output column, so
    rows whose relative order is not fixed are identical rows; any retry of a
    task then yields the same result.
    """
    keys = [F.col(g) for g in groups] + [F.col(o) if isinstance(o, str) else o for o in order]
    numbered = (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright("_mid", 33))
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)))
    )
    # Written once to the shared work folder: both the offset table and the
    # numbering read the same rows, and the lineage above is cut.
    spark = df.sparkSession
    path = new_work_dir(spark, "sequence")
    numbered.write.parquet(path)
    ordered = spark.read.parquet(path)
    blocks = ordered.groupBy("_pid", *groups).agg(F.min("_local").alias("_start"), F.count("*").alias("_n"))
    earlier = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    return (
        ordered.join(blocks, ["_pid", *groups])
        .withColumn(name, (F.col("_local") - F.col("_start") + F.col("_before") + 1).cast("bigint"))
        .drop("_mid", "_pid", "_local", "_start", "_n", "_before")
    )


def mismatch_report_order(mismatches: DataFrame) -> DataFrame:
    """Report order within (job, folder): verdict text, customer, bp, py, zy as strings."""
    cols = ["comment_md_analyst", "customer", "bp", "py", "zy"]
    rows = mismatches.select("job", "folder", *cols)
    return sequence_within(rows, ["job", "folder"], cols).select("job", "folder", "seq", *cols)


def suggestion_report_order(suggestions: DataFrame) -> DataFrame:
    """Report order within (job, so): tax ID, customer, candidate status, candidate."""
    rows = suggestions.select("job", "so", "tax_id", "customer", "bp_status", "bp_customer").withColumn(
        "_status", status_rank("bp_status")
    )
    ordered = sequence_within(rows, ["job", "so"], ["tax_id", "customer", "_status", "bp_customer", "bp_status"])
    return ordered.select("job", "so", "seq", "tax_id", "customer", "bp_status", "bp_customer")


def issue_collapse(mismatches: DataFrame) -> DataFrame:
    """One row per (job, folder, tax ID, BP, verdict): the first by so, customer, py, zy, with the count."""
    grouped = mismatches.groupBy("job", "folder", "tax_id", "bp", "comment_md_analyst").agg(
        F.min(F.struct("so", "customer", "py", "zy")).alias("_first"), F.count("*").alias("n_rows")
    )
    return grouped.select(
        "job", "folder", "tax_id", "bp", "comment_md_analyst", "_first.so", "_first.customer", "_first.py", "_first.zy", "n_rows"
    )


def review_sample(mismatches: DataFrame, n: int = 25, seed: int = 0) -> DataFrame:
    """Up to ``n`` report rows per job, folder and verdict, drawn uniformly without replacement.

    Each row gets a seeded hash of its key (job, folder, customer, bp, py, zy),
    unique per report row, and the ``n`` smallest are kept; the same seed
    gives the same rows.  The per-group limit is applied map-side before the
    shuffle, so a large group costs at most ``n`` rows per task.
    """
    cols = ["job", "folder", "comment_md_analyst", "customer", "bp", "py", "zy"]
    draw = F.xxhash64(F.lit(seed), "job", "folder", "customer", "bp", "py", "zy")
    ranked = mismatches.select(*cols).withColumn("_draw", draw)
    w = Window.partitionBy("job", "folder", "comment_md_analyst").orderBy("_draw", "customer", "bp", "py", "zy")
    return ranked.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n).select(*cols)


def section_routing(mismatches: DataFrame, sections: DataFrame, fallback: bool = False) -> DataFrame:
    """Report rows by section (job, folder); optionally refill empty sections by sales organisation.

    ``sections``: (job, folder) of every section.  With ``fallback``, a
    section without rows of its folder takes the job's rows whose effective
    so equals the folder, even from another folder.
    """
    cols = ["folder", "customer", "bp", "py", "zy", "comment_md_analyst"]
    secs = sections.select("job", F.col("folder").alias("section"))
    own = mismatches.select("job", F.col("folder").alias("section"), *cols).join(secs, ["job", "section"], "left_semi")
    if not fallback:
        return own.select("job", "section", *cols)
    filled = own.select("job", "section").distinct()
    empty = secs.join(filled, ["job", "section"], "left_anti")
    borrowed = mismatches.select("job", F.col("so").alias("section"), *cols).join(empty, ["job", "section"], "left_semi")
    return own.unionByName(borrowed).select("job", "section", *cols)
