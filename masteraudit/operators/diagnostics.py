"""Run diagnostics: link coverage, orphans, stage funnel, summaries and samples.

Fan-out counts (rows after each role's join) are computed from per-customer
link counts, max(1,#BP) * max(1,#PY) * max(1,#ZY), so the multiplied rows are
never materialised just to be counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from masteraudit.functions import code
from masteraudit.rules import BILL_TO, BILL_TO_CODE, ROLES, VERDICT_LABELS

VERDICT_CODES = tuple(VERDICT_LABELS)


def link_counts(links: DataFrame) -> DataFrame:
    """Per (folder, customer): number of BP, PY and ZY links."""
    return links.groupBy("folder", "customer").agg(
        *[F.count_if(F.col("role") == r).alias(f"n_{r.lower()}") for r in ROLES]
    )


def with_fanout(kept: DataFrame, links: DataFrame) -> DataFrame:
    """Kept customers with their link counts and row multiplicities after each join."""
    counts = link_counts(links)
    out = kept.join(counts, ["folder", "customer"], "left").fillna(0, subset=["n_bp", "n_py", "n_zy"])
    one = F.lit(1)
    after_bp = F.greatest("n_bp", one)
    after_py = after_bp * F.greatest("n_py", one)
    return out.withColumns(
        {"rows_bp": after_bp, "rows_py": after_py, "rows_zy": after_py * F.greatest("n_zy", one)}
    )


def link_coverage(fanout: DataFrame, links: DataFrame, audited: DataFrame) -> DataFrame:
    """Per job, folder and role: rows after the role's join, matched and unmatched, and links."""
    agg = fanout.groupBy("job", "folder").agg(
        F.sum("rows_bp").alias("r_BP"),
        F.sum("n_bp").alias("m_BP"),
        F.sum("rows_py").alias("r_PY"),
        F.sum(F.col("rows_bp") * F.col("n_py")).alias("m_PY"),
        F.sum("rows_zy").alias("r_ZY"),
        F.sum(F.col("rows_py") * F.col("n_zy")).alias("m_ZY"),
    )
    per_role = F.explode(
        F.array(*[F.struct(F.lit(r).alias("role"), F.col(f"r_{r}").alias("n_rows"), F.col(f"m_{r}").alias("n_matched")) for r in ROLES])
    )
    long = audited.select("job", "folder").join(agg, ["job", "folder"], "left").select("job", "folder", per_role.alias("x"))
    n_links = links.groupBy("folder", "role").agg(F.count("*").alias("n_links"))
    return (
        long.select("job", "folder", "x.*")
        .join(n_links, ["folder", "role"], "left")
        .select(
            "job",
            "folder",
            "role",
            F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
            F.coalesce("n_matched", F.lit(0)).cast("bigint").alias("n_matched"),
            (F.coalesce("n_rows", F.lit(0)) - F.coalesce("n_matched", F.lit(0))).cast("bigint").alias("n_unmatched"),
            F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        )
    )


def unmatched_link_samples(fanout: DataFrame, n: int = 15) -> DataFrame:
    """Per job, folder and role: the first ``n`` rows left without a partner.

    Rows are ordered by the customer's first Base row, then customer; a
    customer repeats as often as fan-out repeats it.  Only the first ``n``
    customers of each group can contribute, so at most n * n rows are ranked.
    """
    per_role = F.explode(
        F.array(
            F.struct(F.lit("BP").alias("role"), (F.col("n_bp") == 0).alias("unmatched"), F.lit(1).alias("mult")),
            F.struct(F.lit("PY").alias("role"), (F.col("n_py") == 0).alias("unmatched"), F.col("rows_bp").alias("mult")),
            F.struct(F.lit("ZY").alias("role"), (F.col("n_zy") == 0).alias("unmatched"), F.col("rows_py").alias("mult")),
        )
    )
    rows = fanout.select("job", "folder", "customer", "first_row_no", per_role.alias("x")).select(
        "job", "folder", "customer", "first_row_no", "x.*"
    ).where("unmatched")
    by_order = Window.partitionBy("job", "folder", "role").orderBy("first_row_no", "customer")
    first = rows.withColumn("_c", F.row_number().over(by_order)).where(F.col("_c") <= n)
    copies = first.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.least(F.col("mult"), F.lit(n)).cast("int"))))
    by_row = Window.partitionBy("job", "folder", "role").orderBy("_c", "_copy")
    return (
        copies.withColumn("rank", F.row_number().over(by_row).cast("int"))
        .where(F.col("rank") <= n)
        .select("job", "folder", "role", "rank", "customer")
    )


def orphan_diagnosis(mismatches: DataFrame, links: DataFrame) -> DataFrame:
    """For mismatch rows without any partner: does the customer appear in the link files?"""
    blank = (F.col("bp") == "") & (F.col("py") == "") & (F.col("zy") == "")
    orphan_rows = mismatches.where(blank)
    n_rows = orphan_rows.groupBy("job", "folder").agg(F.count("*").alias("n_orphan_rows"))
    orphans = orphan_rows.select("job", "folder", "customer").distinct()
    roles = F.explode(F.array(*[F.lit(r) for r in ROLES])).alias("role")
    grid = orphans.select("job", "folder", "customer", roles)
    has_file = links.groupBy("folder", "role").agg(F.lit(True).alias("has_file"))
    as_customer = links.groupBy("folder", "role", "customer").agg(F.count("*").alias("as_customer"))
    as_partner = links.groupBy("folder", "role", F.col("partner").alias("customer")).agg(F.count("*").alias("as_partner"))
    return (
        grid.join(has_file, ["folder", "role"], "left")
        .join(as_customer, ["folder", "role", "customer"], "left")
        .join(as_partner, ["folder", "role", "customer"], "left")
        .join(n_rows, ["job", "folder"])
        .select(
            "job",
            "folder",
            "customer",
            "role",
            F.coalesce("has_file", F.lit(False)).alias("has_file"),
            F.coalesce("as_customer", F.lit(0)).cast("bigint").alias("as_customer"),
            F.coalesce("as_partner", F.lit(0)).cast("bigint").alias("as_partner"),
            "n_orphan_rows",
        )
    )


def verdict_counts(checked: DataFrame) -> DataFrame:
    """Per job and folder: checked rows by verdict, bill-to BPs and largest fan-out.

    Every row of ``checked`` stands for ``n`` rows.  They are first counted per
    customer (one shuffle on the customer key), then the small per-customer
    table is summed per folder.
    """

    def rows(condition: Column, name: str) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0)).alias(name)

    per_customer = checked.groupBy("job", "folder", "customer").agg(
        F.sum("n").alias("_rows"),
        rows(F.col("verdict") == "", "_clean"),
        *[rows(F.col("verdict") == v, f"_{v.lower()}") for v in VERDICT_CODES],
        rows(F.col("bp_type") == BILL_TO, "_bp_bill_to"),
    )
    return per_customer.groupBy("job", "folder").agg(
        F.sum("_rows").cast("bigint").alias("n_checked"),
        F.sum("_clean").cast("bigint").alias("n_clean"),
        *[F.sum(f"_{v.lower()}").cast("bigint").alias(f"n_{v.lower()}") for v in VERDICT_CODES],
        F.sum("_bp_bill_to").cast("bigint").alias("n_bp_bill_to"),
        F.max("_rows").cast("bigint").alias("max_fanout"),
    )


def _zero(cols):
    return {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in cols}


def verdict_pivot(counts: DataFrame, audited: DataFrame) -> DataFrame:
    """Verdict counts per job and audited folder, one column per verdict."""
    cols = ["n_clean", *[f"n_{v.lower()}" for v in VERDICT_CODES]]
    out = audited.select("job", "folder").join(counts, ["job", "folder"], "left")
    return out.select("job", "folder", *[v.alias(k) for k, v in _zero(cols).items()])


def stage_funnel(fanout: DataFrame, customers_in_job: DataFrame, counts: DataFrame, audited: DataFrame) -> DataFrame:
    """Rows at each audit stage per job and audited folder."""
    stages = customers_in_job.groupBy("job", "folder").agg(
        F.count("*").alias("n_customers"), F.count_if(~F.col("excepted")).alias("n_after_exceptions")
    )
    joined = fanout.groupBy("job", "folder").agg(F.sum("rows_zy").alias("n_joined"))
    mism = counts.select(
        "job",
        "folder",
        F.col("n_checked").alias("n_after_filters"),
        (F.col("n_checked") - F.col("n_clean")).alias("n_mismatches"),
        "max_fanout",
    )
    cols = ["n_customers", "n_after_exceptions", "n_joined", "n_after_filters", "n_mismatches", "max_fanout"]
    out = (
        audited.select("job", "folder")
        .join(stages, ["job", "folder"], "left")
        .join(joined, ["job", "folder"], "left")
        .join(mism, ["job", "folder"], "left")
    )
    return out.select("job", "folder", *[v.alias(k) for k, v in _zero(cols).items()])


def run_summary_alarm(
    customers: DataFrame,
    counts: DataFrame,
    fanout: DataFrame,
    audited: DataFrame,
    layouts: DataFrame,
    threshold: int,
) -> DataFrame:
    """Per job and audited folder: bill-tos, bill-to BPs, mismatches, V6 rows, suggestions, alarm.

    ``fanout`` gives the suggestion pairs per tax key, so none is built to be counted.
    ``layouts``: (folder, has_block1) for the folder's current Base file;
    without a primary block column the bill-to count is -1.
    """
    bill_tos = customers.groupBy("folder").agg(F.count_if(code("block1") == BILL_TO_CODE).alias("_m"))
    sugg = fanout.groupBy("job", "folder").agg(F.sum("pairs").alias("n_suggestions"))
    out = (
        audited.select("job", "folder")
        .join(bill_tos, "folder", "left")
        .join(layouts, "folder", "left")
        .join(counts, ["job", "folder"], "left")
        .join(sugg, ["job", "folder"], "left")
    )
    n_v6 = F.coalesce("n_v6", F.lit(0)).cast("bigint")
    return out.select(
        "job",
        "folder",
        F.when(F.coalesce("has_block1", F.lit(True)), F.coalesce("_m", F.lit(0))).otherwise(F.lit(-1)).cast("bigint").alias("m_block1"),
        F.coalesce("n_bp_bill_to", F.lit(0)).cast("bigint").alias("n_bp_bill_to"),
        F.coalesce(F.col("n_checked") - F.col("n_clean"), F.lit(0)).cast("bigint").alias("n_mismatches"),
        n_v6.alias("n_v6"),
        F.coalesce("n_suggestions", F.lit(0)).cast("bigint").alias("n_suggestions"),
        (n_v6 > threshold).alias("alarm"),
    )


def flag_distribution(checked: DataFrame) -> DataFrame:
    """How account types and the customer-equals-BP flag are distributed per folder; a row stands for ``n`` rows."""
    combos = checked.groupBy("job", "folder", "cust_type", "bp_type", "cust_is_bp").agg(F.sum("n").alias("_n"))
    flags = F.explode(
        F.array(
            F.struct(F.lit("cust_type").alias("flag"), F.col("cust_type").alias("value")),
            F.struct(F.lit("bp_type").alias("flag"), F.col("bp_type").alias("value")),
            F.struct(
                F.lit("check_cust_bp").alias("flag"),
                F.when(F.col("cust_is_bp"), F.lit("TRUE")).otherwise(F.lit("FALSE")).alias("value"),
            ),
        )
    )
    return (
        combos.select("job", "folder", "_n", flags.alias("f"))
        .groupBy("job", "folder", "f.flag", "f.value")
        .agg(F.sum("_n").cast("bigint").alias("n_rows"))
        .select("job", "folder", "flag", "value", "n_rows")
    )


def exclusion_reason_breakdown(in_job: DataFrame) -> DataFrame:
    """Per job and folder, how many customers were excepted, filtered (by reason) or audited."""
    reason = (
        F.when(F.col("excepted"), F.lit("exception"))
        .when(F.col("reason") != "", F.col("reason"))
        .otherwise(F.lit("audited"))
    )
    return in_job.groupBy("job", "folder", reason.alias("reason")).agg(F.count("*").alias("n_customers"))
