"""Cheap size and concentration estimates per folder.

Distinct counts use Spark's theta sketch aggregate: it is exact while a
group holds fewer distinct values than its nominal size (2^16 here) and has
a relative standard error of about 0.4% beyond, in a fixed amount of memory
per group.  Partner shares come from one grouping-sets aggregation that
counts every (folder, role, partner) and every (folder, role) in the same
pass, combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the theta sketch's nominal entries.
THETA_LG_K = 16


def _distinct_estimate(col: str):
    # The sketch skips empty strings; a constant prefix keeps the blank key
    # countable without changing which values are distinct.
    value = F.concat(F.lit("k"), F.col(col))
    return F.theta_sketch_estimate(F.theta_sketch_agg(value, THETA_LG_K)).cast("double")


def approx_distinct_customers(base: DataFrame, links: DataFrame) -> DataFrame:
    """Estimated distinct customer keys per folder (Base) and distinct partner keys (links)."""
    customers = base.groupBy("folder").agg(_distinct_estimate("customer").alias("est_customers"))
    partners = links.groupBy("folder").agg(_distinct_estimate("partner").alias("est_partners"))
    return customers.join(partners, "folder", "full").select(
        "folder",
        F.coalesce("est_customers", F.lit(0.0)).alias("est_customers"),
        F.coalesce("est_partners", F.lit(0.0)).alias("est_partners"),
    )


def approx_heavy_partners(links: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Partners naming at least ``min_share`` of the links of their folder and role."""
    counted = links.groupingSets(
        [["folder", "role", "partner"], ["folder", "role"]], "folder", "role", "partner"
    ).agg(F.count("*").alias("n"), F.grouping_id().alias("_g"))
    totals = counted.where(F.col("_g") != 0).select("folder", "role", F.col("n").alias("_total"))
    per_partner = counted.where(F.col("_g") == 0).select("folder", "role", "partner", "n")
    return (
        per_partner.join(totals, ["folder", "role"])
        .select("folder", "role", "partner", (F.col("n") / F.col("_total")).alias("est_share"))
        .where(F.col("est_share") >= min_share)
    )
