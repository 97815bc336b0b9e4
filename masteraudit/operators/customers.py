"""One record per customer: survivorship, effective sales organisation, master lookup.

All reductions are ``groupBy`` aggregations with map-side partial
aggregation, so a customer number repeated in a third of all rows (the blank
customer, say) never has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masteraudit.functions import has_cyrillic, strip_ws
from masteraudit.sources.ingest import ATTRIBUTES

FIRST_ROW_COLUMNS = ("so", *[a for a in ATTRIBUTES if a != "name"], "block1", "block2")


def customer_survivorship(base: DataFrame, by: tuple[str, ...] = ("folder",)) -> DataFrame:
    """Reduce conformed Base rows to one record per (folder, customer).

    Every column comes from the row with the smallest ``row_no``, blank or
    not, except the name: the smallest stripped name (by code point) with a
    Russian letter, else the smallest non-blank name, else ''.
    """
    name = strip_ws("name")
    first = F.min(F.struct("row_no", *FIRST_ROW_COLUMNS, name.alias("first_name"))).alias("_first")
    grouped = base.groupBy(*by, "customer").agg(
        first,
        F.min(F.when(has_cyrillic(name), name)).alias("_cyr"),
        F.min(F.when(name != "", name)).alias("_any"),
        F.count("*").alias("n_rows"),
    )
    return grouped.select(
        *by,
        "customer",
        F.col("_first.so").alias("so"),
        F.coalesce("_cyr", "_any", F.lit("")).alias("name"),
        *[F.col(f"_first.{c}").alias(c) for c in ATTRIBUTES if c != "name"],
        F.col("_first.block1").alias("block1"),
        F.col("_first.block2").alias("block2"),
        "n_rows",
        F.col("_first.row_no").alias("first_row_no"),
        F.col("_first.first_name").alias("first_name"),
    )


def effective_so(so: str = "so", folder: str = "folder"):
    """The sales organisation a customer is audited under: its own, else its folder."""
    return F.when(F.col(so) != "", F.col(so)).otherwise(F.col(folder))


def effective_sales_org(customers: DataFrame) -> DataFrame:
    return customers.select("folder", "customer", effective_so().alias("eff_so"))


def job_master_lookup(customers: DataFrame, scopes: DataFrame) -> DataFrame:
    """Job-wide partner attributes: per (job, customer), the record of the earliest folder."""
    members = customers.join(scopes.select("job", "folder", "pos"), "folder")
    picked = members.groupBy("job", "customer").agg(
        F.min(F.struct("pos", "folder", "name", "tax_id", "block1", "block2")).alias("_m")
    )
    return picked.select(
        "job",
        "customer",
        F.col("_m.folder").alias("source_folder"),
        F.col("_m.name").alias("name"),
        F.col("_m.tax_id").alias("tax_id"),
        F.col("_m.block1").alias("block1"),
        F.col("_m.block2").alias("block2"),
    )


def cross_folder_customer_conflicts(customers: DataFrame, scopes: DataFrame, master: DataFrame) -> DataFrame:
    """Customers of several folders of a job whose records disagree with the winner's."""
    members = customers.join(scopes.select("job", "folder"), "folder").alias("c")
    m = master.alias("m")
    joined = members.join(m, ["job", "customer"]).where(F.col("c.folder") != F.col("m.source_folder"))
    fields = F.filter(
        F.array(
            *[F.when(F.col(f"c.{f}") != F.col(f"m.{f}"), F.lit(f)) for f in ("name", "tax_id", "block1", "block2")]
        ),
        lambda x: x.isNotNull(),
    )
    return joined.select(
        "job",
        "customer",
        F.col("m.source_folder").alias("winner_folder"),
        F.col("c.folder").alias("other_folder"),
        fields.alias("fields"),
    ).where(F.size("fields") > 0)


def duplicate_base_rows_report(base: DataFrame) -> DataFrame:
    """Customers exported in several Base rows, and where the surviving name came from."""
    stripped_tax = strip_ws("tax_id")
    stripped_name = strip_ws("name")
    extra = base.groupBy("folder", "customer").agg(
        F.count_distinct(F.when(stripped_tax != "", stripped_tax)).alias("n_tax_ids"),
        F.count_distinct(F.when(stripped_name != "", stripped_name)).alias("n_names"),
    )
    survivors = customer_survivorship(base).where(F.col("n_rows") > 1)
    return survivors.join(extra, ["folder", "customer"]).select(
        "folder",
        "customer",
        "n_rows",
        "first_row_no",
        (F.col("name") != F.coalesce("first_name", F.lit(""))).alias("name_from_later_row"),
        "n_tax_ids",
        "n_names",
    )
