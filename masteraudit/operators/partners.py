"""Partner links: enrichment, the BP -> PY -> ZY chain and link diagnostics.

The central payer of a national chain can be named by a tenth of all links.
Where links are stored, enrichment finds such partners first and sends their few
master rows to every task, so their links spread over all of them.  Where links
would have to be made twice for that, it relies on AQE's skew-join split.
Counts per partner are aggregated map-side before any shuffle, so the hot
partner costs one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from masteraudit.functions import code, contains_any, repair_id
from masteraudit.operators.checks import compared
from masteraudit.rules import BILL_TO_CODE, ROLES
from masteraudit.session import write_once
from masteraudit.sources.files import PARTNER_ROLES, role_files

PARTNER_ATTRIBUTES = ("name", "tax_id", "block1", "block2")


# A partner is hot if it is named by more than one in this many links of all jobs, so there are fewer hot partners than this.
HOT_SHARE = 1000


def hot_partners(in_job: DataFrame) -> DataFrame:
    """``job`` and ``partner`` of the partners that more than one in ``HOT_SHARE`` of all rows name."""
    named = in_job.groupBy("job", "partner").agg(F.count("*").alias("_n"))
    least = named.agg((F.sum("_n") / HOT_SHARE).alias("_least"))
    return named.join(F.broadcast(least), F.col("_n") > F.col("_least")).select("job", "partner")


def with_master_rows(in_job: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join on ``job`` and ``partner``, of which ``lookup`` has one row each; no hot partner fills a task.

    Links of hot partners get their master row by broadcast.  They then pass
    through the shuffled join under keys of their own, which match nothing.
    """
    keys = ["job", "partner"]
    found = [c for c in lookup.columns if c not in keys]
    few = F.broadcast(hot_partners(in_job)).join(lookup, keys, "left").select(*keys, F.struct(*found).alias("_hot"))
    named = F.concat(F.lit("="), "partner")
    sent = in_job.join(F.broadcast(few), keys, "left").withColumn(
        "_key", F.when(F.col("_hot").isNull(), named).otherwise(F.xxhash64("folder", "role", "customer").cast("string"))
    )
    joined = sent.join(lookup.withColumn("_key", named).drop("partner"), ["job", "_key"], "left")
    return joined.withColumns({c: F.coalesce(f"_hot.{c}", c) for c in found}).drop("_hot", "_key")


def partner_enrichment(
    links: DataFrame, scopes: DataFrame, master: DataFrame, keep: Sequence[str] = (), split_hot: bool = False
) -> DataFrame:
    """Each link of a job's folders with the partner's master attributes for that job.

    A partner absent from the job's lookup keeps its number, ``matched`` is
    false and its attributes are ''.  Columns of ``links`` named in ``keep`` stay.
    ``split_hot`` reads the links once more to spread those of hot partners.
    """
    in_job = links.join(scopes.select("job", "folder"), "folder")
    lookup = master.select(
        "job",
        F.col("customer").alias("partner"),
        F.lit(True).alias("_hit"),
        *[F.col(a).alias(f"p_{a}") for a in PARTNER_ATTRIBUTES],
    )
    joined = with_master_rows(in_job, lookup) if split_hot else in_job.join(lookup, ["job", "partner"], "left")
    return joined.select(
        "job",
        "folder",
        "role",
        "customer",
        "partner",
        *keep,
        F.coalesce("_hit", F.lit(False)).alias("matched"),
        *[F.coalesce(f"p_{a}", F.lit("")).alias(f"p_{a}") for a in PARTNER_ATTRIBUTES],
    )


def role_side(enriched: DataFrame, role: str) -> DataFrame:
    """The links of one role, named for the report (``bp``, ``bp_name``...)."""
    r = role.lower()
    return enriched.where(F.col("role") == role).select(
        "job",
        "folder",
        "customer",
        F.col("partner").alias(r),
        *[F.col(f"p_{a}").alias(f"{r}_{a}") for a in PARTNER_ATTRIBUTES],
    )


def role_columns(role: str) -> list[str]:
    r = role.lower()
    return [r, *[f"{r}_{a}" for a in PARTNER_ATTRIBUTES]]


def role_chain_join(kept: DataFrame, enriched: DataFrame, to_check: bool = False) -> DataFrame:
    """Join customers to their BP, PY and ZY links, one row per combination.

    A role without links contributes one blank partner, so a customer has
    max(1,#BP) * max(1,#PY) * max(1,#ZY) rows; the customer's own number is
    never filled in.  All three joins share the key (job, folder, customer),
    so the customer side is shuffled once.  ``enriched`` is read once a role,
    so it should be written.  ``to_check`` adds what verdicts compare.
    """
    out = kept.withColumns(compared("customer")) if to_check else kept
    for role in ROLES:
        side, r = role_side(enriched, role), role.lower()
        if to_check:
            # Of payers and ZY partners only the numbers are compared.
            side = side.withColumns({c: made for c, made in compared(r, f"{r}_").items() if role == "BP" or c == f"_{r}"})
        out = out.join(side, ["job", "folder", "customer"], "left")
    blanks = {c: F.coalesce(F.col(c), F.lit("")) for role in ROLES for c in role_columns(role)}
    return out.withColumns(blanks)


def counted_chain(kept: DataFrame, links: DataFrame, scopes: DataFrame, master: DataFrame) -> DataFrame:
    """The rows of ``role_chain_join`` as counts: ``roles_agree`` and ``n`` per customer and bill-to.

    A verdict depends on the bill-to and on whether payer and ZY name the same
    account, so the three partner lists stay apart.  A bill-to agrees with at
    most one of all payer and ZY combinations; the others only need counting.
    Payers and ZY partners need no attributes, so only bill-tos are looked up.
    """
    has = {r: f"_{r.lower()}" for r in ROLES}
    held = links.groupBy("folder", "customer", "partner").agg(*[F.bool_or(F.col("role") == r).alias(c) for r, c in has.items()])
    lists = held.groupBy("folder", "customer").agg(F.count_if("_py").alias("_n_py"), F.count_if("_zy").alias("_n_zy"))
    billed = held.where("_bp").select("folder", F.lit("BP").alias("role"), "customer", "partner", (F.col("_py") & F.col("_zy")).alias("_same"))
    side = partner_enrichment(billed, scopes, master, keep=["_same"]).select(
        "job",
        "folder",
        "customer",
        "_same",
        F.col("partner").alias("bp"),
        *[F.col(f"p_{a}").alias(f"bp_{a}") for a in PARTNER_ATTRIBUTES],
    )
    none, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    payers, others = F.coalesce("_n_py", none), F.coalesce("_n_zy", none)
    agreeing = F.coalesce("_same", (payers == 0) & (others == 0)).cast("long")
    counts = F.array(
        F.struct(F.lit(True).alias("roles_agree"), agreeing.alias("n")),
        F.struct(F.lit(False).alias("roles_agree"), (F.greatest(payers, one) * F.greatest(others, one) - agreeing).alias("n")),
    )
    rows = kept.join(lists, ["folder", "customer"], "left").join(side, ["job", "folder", "customer"], "left")
    return (
        rows.select(*kept.columns, *[F.coalesce(c, F.lit("")).alias(c) for c in role_columns("BP")], F.explode(counts).alias("_count"))
        .select("*", "_count.*")
        .drop("_count")
        .where(F.col("n") > 0)
    )


def multi_link_customers(links: DataFrame) -> DataFrame:
    """Customers with two or more distinct partners in a role."""
    return (
        links.groupBy("folder", "role", "customer")
        .agg(F.count("*").alias("n_partners"), F.sort_array(F.collect_list("partner")).alias("partners"))
        .where(F.col("n_partners") >= 2)
    )


def payer_load(links: DataFrame) -> DataFrame:
    """Bill-to partners ranked by how many customers each serves per folder.

    The rank is 1 plus the number of partners of the folder serving more
    customers.  It is computed from the histogram of customer counts, which
    is tiny, instead of a window over all partners of a folder.
    """
    bp = links.where(F.col("role") == "BP")
    served = bp.groupBy("folder", "partner").agg(F.count("*").alias("n_customers"))
    billed = bp.groupBy("folder").agg(F.count_distinct("customer").alias("_billed"))
    hist = served.groupBy("folder", "n_customers").agg(F.count("*").alias("_k"))
    above = Window.partitionBy("folder").orderBy(F.col("n_customers").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = hist.select(
        "folder", "n_customers", (F.coalesce(F.sum("_k").over(above), F.lit(0)) + 1).cast("int").alias("rank")
    )
    return served.join(billed, "folder").join(ranks, ["folder", "n_customers"]).select(
        "folder",
        "partner",
        "n_customers",
        (F.col("n_customers") / F.col("_billed")).alias("share"),
        "rank",
    )


def dangling_partner_report(links: DataFrame, customers: DataFrame) -> DataFrame:
    """Partners that links name but that no customer master of any folder holds."""
    known = customers.select(F.col("customer").alias("partner")).distinct()
    dangling = links.join(known, "partner", "left_anti")
    return dangling.groupBy("partner").agg(
        F.count("*").alias("n_links"),
        F.count_distinct("folder", "customer").alias("n_customers"),
        F.sort_array(F.collect_set("role")).alias("roles"),
        F.sort_array(F.collect_set("folder")).alias("folders"),
    )


def current_partner_files(export_files: DataFrame) -> DataFrame:
    """The newest BP, PY and ZY file of each folder (ties by the smaller path)."""
    files = role_files(export_files).where(F.col("role").isin(*PARTNER_ROLES))
    newest = Window.partitionBy("folder", "role").orderBy(F.col("modified_at").desc(), F.col("path").asc())
    return (
        files.select("folder", "role", F.col("file_id").alias("current_file"), F.row_number().over(newest).alias("_r"))
        .where(F.col("_r") == 1)
        .drop("_r")
    )


def stale_link_report(keyed_links: DataFrame, export_files: DataFrame) -> DataFrame:
    """Links found only in older partner files of a folder and role.

    ``keyed_links``: link rows with repaired keys and their ``file_id``,
    blank keys and failed folders already removed.
    """
    current = write_once(current_partner_files(export_files), "current-partner-files")
    tagged = keyed_links.join(current, ["folder", "role"], "left").withColumn(
        "_is_current", F.coalesce(F.col("file_id") == F.col("current_file"), F.lit(False))
    )
    return (
        tagged.groupBy("folder", "role", "customer", "partner")
        .agg(F.max("_is_current").alias("_any_current"), F.count_distinct("file_id").alias("n_files"))
        .where(~F.col("_any_current"))
        .drop("_any_current")
    )


def company_billing_overview(customers: DataFrame, links: DataFrame, placeholder_tax: Sequence[str]) -> DataFrame:
    """Per tax ID over all folders: accounts, bill-tos and the accounts' bill-to partners.

    A payer is foreign when none of the company's own accounts has its number.
    The main payer serves most accounts; of several, the smallest number counts.
    """
    accounts = customers.select(
        "folder", "customer", repair_id("tax_id").alias("tax_key"), (code("block1") == BILL_TO_CODE).alias("bill_to")
    )
    # Filtered only once written: filters would repeat the repair of keys below them.
    named = (F.col("customer") != "") & (F.col("tax_key") != "") & ~contains_any("tax_key", placeholder_tax)
    accounts = write_once(accounts, "accounts").where(named)
    bill_to_links = links.where(F.col("role") == "BP").select("folder", "customer", "partner")
    paid = write_once(accounts.join(bill_to_links, ["folder", "customer"]), "paid-accounts")
    served = paid.groupBy("tax_key", "partner").agg(F.count("*").alias("n"))
    own = accounts.select("tax_key", F.col("customer").alias("partner"), F.lit(True).alias("own")).distinct()
    payers = served.join(own, ["tax_key", "partner"], "left").groupBy("tax_key").agg(
        F.count("*").alias("n_payers"),
        F.count_if(F.col("own").isNull()).alias("n_foreign_payers"),
        F.min(F.struct((-F.col("n")).alias("less"), "partner")).alias("main"),
    )
    linked = paid.select("tax_key", "folder", "customer").distinct().groupBy("tax_key").agg(F.count("*").alias("n_linked"))
    companies = accounts.groupBy("tax_key").agg(
        F.count_distinct("folder").alias("n_folders"), F.count("*").alias("n_accounts"), F.count_if("bill_to").alias("n_bill_tos")
    )
    none = F.lit(0).cast("bigint")
    return companies.join(payers, "tax_key", "left").join(linked, "tax_key", "left").select(
        "tax_key",
        "n_folders",
        "n_accounts",
        "n_bill_tos",
        (F.col("n_accounts") - F.coalesce("n_linked", none)).alias("n_unlinked"),
        F.coalesce("n_payers", none).alias("n_payers"),
        F.coalesce("n_foreign_payers", none).alias("n_foreign_payers"),
        F.coalesce("main.partner", F.lit("")).alias("main_payer"),
        F.coalesce(-F.col("main.less"), none).alias("n_main"),
    )
