"""Eligibility filters and verdicts of the partner audit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masteraudit.functions import code, contains_any, strip_ws
from masteraudit.rules import BILL_TO, BILL_TO_CODE, SHIP_TO, VERDICT_LABELS, AuditRules


def exclusion_reason(rules: AuditRules) -> Column:
    """Why a customer is not audited: 'name', 'group', 'block', 'tax', or '' when eligible.

    Judged on the customer's own record only.
    """
    name = F.lower(F.coalesce(F.col("name"), F.lit("")))
    blocked = F.lit(False)
    if rules.blocked_codes:
        blocked = code("block1").isin(*rules.blocked_codes) | code("block2").isin(*rules.blocked_codes)
    group = code("cgrp").isin(*rules.excluded_groups) if rules.excluded_groups else F.lit(False)
    tax = F.coalesce(strip_ws("tax_id"), F.lit(""))
    return (
        F.when(contains_any(name, [w.lower() for w in rules.name_blacklist]), F.lit("name"))
        .when(group, F.lit("group"))
        .when(blocked, F.lit("block"))
        .when(contains_any(tax, rules.placeholder_tax), F.lit("tax"))
        .otherwise(F.lit(""))
    )


def eligibility_filter(flagged_in_job: DataFrame, rules: AuditRules) -> DataFrame:
    """Per (job, folder, customer) kept after exceptions: eligible flag and reason."""
    return flagged_in_job.where(~F.col("excepted")).select(
        "job", "folder", "customer", (exclusion_reason(rules) == "").alias("eligible"), exclusion_reason(rules).alias("reason")
    )


def account_type(bill_to: Column) -> Column:
    return F.when(bill_to, F.lit(BILL_TO)).otherwise(F.lit(SHIP_TO))


def _s(name: str) -> Column:
    return F.coalesce(strip_ws(name), F.lit(""))


def compared(number: str, prefix: str = "") -> dict[str, Column]:
    """What verdicts compare of an account, to be added before accounts are joined.

    Made after the joins, these texts would be made again for every use, in a
    generated method so long that the JVM never compiles it.
    """
    return {
        f"_{number}": _s(number),
        f"_{prefix}tax_id": _s(f"{prefix}tax_id"),
        f"_{prefix}bill_to": code(f"{prefix}block1") == BILL_TO_CODE,
        f"_{prefix}named": _s(f"{prefix}name") != "",
    }


def with_verdicts(rows: DataFrame) -> DataFrame:
    """Add account types, the three consistency flags, the verdict code and its label.

    Comparisons use stripped strings, blank equal to blank.  Rows that already
    tell whether their roles agree need no payer and ZY columns.  The columns
    of ``compared`` are used where rows have them, and dropped.
    """
    made = {**compared("customer"), **compared("bp", "bp_"), "_py": _s("py"), "_zy": _s("zy")}
    given = [c for c in made if c in rows.columns]
    # A customer without a partner has none of the partner's columns.
    nothing = {c: F.lit(False) if c.endswith(("bill_to", "named")) else F.lit("") for c in made}
    key = {c: F.coalesce(F.col(c), nothing[c]) if c in given else made[c] for c in made}
    known = "roles_agree" in rows.columns
    roles_agree = F.col("roles_agree") if known else (key["_bp"] == key["_py"]) & (key["_py"] == key["_zy"])
    tax_agree = key["_tax_id"] == key["_bp_tax_id"]
    cust_is_bp = key["_customer"] == key["_bp"]
    cust_bill_to, bp_bill_to, named = key["_bill_to"], key["_bp_bill_to"], key["_bp_named"]
    verdict = (
        F.when(~roles_agree, F.when(tax_agree, F.lit("V1")).otherwise(F.lit("V2")))
        .when(~tax_agree, F.lit("V3"))
        .when(~named, F.lit("V4"))
        .when(cust_bill_to & ~cust_is_bp, F.lit("V5"))
        .when(~cust_bill_to & ~bp_bill_to & ~cust_is_bp, F.lit("V6"))
        .otherwise(F.lit(""))
    )
    labels = F.create_map(*[F.lit(text) for pair in VERDICT_LABELS.items() for text in pair])
    label = F.coalesce(F.try_element_at(labels, F.col("verdict")), F.lit(""))
    return rows.withColumns(
        {
            "cust_type": account_type(cust_bill_to),
            "bp_type": account_type(bp_bill_to),
            "roles_agree": roles_agree,
            "tax_agree": tax_agree,
            "cust_is_bp": cust_is_bp,
            "verdict": verdict,
        }
    ).withColumn("label", label).drop(*given)
