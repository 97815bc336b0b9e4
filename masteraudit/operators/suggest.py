"""Bill-to suggestions: self-billed ship-tos matched to bill-to accounts by tax ID.

The match is an equi-join on (folder, tax key) and is many-to-many by
definition.  A key with many candidates, most likely the blank one, is cut
into parts on both sides and every two parts meet in a group of their own, so
its pairs spread over many tasks.  ``suggestion_fanout_by_tax`` measures every key's output size from
per-side counts alone, and ``skip_blank_tax`` drops blank-key matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masteraudit.functions import code, repair_id, strip_ws
from masteraudit.rules import (
    BILL_TO_CODE,
    SHIP_TO,
    STATUS_ACTIVE,
    STATUS_BLOCK,
    STATUS_BLOCK_ERROR,
    STATUS_ORDER,
)

# Candidates of one tax key that a part holds, about.
CANDIDATES_PER_PART = 200

SHIP_TO_ATTRIBUTES = ("customer", "name", "tax_id", "cgrp", "grp4", "search_term2", "sdst", "a7", "block1", "block2")


def bill_to_status(block2: str = "block2"):
    """'active' for M, 'Ошибка для OB' for a blank second block, else 'block'."""
    return (
        F.when(code(block2) == BILL_TO_CODE, F.lit(STATUS_ACTIVE))
        .when(F.coalesce(strip_ws(block2), F.lit("")) == "", F.lit(STATUS_BLOCK_ERROR))
        .otherwise(F.lit(STATUS_BLOCK))
    )


def account_status():
    """A bill-to account's status; 'Ship-to' for any other account."""
    return F.when(code("block1") == BILL_TO_CODE, bill_to_status()).otherwise(F.lit(SHIP_TO))


def status_rank(status: str = "bp_status"):
    """Reading order of candidate statuses."""
    out = F.lit(len(STATUS_ORDER))
    for i, s in reversed(list(enumerate(STATUS_ORDER))):
        out = F.when(F.col(status) == s, F.lit(i)).otherwise(out)
    return out


def bill_to_candidates(customers: DataFrame) -> DataFrame:
    """Bill-to accounts of each folder; exceptions and filters are not applied."""
    return customers.where(code("block1") == BILL_TO_CODE).select(
        "folder",
        "customer",
        "so",
        "name",
        "tax_id",
        "cgrp",
        "block1",
        "block2",
        repair_id("tax_id").alias("tax_key"),
        bill_to_status().alias("bp_status"),
    )


def self_billed_ship_tos(checked: DataFrame) -> DataFrame:
    """Clean ship-to rows whose bill-to partner is the customer itself."""
    return checked.where(
        (F.col("cust_type") == SHIP_TO) & F.col("cust_is_bp") & (F.col("verdict") == "")
    ).withColumn("tax_key", repair_id("tax_id"))


def _in_parts(rows: DataFrame, many: DataFrame, by: str, own: str, other: str) -> DataFrame:
    """Give each row its part of the tax key, once for every part of the other side."""
    last = F.coalesce(F.col("_parts"), F.lit(1)) - 1
    return (
        rows.join(many, ["folder", "tax_key"], "left")
        .withColumn(own, F.pmod(F.xxhash64(by), last + 1).cast("int"))
        .withColumn(other, F.explode(F.sequence(F.lit(0), last)))
        .drop("_parts")
    )


def bill_to_suggestions(
    ship_tos: DataFrame, candidates: DataFrame, *, skip_blank_tax: bool = False, per_part: int = CANDIDATES_PER_PART
) -> DataFrame:
    """Every (ship-to, candidate) pair of one folder with equal tax keys."""
    cand = candidates.select(
        "folder",
        "tax_key",
        F.col("so").alias("bp_so"),
        F.col("customer").alias("bp_customer"),
        F.col("name").alias("bp_name"),
        F.col("tax_id").alias("bp_tax_id"),
        F.col("cgrp").alias("bp_cgrp"),
        F.col("block1").alias("bp_block1"),
        F.col("block2").alias("bp_block2"),
        "bp_status",
    )
    ships = ship_tos.select("job", "folder", "tax_key", "bp", *[c for c in SHIP_TO_ATTRIBUTES])
    if skip_blank_tax:
        ships = ships.where(F.col("tax_key") != "")
        cand = cand.where(F.col("tax_key") != "")
    many = (
        cand.groupBy("folder", "tax_key")
        .agg(F.ceil(F.count("*") / per_part).cast("int").alias("_parts"))
        .where(F.col("_parts") > 1)
    )
    ships = _in_parts(ships, many, "customer", "_ship_part", "_cand_part")
    cand = _in_parts(cand, many, "bp_customer", "_cand_part", "_ship_part")
    return ships.join(cand, ["folder", "tax_key", "_ship_part", "_cand_part"]).select(
        "job",
        F.col("folder").alias("so"),
        *SHIP_TO_ATTRIBUTES,
        F.lit(SHIP_TO).alias("cust_type"),
        F.col("bp").alias("bp_now"),
        F.lit("TRUE").alias("check_cust_bp"),
        "bp_so",
        "bp_customer",
        "bp_name",
        "bp_tax_id",
        "bp_cgrp",
        "bp_block1",
        "bp_block2",
        "bp_status",
        "tax_key",
    )


def suggestion_fanout_by_tax(ship_tos: DataFrame, candidates: DataFrame, scopes: DataFrame) -> DataFrame:
    """Per job, folder and tax key: ship-tos, candidates and the pairs they make."""
    ships = ship_tos.groupBy("job", "folder", "tax_key").agg(F.count("*").alias("n_ship_tos"))
    cands = (
        candidates.groupBy("folder", "tax_key")
        .agg(F.count("*").alias("n_candidates"))
        .join(scopes.select("job", "folder"), "folder")
    )
    both = ships.join(cands, ["job", "folder", "tax_key"], "full")
    return both.select(
        "job",
        "folder",
        "tax_key",
        F.coalesce("n_ship_tos", F.lit(0)).cast("bigint").alias("n_ship_tos"),
        F.coalesce("n_candidates", F.lit(0)).cast("bigint").alias("n_candidates"),
        (F.coalesce("n_ship_tos", F.lit(0)) * F.coalesce("n_candidates", F.lit(0))).cast("bigint").alias("pairs"),
    )
