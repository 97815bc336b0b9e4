"""Approved exceptions: exclusion, comments, conflicts and stale entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masteraudit.operators.customers import effective_so


def flag_exceptions(customers: DataFrame, exceptions: DataFrame) -> DataFrame:
    """Add ``eff_so``, ``excepted`` and ``comment_om`` to each customer record.

    A customer is excepted when (effective so, customer) is an approved
    exception; keys compare as repaired text.
    """
    exc = exceptions.select(
        F.col("so").alias("eff_so"), "customer", F.col("comment_om").alias("_comment"), F.lit(True).alias("_hit")
    )
    return (
        customers.withColumn("eff_so", effective_so())
        .join(exc, ["eff_so", "customer"], "left")
        .withColumn("excepted", F.coalesce("_hit", F.lit(False)))
        .withColumn("comment_om", F.when(F.col("excepted"), F.col("_comment")).otherwise(F.lit("")))
        .drop("_hit", "_comment")
    )


def exception_exclusion(flagged: DataFrame, scopes: DataFrame) -> DataFrame:
    """Per job, folder and customer: whether an approved exception removes it."""
    return flagged.join(scopes.select("job", "folder"), "folder").select(
        "job", "folder", "customer", "excepted", "comment_om"
    )


def exception_comment_attach(customers: DataFrame, exceptions: DataFrame) -> DataFrame:
    """Approval comment for each customer by its own (so, customer); '' when none or so is blank."""
    exc = exceptions.select("so", "customer", F.col("comment_om").alias("_comment"))
    return customers.join(exc, ["so", "customer"], "left").select(
        "folder",
        "customer",
        "so",
        F.when(F.col("so") != "", F.coalesce("_comment", F.lit(""))).otherwise(F.lit("")).alias("comment_om"),
    )


def exception_conflicts(keyed: DataFrame, exceptions: DataFrame) -> DataFrame:
    """Exception keys listed more than once, with their comments and the winner."""
    listed = keyed.groupBy("so", "customer").agg(
        F.count("*").alias("n_listings"),
        F.count_distinct("file_id").alias("n_files"),
        F.count_distinct("comment_om").alias("n_comments"),
    )
    return (
        listed.where(F.col("n_listings") >= 2)
        .join(exceptions.withColumnRenamed("comment_om", "winning_comment"), ["so", "customer"])
        .select("so", "customer", "n_listings", "n_files", "n_comments", "winning_comment")
    )


def stale_exception_report(exceptions: DataFrame, customers: DataFrame) -> DataFrame:
    """Approved exceptions that match no customer of any folder."""
    live = customers.select(effective_so().alias("so"), "customer")
    return exceptions.join(live, ["so", "customer"], "left_anti").select("so", "customer", "comment_om")
