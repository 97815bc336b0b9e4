"""Audit scopes: which folders are audited together, and whether their inputs exist."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A pair job is named by two folders, e.g. 3801_3803.
PAIR_JOB = r"^[^_]+_[^_]+$"
STRICT_PAIR_JOB = r"^[0-9]{4}_[0-9]{4}$"

MODES = ("pairs", "one_pair", "single", "custom_single", "custom_group")


def _folder_list(spark, folders: Sequence[str]) -> DataFrame:
    return spark.createDataFrame([(f, i) for i, f in enumerate(folders)], "folder string, _order int")


def audit_scope_assignment(
    audit_scopes: DataFrame,
    latest_base: DataFrame,
    mode: str = "pairs",
    folders: Sequence[str] = (),
    pair: str | None = None,
) -> DataFrame:
    """Jobs of an audit run as rows (job, folder, pos).

    ``pairs``: the configured pair jobs, only those touching ``folders`` if
    any does.  ``one_pair``: the pair job named ``pair``.  ``single``: every
    folder with a Base alone.  ``custom_single``: each given folder with a
    Base alone.  ``custom_group``: the given folders with a Base as one job.
    Pair modes keep folders without a Base.
    """
    if mode not in MODES:
        raise ValueError(f"unknown audit mode {mode!r}; expected one of {MODES}")
    spark = audit_scopes.sparkSession
    scopes = audit_scopes.select("job", "folder", F.col("pos").cast("int").alias("pos")).dropDuplicates(["job", "folder"])
    with_base = latest_base.select("folder").distinct()
    if mode in ("pairs", "one_pair"):
        pairs = scopes.where(F.col("job").rlike(PAIR_JOB))
        if mode == "one_pair":
            return pairs.where(F.col("job") == F.lit(pair or ""))
        if not folders:
            return pairs
        wanted = _folder_list(spark, folders).select("folder")
        touching = pairs.join(wanted, "folder", "left_semi").select("job").distinct()
        # Fall back to all pairs when none touches the given folders.
        n_touching = touching.agg(F.count("*").alias("_n")).withColumn("_k", F.lit(1))
        flagged = (
            pairs.join(touching.withColumn("_t", F.lit(True)), "job", "left")
            .withColumn("_k", F.lit(1))
            .join(n_touching, "_k")
        )
        return flagged.where(F.col("_t").isNotNull() | (F.col("_n") == 0)).select("job", "folder", "pos")
    if mode == "single":
        return with_base.select(F.col("folder").alias("job"), "folder", F.lit(0).alias("pos"))
    given = _folder_list(spark, folders).join(with_base, "folder", "left_semi")
    if mode == "custom_single":
        return given.select(F.col("folder").alias("job"), "folder", F.lit(0).alias("pos")).distinct()
    job = "custom_" + "_".join(folders)
    order = Window.orderBy("_order")
    first = given.groupBy("folder").agg(F.min("_order").alias("_order"))
    return first.select(
        F.lit(job).alias("job"), "folder", (F.row_number().over(order) - 1).cast("int").alias("pos")
    )


def input_readiness(audit_scopes: DataFrame, latest_base: DataFrame) -> DataFrame:
    """Per job: ready, partial or empty, by which folders have a Base export."""
    has = latest_base.select("folder", F.lit(True).alias("_has"))
    rows = audit_scopes.dropDuplicates(["job", "folder"]).join(has, "folder", "left").withColumn(
        "_has", F.coalesce("_has", F.lit(False))
    )
    agg = rows.groupBy("job").agg(
        F.count("*").alias("n_folders"),
        F.count_if("_has").alias("n_with_base"),
        F.sort_array(F.collect_list(F.when(~F.col("_has"), F.struct("pos", "folder")))).alias("_missing"),
    )
    return agg.select(
        "job",
        F.when(F.col("n_with_base") == F.col("n_folders"), F.lit("ready"))
        .when(F.col("n_with_base") == 0, F.lit("empty"))
        .otherwise(F.lit("partial"))
        .alias("status"),
        "n_folders",
        "n_with_base",
        F.transform("_missing", lambda s: s["folder"]).alias("folders_without_base"),
    )
