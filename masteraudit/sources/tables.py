"""The decoded export tables the audit reads."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("export_files", "base_rows", "partner_links", "exception_rows", "audit_scopes")
ROW_TABLES = ("base_rows", "partner_links", "exception_rows")


# Base rows that one task sorts, at most; a row takes about 300 bytes of its memory.
ROWS_A_TASK = 2_000_000


def spread(df: DataFrame) -> DataFrame:
    """Spread a table that is a single split over all task slots.

    Every per-row step of the audit would otherwise run in one task.  One split
    is at most ``spark.sql.files.maxPartitionBytes``, so no more than that ever
    moves; any larger table is read in the splits the reader makes.
    """
    if df.rdd.getNumPartitions() != 1:
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def in_small_parts(base_rows: DataFrame, most: int = ROWS_A_TASK) -> DataFrame:
    """Deal Base rows out anew if the reader's splits hold more than ``most`` rows on average.

    A split of packed columns can hold many millions of rows, and each task
    sorts its rows by customer.  Counting them reads only the files' footers.
    """
    n = base_rows.count()
    if n <= most * base_rows.rdd.getNumPartitions():
        return base_rows
    return base_rows.repartition(-(-2 * n // most), "file_id", "row_no")


@dataclass(frozen=True)
class ExportTables:
    """One DataFrame per input table.

    ``export_files``: one row per file found under the export roots, with its
    bytes and header row.  ``base_rows``, ``partner_links`` and
    ``exception_rows``: decoded data rows of customer master, partner-link
    and exception workbooks.  ``audit_scopes``: ordered folders of each job.
    """

    export_files: DataFrame
    base_rows: DataFrame
    partner_links: DataFrame
    exception_rows: DataFrame
    audit_scopes: DataFrame

    @classmethod
    def read_parquet(cls, spark: SparkSession, folder: str) -> "ExportTables":
        """Read ``<folder>/<table>.parquet`` for every table."""
        tables = {n: spark.read.parquet(f"{folder.rstrip('/')}/{n}.parquet") for n in TABLE_NAMES}
        tables["base_rows"] = in_small_parts(tables["base_rows"])
        return cls(**{n: spread(df) if n in ROW_TABLES else df for n, df in tables.items()})

    def with_tables(self, **changes: DataFrame) -> "ExportTables":
        return replace(self, **changes)
