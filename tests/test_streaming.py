"""Streaming jobs equal their batch counterparts, whatever the file order and batch size, and across a restart."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from masteraudit import jobs
from masteraudit.session import checkpoint_root
from masteraudit.sources.ingest import rejected_link_counts
from masteraudit.sources.tables import ROW_TABLES, TABLE_NAMES, ExportTables


def _split(spark, df, root, name, parts):
    """Write ``df`` as ``parts`` files in shuffled order under ``root/name``."""
    shuffled = df.withColumn("_part", F.abs(F.xxhash64(*df.columns, F.monotonically_increasing_id())) % parts)
    for p in reversed(range(parts)):
        shuffled.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{root}/{name}/part={p}")
    return f"{root}/{name}"


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return ExportTables.read_parquet(spark, f"{data_dir}/sf0.001")


def _root(spark):
    return f"{checkpoint_root(spark).rstrip('/')}/stream-test-{uuid.uuid4().hex[:8]}"


def test_landing_audit_without_any_row_gives_an_empty_report(spark, data_dir, tmp_path):
    for name in TABLE_NAMES:
        table = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
        (table.where("false") if name in ROW_TABLES else table).write.parquet(f"{tmp_path}/{name}.parquet")
    assert jobs.export_landing_stream(spark, str(tmp_path)).collect() == []
