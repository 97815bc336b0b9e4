"""Shared fixtures: one local Spark session and helpers that build small input tables."""

from __future__ import annotations

import datetime as dt
import io
import os
import tempfile
import zipfile

import pytest
from pyspark.sql import SparkSession

from masteraudit.session import build_session
from masteraudit.sources.tables import ExportTables

FILES_SCHEMA = (
    "file_id bigint, path string, folder string, file_name string, length bigint, "
    "modified_at timestamp, header array<string>, content binary"
)
BASE_SCHEMA = (
    "file_id bigint, folder string, row_no bigint, so string, customer string, name string, tax_id string, "
    "cgrp string, grp4 string, search_term2 string, sdst string, a7 string, block1 string, block2 string"
)
LINK_SCHEMA = "file_id bigint, folder string, role string, customer string, partner string"
EXCEPTION_SCHEMA = "file_id bigint, row_no bigint, so string, customer string, comment_om string"
SCOPE_SCHEMA = "job string, folder string, pos int"


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[4]",
        **{"spark.sql.shuffle.partitions": "4", "spark.driver.memory": "6g", "spark.default.parallelism": "4"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None and session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="masteraudit-test-"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 data sets."""
    return os.environ["TEST_DATA_DIR"]


def workbook_bytes(parts: dict[str, str] | None = None) -> bytes:
    """A small zip archive laid out like a spreadsheet workbook (made up for the tests)."""
    parts = parts or {"[Content_Types].xml": "<Types/>", "xl/workbook.xml": "<workbook/>" + " " * 200}
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in parts.items():
            z.writestr(name, text)
    return buf.getvalue()


def export_file(file_id: int, path: str, header=None, content: bytes | None = None, modified=None):
    content = workbook_bytes() if content is None else content
    folder = path.split("/")[1] if path.startswith("exports/") else path.split("/")[0]
    return (
        file_id,
        path,
        folder,
        path.rsplit("/", 1)[-1],
        len(content),
        modified or dt.datetime(2026, 12, 1, 6, 0),
        header,
        bytearray(content),
    )


def make_tables(spark, files, base, links, exceptions, scopes) -> ExportTables:
    return ExportTables(
        export_files=spark.createDataFrame(files, FILES_SCHEMA),
        base_rows=spark.createDataFrame(base, BASE_SCHEMA),
        partner_links=spark.createDataFrame(links, LINK_SCHEMA),
        exception_rows=spark.createDataFrame(exceptions, EXCEPTION_SCHEMA),
        audit_scopes=spark.createDataFrame(scopes, SCOPE_SCHEMA),
    )
