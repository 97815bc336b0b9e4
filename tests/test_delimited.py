"""Delimited text in pieces of any size against the csv module.  All cells are made up."""

from __future__ import annotations

import csv
import io

import numpy as np
import pytest

from masteraudit.sources.delimited import delimited_rows, delimited_table

CELLS = ["", "a", " padded ", 'say "hi"', "one\ntwo", "\n\n", "a,b", '"', "Ж中", "\ttab", "line\r\nend", "x" * 90, '",\n"']


@pytest.fixture(scope="module")
def files(tmp_path_factory):
    """Two files, one in three parts that follow each other, and their rows."""
    root, rng, rows = tmp_path_factory.mktemp("text"), np.random.default_rng(3), {}
    for file_id, parts in ((7, 1), (8, 3)):
        rows[file_id] = [["customer", "name"], *[[str(n), str(rng.choice(CELLS))] for n in range(300)]]
        folder = root / f"file_id={file_id}"
        folder.mkdir()
        for part, some in enumerate(np.array_split(np.arange(301), parts)):
            text = io.StringIO(newline="")
            csv.writer(text, lineterminator="\n").writerows(rows[file_id][i] for i in some)
            (folder / f"part-{part:05d}.csv").write_bytes(text.getvalue().encode())
    return f"file:{root}", rows


@pytest.mark.parametrize("piece", ["64", "1000", "128m"])
def test_rows_keep_their_order_however_the_file_is_cut(spark, files, piece):
    root, rows = files
    settings = {"spark.sql.files.maxPartitionBytes": piece, "spark.sql.files.openCostInBytes": "0", "spark.sql.files.minPartitionNum": "1"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        found = {(r.file_id, r.row_no): r.cells for r in delimited_rows(spark, root).collect()}
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert found == {(file_id, n): cells for file_id, some in rows.items() for n, cells in enumerate(some, 1)}


def test_columns_are_found_by_the_header(spark, files):
    root, rows = files
    found = delimited_table(spark, root, ["name", "missing", "customer"])
    assert found.columns == ["file_id", "row_no", "name", "missing", "customer"]
    assert {tuple(r) for r in found.where("file_id = 7").collect()} == {(7, n, c[1], None, c[0]) for n, c in enumerate(rows[7], 1) if n > 1}
