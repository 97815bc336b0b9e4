"""Delimited text exports of any size, read in parallel pieces with their row order kept.

Text files carry no row numbers: a record's place in its file stands for them.
Spark cuts large files at line ends, and a quoted cell may hold line ends too, so
a piece alone knows neither its first row number nor whether it starts inside a
cell.  Each piece is therefore summed up first, for both cases: how many records
start in it, and whether its quotes are even.  Running totals over the pieces of
a file settle both, and each piece is then parsed where it lies.  Only records
that a cut goes through are put together afterwards.
"""

from __future__ import annotations

import csv
import sys
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from masteraudit.session import write_once

PIECE = ["file_id", "part", "start"]
SUMMARY = "file_id bigint, part string, start bigint, outside bigint, inside bigint, quotes bigint"
RECORDS = "file_id bigint, row_no bigint, cells array<string>, part string, start bigint, text string"


def parse(text: str, separator: str) -> list[str]:
    """The cells of one record."""
    csv.field_size_limit(sys.maxsize)
    return next(csv.reader([text], delimiter=separator), [""])


def _pieces(batch: pa.RecordBatch) -> Iterator[tuple[tuple, slice]]:
    """The pieces whose lines a batch holds, in order, and where they are."""
    keys = zip(*(batch.column(c).to_pylist() for c in PIECE))
    at = 0
    for key, rows in groupby(keys):
        n = sum(1 for _ in rows)
        yield key, slice(at, at + n)
        at += n


def _odd_quotes(batch: pa.RecordBatch) -> np.ndarray:
    return pc.count_substring(batch.column("value"), '"').to_numpy(zero_copy_only=False) % 2


def _summed_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[tuple, list[int]] = {}
    for batch in batches:
        odd = _odd_quotes(batch)
        for key, rows in _pieces(batch):
            total = totals.setdefault(key, [0, 0, 0])
            before = (total[2] + odd[rows].cumsum() - odd[rows]) % 2
            total[0] += int((before == 0).sum())
            total[1] += int((before == 1).sum())
            total[2] += int(odd[rows].sum())
    rows = [(*key, *total) for key, total in totals.items()]
    names = [*PIECE, "outside", "inside", "quotes"]
    kinds = [pa.int64(), pa.string(), *[pa.int64()] * 4]
    yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)


def delimited_rows(spark: SparkSession, root: str, separator: str = ",") -> DataFrame:
    """``file_id``, ``row_no`` and ``cells`` of every record; the first record of a file is row 1.

    Files lie below ``root`` as ``file_id=N/<part>``; parts follow each other in
    the order of their names.  Cells may be quoted, with quotes inside doubled.
    """
    lines = spark.read.option("lineSep", "\n").schema("value string, file_id bigint").text(root)
    lines = lines.select("file_id", F.col("_metadata.file_name").alias("part"), F.col("_metadata.file_block_start").alias("start"), "value")
    pieces = write_once(lines.mapInArrow(_summed_up, SUMMARY), "text-pieces")
    earlier = Window.partitionBy("file_id").orderBy("part", "start").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("within", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2)
    begun = F.when(F.col("within") == 0, F.col("outside")).otherwise(F.col("inside"))
    pieces = pieces.withColumn("begun", begun).withColumn("before", F.coalesce(F.sum("begun").over(earlier), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece, row_no, within, record = None, 0, 0, []
        done: list[tuple] = []

        def finish(cut: bool) -> None:
            if record:
                text = "\n".join(record)
                whole = not cut and not torn
                done.append((piece[0], row_no, parse(text, separator) if whole else None, piece[1], piece[2], None if whole else text))
                record.clear()

        torn = False  # whether the record began in an earlier piece
        for batch in batches:
            odd, values = _odd_quotes(batch), batch.column("value").to_pylist()
            for key, rows in _pieces(batch):
                if key != piece:
                    finish(cut=bool(within))
                    piece = key
                    within, row_no = batch.column("within")[rows.start].as_py(), batch.column("before")[rows.start].as_py()
                    torn = bool(within)
                for value, is_odd in zip(values[rows], odd[rows].tolist()):
                    if not within:
                        finish(cut=False)
                        torn, row_no = False, row_no + 1
                    record.append(value)
                    within ^= is_odd
            yield _records(done)
            done = []
        finish(cut=bool(within))
        yield _records(done)

    found = write_once(lines.join(F.broadcast(pieces.select(*PIECE, "within", "before")), PIECE).mapInArrow(read, RECORDS), "text-records")

    def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = pa.array([parse(t, separator) for t in batch.column("text").to_pylist()], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], cells], ["file_id", "row_no", "cells"])

    torn = found.where("cells is null").groupBy("file_id", "row_no").agg(F.sort_array(F.collect_list(F.struct("part", "start", "text"))).alias("t"))
    torn = torn.select("file_id", "row_no", F.array_join("t.text", "\n").alias("text"))
    whole = found.where("cells is not null").select("file_id", "row_no", "cells")
    return whole.unionByName(torn.mapInArrow(join_up, "file_id bigint, row_no bigint, cells array<string>"))


def _records(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.list_(pa.string()), pa.string(), pa.int64(), pa.string()]
    names = ["file_id", "row_no", "cells", "part", "start", "text"]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)


def delimited_table(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """The data rows with the named columns as text, found by each file's own header; a missing one is null."""
    rows = delimited_rows(spark, root)
    headers = rows.where("row_no = 1").select("file_id", F.col("cells").alias("header"))
    cells = [F.get("cells", F.array_position("header", c).cast("int") - 1).alias(c) for c in columns]
    return rows.where("row_no > 1").join(F.broadcast(headers), "file_id").select("file_id", "row_no", *cells)
