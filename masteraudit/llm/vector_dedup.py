"""Near-duplicate vectors by counting collisions on many one-dimensional projections.

Every vector is projected on random lines.  Two vectors collide on a line if one
lies in a window around the other.  Near-duplicates collide on almost every
line, others on few, so pairs with enough collisions are verified by their exact
cosine.  How many are enough follows from the wanted recall at the threshold.

Windows are looked up in cells first: each of several tables cuts the space by a
few lines of its own into sorted intervals, and only vectors that share a cell
of some table are counted.  More vectors get more cuts, and as many more tables
as keep the recall, so a vector meets about as many others at any size.  Equal
vectors are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import ceil, comb, erf, exp, log, pi, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masteraudit.llm.shared import crowded_cells, written
from masteraudit.llm.vectors import matrices, one_per_id
from masteraudit.operators.graphs import connected_components

# The length of an interval, where a vector of length one has a spread of one on
# every line; the fewest cuts of a table; how many unlike vectors may share a
# vector's cell, about; and the share of pairs at the threshold that may meet in
# no table.
INTERVAL, FEWEST_CUTS, STRANGERS, UNMET = 2.0, 8, 40, 0.003
# Lines on which collisions are counted, half a window, and the share of pairs
# at the threshold that must pass the count.
LINES, HALF_WINDOW, RECALL = 32, 0.6, 0.999
# Vectors of one cell that one task compares with each other.
BLOCK = 1024


def collisions_needed(threshold: float) -> int:
    """The largest count that pairs at the threshold reach with a probability of ``RECALL``."""
    hit = erf(HALF_WINDOW / sqrt(2 * (2 - 2 * threshold))) if threshold < 1 else 1.0
    missed = 0.0
    for count in range(LINES + 1):
        missed += comb(LINES, count) * hit**count * (1 - hit) ** (LINES - count)
        if missed > 1 - RECALL:
            return count
    return LINES


def same_interval(cosine: float) -> float:
    """The probability that one line cuts two vectors of this cosine into the same interval."""
    spread = sqrt(2 - 2 * cosine) / INTERVAL
    if spread == 0:
        return 1.0
    return erf(1 / (spread * sqrt(2))) - spread * sqrt(2 / pi) * (1 - exp(-1 / (2 * spread**2)))


def tables_and_cuts(vectors: int, threshold: float) -> tuple[int, int]:
    """How many tables, and how many lines that cut each of them, this many vectors need."""
    cuts = max(FEWEST_CUTS, ceil(log(max(vectors, 1) / STRANGERS) / -log(same_interval(0.0))))
    apart = 1 - same_interval(threshold) ** cuts
    return (ceil(log(UNMET) / log(apart)) if apart > 0 else 1), cuts


def random_lines(length: int, count: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, length]).standard_normal((length, count))


def unit_vectors(vectors: DataFrame, vec_id: str, column: str) -> DataFrame:
    """``id`` and ``unit``, the vector at length one as bytes; vectors without a direction are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, matrix in matrices(batch.column(column)):
                norms = np.linalg.norm(matrix, axis=1)
                rows, unit = rows[norms > 0], matrix[norms > 0] / norms[norms > 0, None]
                ids = batch.column(vec_id).take(pa.array(rows)).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([ids, pa.array([v.tobytes() for v in unit], pa.binary())], ["id", "unit"])

    return vectors.select(vec_id, column).mapInArrow(run, "id long, unit binary")


def table_cells(units: np.ndarray, tables: int, cuts: int) -> np.ndarray:
    """The cell of every vector in every table; the last 16 bits name the table."""
    length = units.shape[1]
    shifts = np.random.default_rng(length).uniform(0, INTERVAL, tables * cuts)
    places = np.floor((units @ random_lines(length, tables * cuts, 1) + shifts) / INTERVAL).astype(np.int64)
    # Two cells of a table with the same number only add comparisons.
    factors = np.random.default_rng([length, cuts]).integers(-(1 << 62), 1 << 62, cuts) | 1
    mixed = (places.reshape(-1, tables, cuts) * factors).sum(axis=2)
    return (mixed ^ (mixed >> 31)) << 16 | np.arange(tables)


def with_cells(distinct: DataFrame, tables: int, cuts: int) -> DataFrame:
    """Add ``cells`` to rows of ``id``, ``unit`` and ``copies``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.binary_length(batch.column("unit")).to_numpy()
            for length in np.unique(lengths):
                part = batch.take(pa.array(np.flatnonzero(lengths == length)))
                units = np.frombuffer(b"".join(part.column("unit").to_pylist())).reshape(len(part), -1)
                cells = pa.array(list(table_cells(units, tables, cuts)), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([*part.columns, cells], ["id", "unit", "copies", "cells"])

    return distinct.select("id", "unit", "copies").mapInArrow(run, "id long, unit binary, copies long, cells array<long>")


def compare(
    cell: int,
    meeting: Sequence[int],
    parts: np.ndarray,
    ids: np.ndarray,
    copies: np.ndarray,
    unit: np.ndarray,
    cells: np.ndarray,
    threshold: float,
    needed: int,
) -> Iterator[tuple[int, int | None, int]]:
    """Links between the two parts of a cell that are ``meeting``: ``(id, None, links)`` to count and ``(id, id, 0)`` to connect.

    A pair that shares cells in several tables is counted in the first of them,
    and a vector as often as it has ``copies``.
    """
    places = unit.astype(np.float32) @ random_lines(unit.shape[1], LINES, 2).astype(np.float32)
    a, b = (np.flatnonzero(parts == part) for part in meeting)
    hits = np.zeros((len(a), len(b)), np.uint8)
    for line in range(LINES):
        hits += np.abs(places[a, line][:, None] - places[b, line]) <= HALF_WINDOW
    rows, columns = np.nonzero(hits >= needed)
    if meeting[0] == meeting[1]:
        rows, columns = rows[rows < columns], columns[rows < columns]
    if not len(rows):
        return
    near = np.zeros(hits.shape, bool)
    if len(rows) > hits.size // 16:
        near[rows, columns] = (unit[a] @ unit[b].T)[rows, columns] >= threshold
    else:
        near[rows, columns] = np.einsum("ij,ij->i", unit[a[rows]], unit[b[columns]]) >= threshold
    rows, columns = a[np.nonzero(near)[0]], b[np.nonzero(near)[1]]
    if not len(rows):
        return
    table = int(np.flatnonzero(cells[0] == cell)[0])
    new = np.ones(len(rows), bool)
    for earlier in range(table):
        new &= cells[rows, earlier] != cells[columns, earlier]
    counts = np.zeros(len(ids), np.int64)
    np.add.at(counts, rows[new], copies[columns[new]])
    np.add.at(counts, columns[new], copies[rows[new]])
    for i in np.flatnonzero(counts):
        yield int(ids[i]), None, int(counts[i])
    # A tree that connects what the links connect.
    group = np.arange(len(ids))
    while True:
        low = np.minimum(group[rows], group[columns])
        before = group.copy()
        np.minimum.at(group, rows, low)
        np.minimum.at(group, columns, low)
        group = group[group]
        if (group == before).all():
            break
    for i in np.flatnonzero(group != np.arange(len(ids))):
        yield int(ids[i]), int(ids[group[i]]), 0


def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.95, vec_id: str = "vec_id", column: str = "embedding"
) -> DataFrame:
    """Every row's ``vec_id``, ``n_links`` and ``component_id`` at a cosine of ``threshold`` or more.

    ``n_links`` counts other vectors linked directly, and ``component_id`` is
    the smallest id that links reach.  A vector that is null, zero, or holds a
    null or non-finite component links with nothing, as does one of another
    length.  Repeated ids count as one vector and each return a row; a row
    without an id has no links and no component.
    """
    rows = unit_vectors(one_per_id(vectors, vec_id, column), vec_id, column).withColumn("same", F.sha2("unit", 256))
    rows = written(rows, "unit-vectors")
    # Of equal vectors the one with the smallest id stands for all.
    distinct = rows.groupBy("same").agg(F.min("id").alias("id"), F.first("unit").alias("unit"), F.count("*").alias("copies"))
    distinct = written(distinct, "distinct-vectors")
    placed = written(with_cells(distinct, *tables_and_cuts(distinct.count(), threshold)), "vector-cells").select(
        F.struct("id", "unit", "copies", "cells").alias("vector"), F.xxhash64("id").alias("spread"), F.explode("cells").alias("cell")
    )
    needed = collisions_needed(threshold)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            lows, highs = batch.column("lo").to_pylist(), batch.column("hi").to_pylist()
            for i, (cell, *meeting) in enumerate(zip(batch.column("cell").to_pylist(), lows, highs)):
                members = batch.column("members")[i].values
                vector, parts = members.field("member"), members.field("part").to_numpy()
                lengths = pc.binary_length(vector.field("unit")).to_numpy()
                for length in np.unique(lengths):
                    here = np.flatnonzero(lengths == length)
                    same = vector.take(pa.array(here))
                    found += compare(
                        cell,
                        meeting,
                        parts[here],
                        same.field("id").to_numpy(),
                        same.field("copies").to_numpy(),
                        np.frombuffer(b"".join(same.field("unit").to_pylist())).reshape(len(here), -1),
                        same.field("cells").flatten().to_numpy().reshape(len(here), -1),
                        threshold,
                        needed,
                    )
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[k] for f in found], pa.int64()) for k in range(3)], ["u", "v", "n"]
            )

    crowded = crowded_cells(placed, "vector", BLOCK).select("cell", "lo", "hi", "members")
    links = written(crowded.mapInArrow(run, "u long, v long, n long"), "vector-links")
    counts = links.where("v is null").groupBy(F.col("u").alias("id")).agg(F.sum("n").alias("n"))
    reached = connected_components(links.where("v is not null").select("u", "v")).withColumnRenamed("node", "id")
    found = distinct.join(counts, "id", "left").join(reached, "id", "left").select(
        "same",
        (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    per_id = rows.select(F.col("id").alias(vec_id), "same").join(found, "same").drop("same")
    return (
        vectors.select(vec_id)
        .join(per_id, vec_id, "left")
        .select(vec_id, F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", vec_id).alias("component_id"))
    )
