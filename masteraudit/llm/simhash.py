"""Near-duplicate texts by SimHash, found through segment popcounts.

A fingerprint of 64 bits is mapped to the bit counts of its 32 segments of two
bits.  The Manhattan distance between two such points is never above the
Hamming distance between the fingerprints.  So fingerprints that differ in at
most ``d`` bits lie within ``d`` of each other on the grid of bit counts, and
of ``d + 2`` blocks of coordinates at least two agree wholly.  Every choice of
two blocks is one way to cut the grid into cells.  Points that share a cell are
candidates, and the fingerprints themselves decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from masteraudit.llm.shared import crowded_cells, from_text, written
from masteraudit.operators.graphs import connected_components

SEED = 42
LOW_BITS = 0x5555555555555555
# Fingerprints of one cell that one task compares with each other.
BLOCK = 2048


def text_fingerprint(text: str, words: int) -> int:
    """Majority of the shingles' hash bits, as a signed number; 0 without any word.

    A-Z count as lower case and only ASCII white space separates words.
    """
    found = text.encode("utf-8").lower().split()
    if not found:
        return 0
    if len(found) <= words:
        shingles = [b" ".join(found)]
    else:
        shingles = map(b" ".join, zip(*(found[i:] for i in range(words))))
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=SEED), shingles), np.uint64)
    set_in = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[i : i + 4096].view(np.uint8), bitorder="little").reshape(-1, 64)
        set_in += np.add.reduce(bits, axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_in > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, words: int, doc_id: str = "doc_id") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every row; a null text counts as empty."""
    return from_text(
        docs.select(doc_id, "text"), "text", lambda: lambda text: (text_fingerprint(text, words),), [("fingerprint", T.LongType())]
    )


def segment_popcounts(fingerprint: str) -> Column:
    """The bit counts of the 32 two-bit segments, each in the two bits of its own segment."""
    low = F.col(fingerprint).bitwiseAND(F.lit(LOW_BITS))
    high = F.shiftrightunsigned(fingerprint, 1).bitwiseAND(F.lit(LOW_BITS))
    return low.bitwiseXOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def cell_masks(max_bits: int) -> list[int]:
    """One mask per choice of two of ``max_bits + 2`` blocks of segments, as signed numbers."""
    blocks = [0] * (max_bits + 2)
    for segment in range(32):
        blocks[segment % len(blocks)] |= 3 << (2 * segment)
    masks = [a | b for a, b in combinations(blocks, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_groups(values: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Pairs that connect exactly what links of at most ``max_bits`` differing bits connect."""
    if len(values) == 2:
        a, b = values.tolist()
        if ((a ^ b) & 0xFFFFFFFFFFFFFFFF).bit_count() <= max_bits:
            yield a, b
        return
    while len(values):
        root, values = values[0], values[1:]
        reached = [root]
        while reached and len(values):
            near = np.bitwise_count((values ^ reached.pop()).view(np.uint64)) <= max_bits
            if near.any():
                for value in values[near]:
                    yield int(root), int(value)
                    reached.append(value)
                values = values[~near]


def links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``u``, ``v`` of fingerprints that connect all within ``max_bits`` bits of each other."""
    point = segment_popcounts("fingerprint")
    cells = F.array(*(F.xxhash64(F.lit(i), point.bitwiseAND(F.lit(m))) for i, m in enumerate(cell_masks(max_bits))))
    rows = distinct.select("fingerprint", F.xxhash64("fingerprint").alias("spread"), F.explode(cells).alias("cell"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("members")
            values = lists.flatten().to_numpy()
            ends = np.cumsum(lists.value_lengths().to_numpy())
            pairs = [p for a, b in zip([0, *ends[:-1]], ends) for p in close_groups(values[a:b], max_bits)]
            yield pa.RecordBatch.from_pydict(
                {"u": pa.array([p[0] for p in pairs], pa.int64()), "v": pa.array([p[1] for p in pairs], pa.int64())}
            )

    crowded = crowded_cells(rows, "fingerprint", BLOCK)
    return crowded.select(F.col("members.member").alias("members")).mapInArrow(verify, "u long, v long")


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 3, doc_id: str = "doc_id") -> DataFrame:
    """Every row's ``doc_id``, ``fingerprint`` (long) and ``component_id``.

    Texts link if their fingerprints over shingles of ``words`` words differ
    in at most ``max_bits`` bits.  ``component_id`` is the smallest id that
    links reach, the row's own included.  Texts without words have fingerprint
    0 and link like any other.  Repeated rows each return a row; a null id is
    never the smallest unless its whole group has no other.
    """
    rows = written(fingerprints(docs, words, doc_id), "fingerprints")
    distinct = rows.groupBy("fingerprint").agg(F.min(doc_id).alias("_first"))
    reached = connected_components(links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(reached, "fingerprint", "left").withColumn("_group", F.coalesce("component", "fingerprint"))
    smallest = grouped.groupBy("_group").agg(F.min("_first").alias("component_id"))
    labels = grouped.join(smallest, "_group").select("fingerprint", "component_id")
    return rows.join(labels, "fingerprint").select(doc_id, "fingerprint", "component_id")
