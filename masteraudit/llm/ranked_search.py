"""Ranked word search: Block-Max MaxScore over an inverted index in shards.

The index is built where the documents are read.  A shard holds the posting
lists of some documents, ordered by their length, and every list is packed in
blocks.  The first document of a block is its shortest and the block keeps its
largest term count, so what a block can add to a score is known while it is
still packed.

Each shard is searched on its own.  Lists that together cannot lift a document
into the best ``k`` are not searched for new documents; they only add to
documents found elsewhere, and only where their blocks may still matter.  The
best of all shards are merged.
"""

from __future__ import annotations

from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from masteraudit.llm.shared import written

# Terms are runs of ASCII letters and digits and of all other characters beyond ASCII; only A-Z lose their case.
FOLDED = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))

# Documents and postings of one shard, postings of one block, and questions that are searched together.
SHARD_DOCS, SHARD_POSTINGS, BLOCK, TOGETHER = 1 << 16, 1 << 22, 128, 512
# Terms of all questions together that may be sent to every task; beyond that the index moves to them.
FEW_TERMS = 500_000
# Documents looked at before the first threshold is known; then four times as many each time.
FIRST_LOOK = 2048

BITS = np.arange(63)
INDEX = "shard long, term binary, n int, total long, first binary, most binary, gaps binary, counts binary"
LISTS = ("first", "most", "gaps", "counts")


def terms(text: bytes) -> list[bytes]:
    """The terms of a text in UTF-8, in order and with repeats."""
    return text.translate(FOLDED).split()


def packed(values: np.ndarray, bits: int) -> bytes:
    """Whole numbers in so many bits each; the first byte says how many."""
    if not bits:
        return b"\0"
    rows = np.zeros((len(values) + -len(values) % 8, bits), np.uint8)
    rows[: len(values)] = (values[:, None] >> BITS[:bits]) & 1
    return bytes([bits]) + np.packbits(rows).tobytes()


def unpacked(raw: bytes, blocks: np.ndarray) -> np.ndarray:
    """The numbers of some blocks, one row for each; the end of the last block is filled with zeros."""
    bits, size = raw[0], raw[0] * BLOCK // 8
    if not bits:
        return np.zeros((len(blocks), BLOCK), np.int64)
    body = np.frombuffer(raw + bytes(-(len(raw) - 1) % size), np.uint8, offset=1).reshape(-1, size)[blocks]
    return np.unpackbits(body, axis=1).reshape(len(blocks), BLOCK, bits) @ (1 << BITS[:bits])


class ShardWriter:
    """Collects the terms of documents and turns them into posting lists."""

    def __init__(self) -> None:
        self.ids, self.sizes, self.different = array("q"), array("q"), array("q")
        self.words: defaultdict[bytes, int] = defaultdict()
        self.words.default_factory = self.words.__len__
        self.word, self.count = array("q"), array("q")

    def add(self, doc_id: int, text: bytes) -> None:
        found = terms(text)
        if found:
            counts = Counter(found)
            self.ids.append(doc_id)
            self.sizes.append(len(found))
            self.different.append(len(counts))
            self.word.extend(map(self.words.__getitem__, counts))
            self.count.extend(counts.values())

    def full(self) -> bool:
        return len(self.ids) >= SHARD_DOCS or len(self.word) >= SHARD_POSTINGS

    def rows(self, shard: int) -> Iterator[tuple]:
        """One row without a term for the documents, then one for each term."""
        if not self.ids:
            return
        ids, sizes = np.array(self.ids), np.array(self.sizes)
        order = np.argsort(sizes, kind="stable")
        yield shard, None, len(ids), int(sizes.sum()), ids[order].tobytes(), sizes[order].tobytes(), None, None
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        word, doc = np.array(self.word), np.repeat(place, self.different)
        sorted_by = np.argsort(word * len(ids) + doc)
        doc, count = doc[sorted_by], np.array(self.count)[sorted_by]
        held = np.bincount(word, minlength=len(self.words))
        starts = held.cumsum() - held
        # Where the blocks of all lists start, and which of them each list has.
        blocks = -(-held // BLOCK)
        last = blocks.cumsum()
        begins = np.repeat(starts - (last - blocks) * BLOCK, blocks) + np.arange(last[-1]) * BLOCK
        gaps = np.diff(doc, prepend=0)
        gaps[begins] = 0
        first, most = doc[begins].astype(np.int32).tobytes(), np.maximum.reduceat(count, begins).tobytes()
        bits = [np.ceil(np.log2(np.maximum.reduceat(x, starts) + 1)).astype(int).tolist() for x in (gaps, count - 1)]
        lists = zip(self.words, starts.tolist(), held.tolist(), (last - blocks).tolist(), last.tolist(), *bits)
        for term, start, n, a, b, gap_bits, count_bits in lists:
            part = slice(start, start + n)
            bodies = packed(gaps[part], gap_bits), packed(count[part] - 1, count_bits)
            yield shard, term, n, None, first[4 * a : 4 * b], most[8 * a : 8 * b], *bodies


def inverted_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The posting lists of all documents in shards, written once.

    A row without a term holds the documents of its shard: ``first`` their ids,
    ``most`` their lengths, shortest first.
    """
    schema = T._parse_datatype_string(INDEX)
    kinds = [pa.int64(), pa.binary(), pa.int32(), pa.int64(), *[pa.binary()] * 4]

    def batches_of(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        some = []
        for row in rows:
            some.append(row)
            if len(some) == 4096:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*some), kinds)], schema.names)
                some = []
        if some:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*some), kinds)], schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The same rows come in the same partition if a task runs again, so shards keep their numbers.
        shard, writer = TaskContext.get().partitionId() << 24, ShardWriter()
        for batch in batches:
            for i, raw in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                writer.add(i, raw or b"")
                if writer.full():
                    yield from batches_of(writer.rows(shard))
                    shard, writer = shard + 1, ShardWriter()
        yield from batches_of(writer.rows(shard))

    known = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long"), F.col(text).cast("binary"))
    return written(known.mapInArrow(run, schema), "inverted-index")


class Postings:
    """One term's list in one shard, of which only blocks that are asked for are unpacked."""

    def __init__(self, weight: int, n: int, first: bytes, most: bytes, gaps: bytes, counts: bytes, damping: np.ndarray):
        self.weight, self.n, self.gaps, self.counts, self.damping = weight, n, gaps, counts, damping
        self.first = np.frombuffer(first, np.int32).astype(np.int64)
        self.bounds = self.score(np.frombuffer(most, np.int64), self.first)
        self.bound = int(self.bounds.max())
        self.docs = np.full((len(self.first), BLOCK), len(damping), np.int64)
        self.scores = np.zeros((len(self.first), BLOCK), np.int64)
        self.packed = np.ones(len(self.first), bool)

    def score(self, counts: np.ndarray, docs: np.ndarray) -> np.ndarray:
        return self.weight * ((1_000_000_000 * counts) // (1000 * counts + 12 * self.damping[docs]))

    def unpack(self, blocks: np.ndarray) -> None:
        blocks = blocks[self.packed[blocks]]
        if not len(blocks):
            return
        docs = self.first[blocks, None] + unpacked(self.gaps, blocks).cumsum(axis=1)
        real = blocks[:, None] * BLOCK + np.arange(BLOCK) < self.n
        self.scores[blocks] = np.where(real, self.score(1 + unpacked(self.counts, blocks), docs * real), 0)
        self.docs[blocks] = np.where(real, docs, len(self.damping))
        self.packed[blocks] = False

    def between(self, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents from ``low`` to before ``high`` that hold the term, and what it adds to their scores."""
        a = max(0, int(np.searchsorted(self.first, low, "right")) - 1)
        b = int(np.searchsorted(self.first, high, "left"))
        self.unpack(np.arange(a, b))
        docs, scores = self.docs[a:b].ravel(), self.scores[a:b].ravel()
        i, j = np.searchsorted(docs, (low, high))
        return docs[i:j], scores[i:j]

    def blocks_of(self, docs: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, docs, "right") - 1

    def at(self, docs: np.ndarray) -> np.ndarray:
        """What the term adds to the scores of some documents, in rising order."""
        blocks = np.unique(np.maximum(self.blocks_of(docs), 0))
        self.unpack(blocks)
        held, scores = self.docs[blocks].ravel(), self.scores[blocks].ravel()
        at = np.minimum(np.searchsorted(held, docs), len(held) - 1)
        return np.where(held[at] == docs, scores[at], 0)


def best_of_shard(lists: list[tuple[Postings, int]], ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best documents for terms that occur so many times in the question."""
    lists = sorted(lists, key=lambda x: -x[0].bound * x[1])
    # What all lists from here on can add together.
    rest = np.array([p.bound * times for p, times in lists] + [0])[::-1].cumsum()[::-1]
    best, scores, needed = np.zeros(0, np.int64), np.zeros(0, np.int64), 1
    low, step = 0, FIRST_LOOK
    while low < len(ids):
        high = min(low + step, len(ids))
        essential = int(np.count_nonzero(rest[:-1] >= needed))
        if not essential:
            break
        total = np.zeros(high - low, np.int64)
        for postings, times in lists[:essential]:
            docs, added = postings.between(low, high)
            total[docs - low] += times * added
        found = np.flatnonzero((total > 0) & (total + rest[essential] >= needed))
        total, found = total[found], found + low
        others = lists[essential:]
        if len(found) and others:
            caps = [np.where((b := p.blocks_of(found)) >= 0, p.bounds[b], 0) * times for p, times in others]
            cap = np.sum(caps, axis=0)
            for i, (postings, times) in enumerate(others):
                kept = total + cap >= needed
                if not kept.all():
                    total, cap, found, caps = total[kept], cap[kept], found[kept], [c[kept] for c in caps]
                if not len(found):
                    break
                total += times * postings.at(found)
                cap = cap - caps[i]
        best, scores = np.concatenate([best, ids[found]]), np.concatenate([scores, total])
        first = np.lexsort((best, -scores))[:k]
        best, scores = best[first], scores[first]
        if len(best) == k:
            needed = max(1, int(scores[-1]))
        low, step = high, step * 4
    return best[scores > 0], scores[scores > 0]


def best_documents(
    docs: DataFrame, items: DataFrame, k: int = 20, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text"
) -> DataFrame:
    """The ``k`` documents that score highest for every item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    A term weighs more the fewer documents hold it, and counts less in a long
    document.  Only scores above 0 are returned, ties by smaller id.  Null and
    empty texts have no terms, so such an item finds nothing.  Rows without an
    id take no part.  Of items with the same id the smallest text counts;
    documents with the same id are ranked each on their own.  Other columns
    are ignored.  Ids are whole numbers.
    """
    index = inverted_index(docs, doc_id, text)
    count, size = index.where("term is null").agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("total"), F.lit(0))).first()

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [Counter(terms(t or b"")) for t in batch.column(1).to_pylist()]
            columns = [
                batch.column(0).take(pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found]))),
                pa.array([t for f in found for t in f], pa.binary()),
                pa.array([n for f in found for n in f.values()], pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["item", "term", "times"])

    one = items.where(F.col(item_id).isNotNull()).groupBy(F.col(item_id).cast("long").alias("item")).agg(F.min(text).alias("text"))
    asked = written(one.select("item", F.col("text").cast("binary")).mapInArrow(split, "item long, term binary, times long"), "questions")
    items_asked, terms_asked = asked.agg(F.count_distinct("item"), F.count("*")).first()
    groups = max(1, -(-items_asked // TOGETHER))

    def at_hand(few: DataFrame) -> DataFrame:
        return F.broadcast(few) if terms_asked <= FEW_TERMS else few

    wanted = asked.groupBy(F.pmod(F.xxhash64("item"), F.lit(groups)).alias("group"), "term").agg(
        F.collect_list(F.struct("item", "times")).alias("items")
    )
    held = index.where("term is not null").join(at_hand(asked.select("term").distinct()), "term", "left_semi")
    holding = held.groupBy("term").agg(F.sum("n").alias("holding"))
    lists = index.join(at_hand(wanted.join(holding, "term")), "term")
    of_shard = index.where("term is null").select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("group")
    )

    def search(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        documents = next(r for r in rows if r["term"] is None)
        ids, sizes = np.frombuffer(documents["first"], np.int64), np.frombuffer(documents["most"], np.int64)
        damping = 100 - 25 + (25 * sizes * count) // size
        questions = defaultdict(list)
        for r in rows:
            if r["term"] is not None:
                weight = floor(1000 * log((2 * count + 2) / (2 * r["holding"] + 1)))
                postings = Postings(weight, r["n"], *(r[c] for c in LISTS), damping)
                for asked_by in r["items"]:
                    questions[asked_by["item"]].append((postings, asked_by["times"]))
        found = [(item, *best_of_shard(lists, ids, k)) for item, lists in questions.items()]
        return pa.table(
            {
                "item_id": pa.array([item for item, best, _ in found for _ in best], pa.int64()),
                "doc_id": pa.array([i for _, best, _ in found for i in best.tolist()], pa.int64()),
                "score": pa.array([s for *_, scores in found for s in scores.tolist()], pa.int64()),
            }
        )

    best = (
        lists.unionByName(of_shard, allowMissingColumns=True)
        .groupBy("shard", "group")
        .applyInArrow(search, "item_id long, doc_id long, score long")
    )
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("item_id").alias(item_id), "rank", F.col("doc_id").alias(doc_id), "score")
