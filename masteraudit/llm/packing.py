"""Mixture-controlled packing of documents into fixed-length token sequences.

Documents wait in one queue per source.  A window is a run of sequences that
every source fills in its target proportion by deficit round-robin: a source
sends whole documents until it has used up its share of the window, and what
the last one takes beyond that share is taken off its next window.

The turn of a document follows from the tokens queued before it: it opens in
window ``tokens before it in its queue / share of a window``.  So running
totals place every document at once, and deficits carry over from window to
window and from partition to partition without any of them waiting for another.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from masteraudit.llm.shared import from_text, join_few, numbered, running_total
from masteraudit.llm.tokenizing import token_ids

# Documents that one task puts in order at a time.
BUCKET_ROWS = 4096
# Windows whose totals one task sums at a time.
WINDOWS_TOGETHER = 4096


def tokenized(docs: DataFrame, definition: str, end_id: int) -> DataFrame:
    """``doc_id``, ``source`` and token ids of every text, each closed by ``end_id``; a null text is empty.

    ``ids`` is binary, low byte first, with ``width`` bytes an id.
    """

    def make():
        ids = token_ids(definition)
        end = end_id.to_bytes(ids.width, "little")

        def encode(text: str) -> tuple[bytes, int, int]:
            found = ids(text) + end
            return found, len(found) // ids.width, ids.width

        return encode

    fields = [("ids", T.BinaryType()), ("doc_tokens", T.LongType()), ("width", T.IntegerType())]
    return from_text(docs.select("doc_id", "source", "text"), "text", make, fields)


def place(queued: DataFrame, total: int, window_tokens: int, weights: Mapping[str | None, float] | None) -> DataFrame:
    """``_row`` and ``position`` of every document on the line of all tokens.

    ``queued`` has ``_row``, ``source`` and ``doc_tokens``.  Sources without a
    weight weigh nothing beside the others and follow last; without
    ``weights``, every source's target is its share of all tokens, so that all
    queues end together.
    """
    # A queue's name is never null, and no source is named like the null one.
    queued = queued.withColumn("queue", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
    shares = queued.groupBy("queue").agg(F.sum("doc_tokens").alias("share"), F.count("*").alias("docs"))
    if weights is not None:
        least = min((w for w in weights.values() if w > 0), default=1.0) * 1e-6
        rows = [("" if k is None else f"={k}", float(w)) for k, w in weights.items()]
        given = queued.sparkSession.createDataFrame(rows, "queue string, weight double")
        shares = shares.join(given, "queue", "left").withColumn(
            "share", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(least))
        )
        whole = sum(w for _, w in rows) or 1.0
    else:
        whole = float(total)
    quanta = shares.select(
        "queue", (F.col("share") * window_tokens / whole).alias("quantum"), F.ceil(F.col("docs") / BUCKET_ROWS).alias("_buckets")
    )
    queued = join_few(queued, quanta, "queue").withColumn("bucket", F.pmod(F.xxhash64("_row"), F.col("_buckets")))
    waiting = running_total(queued, ["queue"], ["bucket"], ["_row"], "doc_tokens", "queued_before")
    windows = waiting.withColumn("window", F.floor(F.col("queued_before") / F.col("quantum"))).withColumn(
        "windows", F.floor(F.col("window") / WINDOWS_TOGETHER)
    )
    return running_total(windows, [], ["windows", "window"], ["queue", "queued_before"], "doc_tokens", "position").select(
        "_row", "position"
    )


def sequence_starts(total: int, length: int) -> list[int]:
    """Where the sequences after the last full one start, and the end of the line.

    What is left is cut into powers of two, largest first, which need no padding.
    """
    at = total - total % length
    starts = [at]
    while at < total:
        at += 1 << ((total - at).bit_length() - 1)
        starts.append(at)
    return starts


def pack(
    docs: DataFrame,
    definition: str,
    end_id: int,
    length: int = 2048,
    window_sequences: int = 64,
    weights: Mapping[str | None, float] | None = None,
) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` tokens, one row per piece of a document.

    Columns: ``doc_id``, ``source``, ``start`` (the document's tokens before
    the piece), ``length``, ``ids`` (binary, four bytes an id, low byte first),
    ``doc_tokens`` (with the closing id), ``sequence_id`` and ``offset`` (where
    the piece starts in its sequence, without gaps).  ``definition`` is the
    tokenizer's, ``weights`` the target proportion of tokens by source.

    Every token lies in exactly one piece.  A null or empty text packs as its
    closing id alone, repeated rows pack repeatedly, and no documents give no
    rows.  A null source is a source of its own.  Other columns are ignored.
    """
    rows = numbered(tokenized(docs, definition, end_id), "tokens")
    total = rows.agg(F.sum("doc_tokens")).first()[0] or 0
    placed = place(rows.select("_row", "source", "doc_tokens"), max(total, 1), length * window_sequences, weights)
    full, tail = total // length, sequence_starts(total, length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, source, ids, n, width, at in zip(*(c.to_pylist() for c in batch.columns)):
                if width == 2:
                    wide = bytearray(2 * len(ids))
                    wide[0::4], wide[1::4] = ids[0::2], ids[1::2]
                    ids = bytes(wide)
                start = 0
                while start < n:
                    here = at + start
                    if here < full * length:
                        sequence, begin = divmod(here, length)
                        end = here - begin + length
                    else:
                        k = bisect_right(tail, here)
                        sequence, begin, end = full + k - 1, here - tail[k - 1], tail[k]
                    size = min(n - start, end - here)
                    out.append((doc, source, start, size, ids[4 * start : 4 * (start + size)], n, sequence, begin))
                    start += size
                if len(out) >= 4096:
                    yield batch_of(out)
                    out = []
            yield batch_of(out)

    kinds = rows.schema
    schema = T.StructType(
        [
            T.StructField("doc_id", kinds["doc_id"].dataType),
            T.StructField("source", kinds["source"].dataType),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("ids", T.BinaryType()),
            T.StructField("doc_tokens", T.LongType()),
            T.StructField("sequence_id", T.LongType()),
            T.StructField("offset", T.LongType()),
        ]
    )
    arrow = to_arrow_schema(schema)

    def batch_of(out: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], f.type) for i, f in enumerate(arrow)], schema=arrow)

    # Only the positions are held for a lookup; the ids stream past them.
    return (
        rows.join(placed.hint("shuffle_hash"), "_row")
        .select("doc_id", "source", "ids", "doc_tokens", "width", "position")
        .mapInArrow(cut, schema)
    )
