"""Text quality from document statistics with histogram gradient-boosted trees."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from masteraudit.llm.shared import from_text
from masteraudit.llm.trees import Trees, boosted

# Labelled documents that a model learns from, at most; chosen by a hash of their id.
SAMPLE = 20_000

# Bytes of UTF-8 texts by kind; bytes from 128 up belong to letters outside ASCII.
KINDS = np.zeros((256, 6))
for _i in range(256):
    _c = chr(_i)
    _kind = (
        5 if _i > 127 else 0 if _c.islower() else 1 if _c.isupper() else 2 if _c.isdigit() else 3 if _c.isspace() or _c in ".,;:'\"-()?" else 4
    )
    KINDS[_i, _kind] = 1


def statistics(text: str) -> list[float]:
    """What the trees know of a text: size, shares of kinds of characters, repetition, and the shape of words and lines."""
    words, lines = text.split(), text.split("\n")
    raw = np.frombuffer(text.encode("utf-8"), np.uint8)
    shares = np.bincount(raw, minlength=256) @ KINDS / max(len(raw), 1)
    count = max(len(words), 1)
    return [
        float(np.log1p(len(text))),
        float(np.log1p(len(words))),
        len(text) / count,
        len(set(words)) / count,
        len(set(zip(words, words[1:]))) / count,
        sum(map(eq, words, words[1:])) / count,
        len(set(lines)) / len(lines),
        len(text) / len(lines),
        (text.count(".") + text.count("?")) / count,
        text.count(",") / count,
        text.count("|") / count,
        text.count("!") / count,
        *shares.tolist(),
    ]


@dataclass
class QualityModel:
    """Boosted trees over ``statistics``; without trees every text has the same score."""

    trees: Trees | None
    start: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        odds = self.start + (self.trees.leaf_values(rows).sum(axis=1) if self.trees else np.zeros(len(rows)))
        return 1 / (1 + np.exp(-odds))


def held_out(doc_id: str = "doc_id") -> Column:
    """The quarter of all documents that no model learns from, by the id's checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", sample: int = SAMPLE) -> QualityModel:
    """Learn a 0/1 label from at most ``sample`` labelled documents that are not held out.

    Rows without an id or label teach nothing.  With no labelled document at
    all, every text scores one half.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out()).select(
        "doc_id", F.col(label).cast("double").alias("_label")
    )
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id", "_label").limit(sample)
    # The sample's size is bounded, so it fits beside every part of the documents.
    chosen = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    found = from_text(chosen, "text", lambda: lambda text: tuple(statistics(text)), _fields()).drop("doc_id").toPandas()
    if not len(found):
        return QualityModel(None, 0.0)
    trees, start = boosted(found.drop(columns="_label").to_numpy(float), found["_label"].to_numpy(float))
    return QualityModel(trees, start)


def _fields() -> list[tuple[str, T.DataType]]:
    return [(f"_s{i}", T.DoubleType()) for i in range(len(statistics("")))]


def scored(docs: DataFrame, model: QualityModel, name: str = "score") -> DataFrame:
    """All rows and columns with the quality of their text from 0 to 1; a null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([statistics(x or "") for x in batch.column("text").to_pylist()])
            scores = model.scores(rows) if len(rows) else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, name])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(name, T.DoubleType())]))
