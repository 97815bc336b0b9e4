"""Find credentials in texts: a wide search for candidates, then a random forest that removes false findings.

The forest looks at a candidate's length and character transitions, at how much
of it reads like words, at path-like forms, and at the words before it.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import pairwise
from math import log2
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from masteraudit.llm.shared import free_name, from_text
from masteraudit.llm.trees import Trees, random_forest

# Findings that the forest learns from, at most, of each label.
SAMPLE = 10_000

# Words that name a credential, and words that name harmless identifiers.
KEYS = tuple(f"{kind}{joint}key" for kind in ("api", "access", "private") for joint in ("", "_", "-", " "))
CREDENTIAL = ("token", "secret", "passw", "pwd", "credential", "auth", *KEYS)
IDENTIFIER = ("commit", "sha", "md5", "uuid", "guid", "checksum", "digest", "revision", "isbn", "order", "invoice", "phone", "card")

# Unbroken runs of 16 or more characters as keys use them, with a digit, or anything assigned to a credential's name.
LONG = re.compile(r"(?<![\w+/=.@-])(?=[\w+/=.@-]*\d)[\w+/=.@-]{16,}", re.ASCII)
ASSIGNED = re.compile(
    rf"(?!author(?!i[sz]))(?:{'|'.join(CREDENTIAL)})\w*[\"']?\s*[:=]+\s*[\"']?"
    r"((?:(?![&;][\w.-]+=)[^\s\"'<>]){8,})",
    re.I,
)
# What code and prose put after a credential's name without quotes: calls, types, names of other values and plain
# words; and placeholders, quoted or not.
EXPRESSION = re.compile(r"[A-Za-z_][\w.]*[(\[{].*", re.S)
WORDS = re.compile(r"[A-Za-z_.]+")
PLACEHOLDER = re.compile(r"\$\w+|[$%#]?[({\[].*|%\w%?|\*+|x{8,}", re.S | re.I)
VOWELS = frozenset("aeiouyAEIOUY")


class Finding(NamedTuple):
    start: int
    length: int
    features: list[float]


def kind(c: str) -> int:
    return 0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 3


def describe(value: str, before: str) -> list[float]:
    """What the forest knows of a candidate: itself, and up to 32 characters before it."""
    kinds = [kind(c) for c in value]
    size = len(value)
    counts = [value.count(c) / size for c in set(value)]
    letters = re.findall(r"[A-Za-z]+", value)
    readable = sum(len(w) for w in letters if len(w) > 3 and 0.2 <= sum(c in VOWELS for c in w) / len(w) <= 0.7)
    name = before.lower()
    return [
        float(size),
        sum(a != b for a, b in pairwise(kinds)) / size,
        -sum(p * log2(p) for p in counts),
        kinds.count(2) / size,
        kinds.count(1) / size,
        kinds.count(3) / size,
        max(map(len, letters), default=0) / size,
        readable / size,
        float(value.count("/") + value.count(".")),
        float("@" in value or "://" in value),
        float(bool(re.fullmatch(r"[0-9a-fA-F]+", value))),
        float(any(w in name for w in CREDENTIAL)),
        float(any(w in name for w in IDENTIFIER)),
        float(not value.startswith("//") and bool(re.search(r"[:=]\s*[\"']?$", before))),  # https: assigns nothing
    ]


def stands_for_a_value(value: str, before: str) -> bool:
    """Whether what is assigned only says where the value comes from, or is a word of a sentence."""
    if PLACEHOLDER.fullmatch(value):
        return True
    if before[-1:] in "\"'":
        return False
    # Names such as maxTokenCount change their case now and then, random letters all the time.
    return bool(EXPRESSION.fullmatch(value) or WORDS.fullmatch(value) and len(re.findall("[a-z][A-Z]", value)) <= 2)


def candidates(text: str) -> list[Finding]:
    """Everything in a text that might be a credential, in order and without overlaps."""
    low = text.lower()
    spans = [m.span(1) for m in ASSIGNED.finditer(text)] if any(w in low for w in CREDENTIAL) else []
    if any(len(w) >= 16 for w in text.split()):
        values = [start for start, _ in spans]
        for run in LONG.finditer(text):
            # In name=value the run ends where the value starts, so the value keeps its name before it.
            i = bisect_right(values, run.start())
            if i == len(values) or values[i] >= run.end():
                spans.append(run.span())
            elif cut := LONG.fullmatch(text[run.start() : values[i]].rstrip("=")):
                spans.append((run.start(), run.start() + cut.end()))
    found, end = [], 0
    for start, stop in sorted(spans, key=lambda s: (s[0], -s[1])):
        value = text[start:stop].rstrip(".,;:!?)-=" if stop - start > 16 else ".,;")
        if start >= end and value:
            before = text[max(0, start - 32) : start]
            if not stands_for_a_value(value, before):
                found.append(Finding(start, len(value), describe(value, before)))
            end = start + len(value)
    return found


def found_in(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``length`` and ``features`` of every candidate."""
    schema = T.StructType([docs.schema["doc_id"], *T._parse_datatype_string("start int, length int, features array<double>").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            rows = [(i, *f) for i, text in enumerate(texts) if text for f in candidates(text)]
            columns = [pa.array([r[k] for r in rows], t) for k, t in ((1, pa.int32()), (2, pa.int32()), (3, pa.list_(pa.float64())))]
            ids = batch.column("doc_id").take(pa.array([r[0] for r in rows], pa.int64()))
            yield pa.RecordBatch.from_arrays([ids, *columns], ["doc_id", "start", "length", "features"])

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def labelled_findings(docs: DataFrame, sample: int = SAMPLE) -> pd.DataFrame:
    """``features`` and ``is_secret`` of at most ``sample`` findings of each label, where the context leaves no doubt.

    A value assigned to a credential's name is a secret; one with neither such
    a name nor an assignment before it is none.
    """
    named, harmless, assigned = (F.element_at("features", i) > 0 for i in (-3, -2, -1))
    label = F.when(named & assigned & ~harmless, 1).when(~named & ~assigned, 0)
    known = found_in(docs).withColumn("is_secret", label).where("is_secret is not null")
    order = F.xxhash64("doc_id", "start")
    parts = [known.where(F.col("is_secret") == label).orderBy(order, "doc_id", "start").limit(sample) for label in (0, 1)]
    return parts[0].unionByName(parts[1]).select("features", "is_secret").toPandas()


def fit(findings: pd.DataFrame) -> Trees | None:
    """A forest from labelled findings, or None unless both labels occur.

    Every finding is learned from twice, with its context and without, so a
    credential is recognised by its own form too.
    """
    if findings["is_secret"].nunique() < 2:
        return None
    rows = np.stack(findings["features"].to_numpy())
    bare = rows.copy()
    bare[:, -3:] = 0
    return random_forest(np.concatenate([rows, bare]), np.tile(findings["is_secret"].to_numpy(float), 2))


def chances(forest: Trees | None, features: list[list[float]]) -> np.ndarray:
    """How likely each finding is a credential; without a forest the context alone decides."""
    if forest is None or not features:
        return np.array([float(named and assigned and not harmless) for *_, named, harmless, assigned in features])
    return forest.leaf_values(np.array(features)).mean(axis=1)


def secrets(docs: DataFrame, forest: Trees | None, least: float = 0.5) -> DataFrame:
    """Confirmed credentials: ``doc_id``, ``start`` and ``length`` in characters, ``score``.

    A null or empty text has none.  Repeated rows each return their own, and no
    rows give none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = pa.array(chances(forest, batch.column("features").to_pylist()), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], score], [*batch.schema.names[:3], "score"])

    found = found_in(docs)
    schema = T.StructType([*found.schema.fields[:3], T.StructField("score", T.DoubleType())])
    return found.mapInArrow(run, schema).where(F.col("score") >= least)


def redacted(docs: DataFrame, forest: Trees | None, least: float = 0.5, mark: str = "[secret]") -> DataFrame:
    """All rows and columns, each confirmed credential in ``text`` replaced by ``mark``; a null text stays null."""

    def clean(text: str) -> tuple[str]:
        found = candidates(text)
        for finding, chance in reversed(list(zip(found, chances(forest, [f.features for f in found])))):
            if chance >= least:
                text = text[: finding.start] + mark + text[finding.start + finding.length :]
        return (text,)

    null = free_name(docs, "_null")
    columns = docs.withColumn(null, F.col("text").isNull())
    done = from_text(columns, "text", lambda: clean, [("text", T.StringType())])
    return done.withColumn("text", F.when(~F.col(null), F.col("text"))).select(*docs.columns)
