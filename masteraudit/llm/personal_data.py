"""Find personal data: e-mail addresses, network addresses, card and telephone numbers.

Patterns find what is written as usual.  A tagger that reads characters in both
directions learns from these spans what surrounds such data, and from the same
spans written in evasive ways, such as ``name (at) host`` or a card number with
dots, what patterns miss.  It reads overlapping windows; what they find is
reconciled over the whole text, and only adds to what the patterns found.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from string import ascii_letters, digits

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from masteraudit.llm.char_tagger import CharTagger, coded, trained
from masteraudit.llm.shared import written

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # kind, start, end

LOCAL_PART = ascii_letters + digits + "._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Every kind has a digit or an at sign, if only in words, so windows without either hold no personal data.
ANCHOR = re.compile(r"[0-9@]|[(\[]at[)\]]")
# Characters of a window, and from one window to the next.
WINDOW, STEP = 128, 64
# Documents that are searched for examples, about, and windows that a model learns from, at most; both chosen by a hash.
SEARCHED, SAMPLE = 50_000, 4_000
# Windows that the tagger reads at a time.
TOGETHER = 1_024

# What a found span must look like: the tagger says where, these say whether it can be the kind at all.
EVASIVE = (
    re.compile(r"[A-Za-z0-9._%+-]+ ?(?:@|[(\[]at[)\]]) ?[A-Za-z0-9-]+(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]+)+"),
    re.compile(r"[0-9]{1,3}(?: ?[(\[]?\.[)\]]? ?[0-9]{1,3}){3}"),
    re.compile(r"[0-9](?:[ ./_-]{0,2}[0-9])+"),
    re.compile(r"(?:\+ ?|00 ?)[0-9][ ()./0-9-]+[0-9]"),
)


def passes_luhn(number: str) -> bool:
    values = [int(d) for d in reversed(number)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def possible(kind: int, value: str) -> bool:
    """Whether the digits of a span can be an address or number of its kind."""
    if kind == 0:
        return True
    if kind == 1:
        return all(len(part) <= 3 and int(part) <= 255 for part in (p.lstrip("0") or "0" for p in re.findall("[0-9]+", value)))
    number = "".join(re.findall("[0-9]+", value))
    return 16 <= len(number) <= 19 and passes_luhn(number) if kind == 2 else 8 <= len(number) <= 15


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, by kind and then by place; spans of one kind do not overlap."""
    if not ANCHOR.search(text):
        return []
    found, free, at = [], 0, text.find("@")
    while at >= 0:  # from one at sign to the next, so that long runs are read once
        start = free + len(text[free:at].rstrip(LOCAL_PART))
        rest = DOMAIN.match(text, at)
        free = at + 1
        if rest and start < at:
            found.append((0, start, rest.end()))
            free = rest.end()
        at = text.find("@", free)
    for kind, pattern in enumerate((IP, CARD, PHONE), 1):
        found += [(kind, *m.span()) for m in pattern.finditer(text) if possible(kind, m.group())]
    return found


def windows(text: str) -> list[int]:
    """Where the windows start that hold an anchor."""
    last = max(0, -(-(len(text) - WINDOW) // STEP))
    starts = {min(i, last) * STEP for m in ANCHOR.finditer(text) for i in (m.start() // STEP, m.start() // STEP - 1) if i >= 0}
    return sorted(starts)


def tags_of(spans: list[Span], start: int) -> np.ndarray:
    """The tags of one window's characters; where kinds overlap, the later one counts."""
    tags = np.zeros(WINDOW, np.uint8)
    for kind, a, b in spans:
        a, b = a - start, b - start
        if a < WINDOW and b > 0:
            tags[max(a, 0) : b] = 2 + 2 * kind
            if a >= 0:
                tags[a] = 1 + 2 * kind
    return tags


def labelled_windows(docs: DataFrame, sample: int = SAMPLE) -> pd.DataFrame:
    """``text`` and ``tags`` of at most ``sample`` windows from about ``SEARCHED`` documents, as the patterns label them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                spans = pattern_spans(text or "")
                rows += [(text[a : a + WINDOW], tags_of(spans, a).tobytes()) for a in windows(text or "")]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.binary())], ["text", "tags"]
            )

    share = min(1.0, SEARCHED / max(1, docs.count()))
    chosen = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32)) < int(share * (1 << 32)))
    found = chosen.select("text").mapInArrow(run, "text string, tags binary")
    # Written first, since a limit that is collected sends every task's rows to the driver.
    return written(found.orderBy(F.xxhash64("text"), "text", "tags").limit(sample), "labelled-windows").toPandas()


def evasive(kind: int, value: str, rng: np.random.Generator) -> str:
    """The same data as someone writes it who wants to avoid being found."""
    if kind == 0:
        name, host = value.split("@", 1)
        return name + rng.choice([" @ ", "(at)", " (at) ", "[at]", " [at] "]) + host
    if kind == 1:
        return value.replace(".", rng.choice(["[.]", "(.)", " . "]))
    if kind == 2:
        number = re.sub("[^0-9]", "", value)
        return rng.choice([".", "/", "_", "  "]).join(number[i : i + 4] for i in range(0, len(number), 4))
    return rng.choice(["+ ", "00 ", "00"]) + value[1:]


def rewritten(text: str, tags: np.ndarray, rng: np.random.Generator) -> tuple[str, np.ndarray]:
    """A window with its whole spans written evasively, and the tags that belong to it."""
    parts, labels, at = [], [], 0
    for start in np.flatnonzero(tags % 2):
        kind = tags[start] // 2
        end = start + 1
        while end < len(text) and tags[end] == 2 + 2 * kind:
            end += 1
        if end < len(text) and (kind or "@" in text[start:end]):
            value = evasive(kind, text[start:end], rng)
            parts += [text[at:start], value]
            labels += [tags[at:start], [1 + 2 * kind], np.full(len(value) - 1, 2 + 2 * kind)]
            at = end
    labels = np.concatenate([*labels, tags[at:], np.zeros(WINDOW)])[:WINDOW]
    return "".join([*parts, text[at:]])[:WINDOW], labels.astype(np.uint8)


def fit(labelled: pd.DataFrame, steps: int = 300) -> CharTagger | None:
    """A tagger learned from windows as they are and with their spans written evasively; None without any span."""
    rows = [(text, np.frombuffer(tags, np.uint8)) for text, tags in zip(labelled["text"], labelled["tags"])]
    marked = [row for row in rows if row[1].any()]
    if not marked:
        return None
    rng = np.random.default_rng(3)
    others = [row for row in rows if not row[1].any()]
    learned = others + marked + [rewritten(*row, rng) for row in marked for _ in (0, 1)]
    codes, tags = coded([text for text, _ in learned], WINDOW), np.stack([tags for _, tags in learned]).astype(np.int64)
    return trained(codes, tags, 1 + 2 * len(KINDS), steps)


def reconciled(spans: set[Span], fixed: list[Span]) -> list[Span]:
    """Of the windows' spans those that leave the fixed ones alone, do not overlap and cover most of the text."""
    taken = sorted((a, b) for _, a, b in fixed)
    reach = np.maximum.accumulate([b for _, b in taken]) if taken else []

    def is_free(start: int, end: int) -> bool:
        before = bisect_right(taken, (end - 1, np.inf))
        return not before or reach[before - 1] <= start

    rows = sorted((s for s in spans if is_free(s[1], s[2])), key=lambda s: (s[2], s[1], s[0]))
    ends = [s[2] for s in rows]
    most = [(0, None, 0)]  # characters covered by the first spans, the last one taken, and where to go on
    for i, span in enumerate(rows):
        before = bisect_right(ends, span[1], hi=i)
        covered = most[before][0] + span[2] - span[1]
        most.append((covered, span, before) if covered > most[i][0] else (most[i][0], None, i))
    chosen, i = [], len(rows)
    while i:
        _, span, i = most[i]
        if span:
            chosen.append(span)
    return chosen


def tagged_spans(texts: list[str], model: CharTagger) -> list[set[Span]]:
    """Spans that the tagger finds in the windows of every text, unless a window's edge cuts them."""
    found: list[set[Span]] = [set() for _ in texts]
    places = [(i, start) for i, text in enumerate(texts) for start in windows(text)]
    for k in range(0, len(places), TOGETHER):
        some = places[k : k + TOGETHER]
        tags = model.decode(coded([texts[i][a : a + WINDOW] for i, a in some], WINDOW))
        for row, start in zip(*np.nonzero(tags % 2)):
            i, a = some[row]
            kind, text = int(tags[row, start]) // 2, texts[i]
            inside = tags[row, start + 1 :] == 2 + 2 * kind
            end = start + 1 + (len(inside) if inside.all() else int(inside.argmin()))
            if end == WINDOW and a + end < len(text):
                continue
            start, end = a + int(start), min(a + int(end), len(text))
            value = text[start:end]
            if EVASIVE[kind].fullmatch(value) and possible(kind, value):
                found[i].add((kind, start, end))
    return found


def personal_data(docs: DataFrame, model: CharTagger | None) -> DataFrame:
    """``doc_id`` and ``spans`` of every row: ``kind``, ``start``, ``end`` in characters, and ``usual`` if a pattern found it.

    Spans are ordered by kind, as in ``KINDS``, then by place.  A null or empty
    text has none, repeated rows each return their own, and other columns are
    ignored.  Without a model only the patterns count.
    """
    span = T._parse_datatype_string("spans array<struct<kind: string, start: int, end: int, usual: boolean>>")
    kind = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "usual": pa.bool_()}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            usual = [pattern_spans(t) for t in texts]
            more = tagged_spans(texts, model) if model else [set()] * len(texts)
            rows = []
            for known, seen in zip(usual, more):
                spans = sorted([(*s, True) for s in known] + [(*s, False) for s in reconciled(seen, known)])
                rows.append([{"kind": KINDS[k], "start": a, "end": b, "usual": u} for k, a, b, u in spans])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, kind)], ["doc_id", "spans"])

    schema = T.StructType([docs.schema["doc_id"], *span.fields])
    return docs.select("doc_id", "text").mapInArrow(run, schema)
