"""Personal data: patterns against plain regular expressions, and the tagger on held-out texts.  All data are made up."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from masteraudit.llm import char_tagger, personal_data
from masteraudit.llm.personal_data import KINDS, EVASIVE, pattern_spans, possible

PLAIN = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)
VALUES = ("ann.lee@mail.example.com", "10.20.30.40", "4539 1488 0343 6467", "+1 (076) 555-8046")


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    return [(k, *m.span()) for k, p in enumerate(PLAIN) for m in re.finditer(p, text) if possible(k, m.group())]


def test_patterns_equal_plain_regular_expressions():
    rng = np.random.default_rng(2)
    pieces = ["a", "b.c", "@", "@@", ".", "..", "_", " ", "-", "+", "(", ")", "1", "23", "256", "0001", *VALUES, "é", "4539148803436467"]
    for _ in range(3000):
        text = "".join(rng.choice(pieces, 12))
        assert pattern_spans(text) == plain_spans(text), text
    assert pattern_spans("") == [] and len(pattern_spans("x" * 10**6 + "@" * 10**5 + "1" * 10**5)) == 0


def test_overlapping_spans_are_reconciled():
    fixed = [(0, 10, 20)]
    assert personal_data.reconciled({(1, 5, 12), (1, 20, 24), (2, 22, 40), (3, 38, 50)}, fixed) == [(2, 22, 40)]
    assert personal_data.reconciled({(1, 0, 10), (3, 20, 30)}, fixed) == [(3, 20, 30), (1, 0, 10)]
    assert personal_data.reconciled(set(), []) == []


def test_tagger_learns_slopes_that_lower_its_loss():
    rng = np.random.default_rng(0)
    codes = rng.integers(3, 60, (80, 12))
    tags = (codes > 30).astype(np.int64)
    model = char_tagger.trained(codes, tags, 2, steps=80, batch=32)
    fresh = rng.integers(3, 60, (50, 12))
    assert (model.decode(fresh) == (fresh > 30)).mean() > 0.97


@pytest.fixture(scope="module")
def model_and_words():
    rng = np.random.default_rng(5)
    words = ["rain", "the", "of", "letter", "version 3.2", "in 2026,", "costs 12.50", "house", "it's", "über", "number 77"]

    def text(value: str) -> str:
        return f"{' '.join(rng.choice(words, 9))} {value} {' '.join(rng.choice(words, 9))}"

    def value(kind: int) -> str:
        if kind == 0:
            return f"{rng.choice(['ann', 'bo.lee', 'c_x', 'dora77'])}@{rng.choice(['mail', 'post'])}.example.{rng.choice(['com', 'org'])}"
        if kind == 1:
            return ".".join(str(n) for n in rng.integers(1, 255, 4))
        return VALUES[kind]

    rows = []
    for i in range(400):
        line = text(value(i % 4)) if i % 5 else text("")
        rows += [(line[a : a + 128], personal_data.tags_of(pattern_spans(line), a).tobytes()) for a in personal_data.windows(line)]
    return personal_data.fit(pd.DataFrame(rows, columns=["text", "tags"]), steps=150), text, value


def test_evasive_spellings_are_found_and_clean_texts_left_alone(spark, model_and_words):
    model, text, value = model_and_words
    rng = np.random.default_rng(9)
    hidden = [(k, personal_data.evasive(k, value(k), rng)) for k in range(4) for _ in range(15)]
    assert all(EVASIVE[k].fullmatch(v) for k, v in hidden)
    rows = [(i, text(v), "clash") for i, (_, v) in enumerate(hidden)] + [(100 + i, text(""), "clash") for i in range(40)]
    rows += [(900, None, "clash"), (901, "", "clash"), (None, text(VALUES[0]), "clash"), (902, VALUES[0], "clash"), (902, VALUES[0], "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = personal_data.personal_data(docs, model)
    assert found.columns == ["doc_id", "spans"] and found.count() == len(rows)
    spans = {r.doc_id: r.spans for r in found.collect()}
    texts = {r[0]: r[1] for r in rows}
    right = sum((KINDS[k], v) in {(s.kind, texts[i][s.start : s.end]) for s in spans[i]} for i, (k, v) in enumerate(hidden))
    assert right >= 0.8 * len(hidden)
    assert not any(spans[i] for i in [*range(100, 140), 900, 901])
    assert [tuple(s) for s in spans[902]] == [("email", 0, len(VALUES[0]), True)]


def test_without_labelled_spans_only_patterns_count(spark):
    docs = spark.createDataFrame([(1, "in 2026"), (2, None)], "doc_id long, text string")
    assert personal_data.fit(personal_data.labelled_windows(docs)) is None
    assert personal_data.fit(personal_data.labelled_windows(docs.where("false"))) is None
    assert personal_data.personal_data(docs, None).where(F.size("spans") > 0).count() == 0
