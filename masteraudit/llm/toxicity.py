"""Toxicity severity by cumulative-link ordinal regression on sparse word features.

Grades run from 0, harmless, upwards.  One weight per word is shared by all
thresholds between grades: the chance of a grade above ``k`` is the logistic
function of the words' weights less the threshold ``k``.  The expected severity
is the sum of these chances.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from masteraudit.llm.shared import from_text, written

# Labelled documents that a model learns from, at most; chosen by a hash of their id.
SAMPLE = 20_000
# Words that become features, at most, and how surely they go along with toxic texts (chi-squared).
VOCABULARY, SURE = 2_000, 30.0
# A toxic text's grade is one more than how many of these numbers its different telling words reach.
GRADES_FROM = (3, 6)

WORD = re.compile(r"\w+")


def words_of(text: str) -> set[str]:
    """The different words of a text, without case or signs."""
    return set(WORD.findall(text.lower()))


@dataclass
class SeverityModel:
    """Weights by word, and rising thresholds between grades."""

    weights: dict[str, float]
    thresholds: np.ndarray

    def above(self, text: str) -> np.ndarray:
        """The chances that the text's grade lies above each threshold, falling."""
        total = sum(self.weights[w] for w in self.weights.keys() & words_of(text))
        return 1 / (1 + np.exp(self.thresholds - total))


def ordinal_regression(row: np.ndarray, word: np.ndarray, words: int, grades: np.ndarray, steps: int = 400, penalty: float = 1e-3):
    """Weights and rising thresholds of most likelihood, by gradient descent with momentum.

    Text ``row[i]`` holds word ``word[i]``.  A grade ``g`` lies between thresholds ``g - 1`` and ``g``.
    """
    levels = int(grades.max(initial=1))
    # The first threshold is free, the others follow at positive distances.
    shares = np.array([(np.count_nonzero(grades > k) + 0.5) / (len(grades) + 1) for k in range(levels)])
    thresholds = np.maximum.accumulate(-np.log(shares / (1 - shares)) + 0.01 * np.arange(levels))
    gaps = np.log(np.maximum(np.diff(thresholds), 0.01))
    weights = np.zeros(words)
    low = thresholds[0]
    moved = [np.zeros_like(weights), 0.0, np.zeros_like(gaps)]
    size = [np.zeros_like(weights), 0.0, np.zeros_like(gaps)]
    for step in range(1, steps + 1):
        thresholds = low + np.concatenate([[0.0], np.exp(gaps).cumsum()])
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        total = np.bincount(row, weights[word], len(grades))
        upper = 1 / (1 + np.exp(np.clip(total - edges[grades + 1], -500, 500)))
        lower = 1 / (1 + np.exp(np.clip(total - edges[grades], -500, 500)))
        # How the log-likelihood log(upper - lower) falls with the total, and rises with each of the two thresholds.
        slope = 1 - upper - lower
        between = np.maximum(upper - lower, 1e-12)
        to_upper, to_lower = upper * (1 - upper) / between, -lower * (1 - lower) / between
        by_threshold = np.bincount(grades, to_upper, levels + 1)[:levels] + np.bincount(grades, to_lower, levels + 1)[1:]
        down = [
            np.bincount(word, slope[row], words) / len(grades) + penalty * weights,
            -by_threshold.sum() / len(grades),
            -by_threshold[::-1].cumsum()[::-1][1:] * np.exp(gaps) / len(grades),
        ]
        new = []
        for i, (value, gradient) in enumerate(zip((weights, low, gaps), down)):
            moved[i] = 0.9 * moved[i] + 0.1 * gradient
            size[i] = 0.99 * size[i] + 0.01 * gradient**2
            new.append(value - 0.1 * (moved[i] / (1 - 0.9**step)) / (np.sqrt(size[i] / (1 - 0.99**step)) + 1e-8))
        weights, low, gaps = new
    return weights, low + np.concatenate([[0.0], np.exp(gaps).cumsum()])


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", sample: int = SAMPLE) -> SeverityModel:
    """Learn severity from at most ``sample`` documents labelled 0 or 1.

    Words that go along with the label far more often than chance are the
    features.  The more different ones a toxic document has, the higher its
    grade.  Rows without an id or label teach nothing, and without any toxic
    document every text is harmless.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select(
        "doc_id", F.col(label).cast("int").alias("_label")
    )
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id", "_label").limit(sample)
    chosen = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    texts = written(
        from_text(chosen, "text", lambda: lambda text: ("\n".join(words_of(text)),), [("words", T.StringType())]), "labelled-words"
    )
    toxic, count = texts.agg(F.coalesce(F.sum("_label"), F.lit(0)), F.count("*")).first()
    if not 0 < toxic < count:
        return SeverityModel({}, np.array([np.inf if not toxic else -np.inf]))
    share = toxic / count
    telling = (
        texts.select("_label", F.explode(F.split("words", "\n")).alias("word"))
        .groupBy("word")
        .agg(F.sum("_label").alias("hits"), F.count("*").alias("n"))
        .withColumn("sure", (F.col("hits") - F.col("n") * share) ** 2 / (F.col("n") * (share * (1 - share))))
        .where((F.col("word") != "") & (F.col("hits") > F.col("n") * share) & (F.col("n") > 2) & (F.col("sure") >= SURE))
        .orderBy(F.desc("sure"), "word")
        .limit(VOCABULARY)
    )
    vocabulary = {row.word: i for i, row in enumerate(telling.collect())}

    def find(text: str) -> tuple[str]:
        return (" ".join(str(vocabulary[w]) for w in text.split("\n") if w in vocabulary),)

    found = from_text(texts, "words", lambda: find, [("found", T.StringType())]).select("_label", "found").toPandas()
    places = [[int(i) for i in text.split()] for text in found["found"]]
    different = np.array([len(p) for p in places])
    row, word = np.repeat(np.arange(len(places)), different), np.array([i for p in places for i in p], int)
    grades = found["_label"].to_numpy(int) * (1 + sum((different >= least).astype(int) for least in GRADES_FROM))
    weights, thresholds = ordinal_regression(row, word, len(vocabulary), grades)
    return SeverityModel(dict(zip(vocabulary, weights.tolist())), thresholds)


def graded(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """``doc_id``, expected ``severity`` and ``is_toxic`` (more likely than not above grade 0) of every row.

    A null or empty text counts as a text without words; other columns are ignored.
    """

    def grade(text: str) -> tuple[float, bool]:
        above = model.above(text)
        return float(above.sum()), bool(above[0] >= 0.5)

    fields = [("severity", T.DoubleType()), ("is_toxic", T.BooleanType())]
    return from_text(docs.select("doc_id", "text"), "text", lambda: grade, fields)
