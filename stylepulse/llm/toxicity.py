"""Severity of toxic language, by a cumulative-link ordinal regression.

One weight for each word is shared by all severity thresholds, which are kept in
order: P(grade > k) = sigmoid(words . weights - threshold k).  The features are
the different words of a text that are typical of toxic texts.  The model is fitted on a bounded sample of
labelled documents and then scores every document.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled documents that a model is fitted on, at most.
MAX_LABELLED = 12_000
#: Words that a model weighs, at most; those that tell toxic documents apart best.
MAX_WORDS = 2_000

#: From this chance of any severity on, a document counts as toxic.
TOXIC_CHANCE = 0.2

_WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> list[str]:
    """The words of a text in lower case; none for a missing text."""
    return _WORD.findall((text or "").lower())


@dataclass
class SeverityModel:
    """Weights by word and one threshold for each grade above the lowest."""

    weights: dict[str, float]
    thresholds: np.ndarray

    def chances(self, text: str | None) -> np.ndarray:
        """P(grade > k) for each grade k but the highest."""
        score = sum(self.weights[w] for w in sorted(self.weights.keys() & set(words_of(text))))
        return 1 / (1 + np.exp(np.clip(self.thresholds - score, -40, 40)))


def telling_words(texts: list[Counter], toxic: np.ndarray) -> list[str]:
    """Words clearly more frequent among toxic texts, by the z value of the difference."""
    inside, outside = Counter(), Counter()
    for words, bad in zip(texts, toxic, strict=True):
        (inside if bad else outside).update(words.keys())
    n, m = max(int(toxic.sum()), 1), max(int((~toxic).sum()), 1)

    def z(word: str) -> float:
        both = (inside[word] + outside[word]) / (n + m)
        return (inside[word] / n - outside[word] / m) / np.sqrt(both * (1 - both) * (1 / n + 1 / m) + 1e-12)

    scored = {w: z(w) for w in inside.keys() | outside.keys() if inside[w] + outside[w] >= 4}
    chosen = [w for w in scored if scored[w] > 4]
    return sorted(chosen, key=lambda w: (-scored[w], w))[:MAX_WORDS]


def grade_by_density(texts: list[Counter], toxic: np.ndarray, words: list[str]) -> np.ndarray:
    """Grades from yes-or-no labels: 0 for clean; 1 or 2 as a toxic text has fewer or more telling words than the median one."""
    typical = set(words)
    density = np.array([sum(n for w, n in t.items() if w in typical) / max(sum(t.values()), 1) for t in texts])
    middle = np.median(density[toxic]) if toxic.any() else 0
    return np.where(toxic, 1 + (density > middle), 0)


def fit_severity(texts: list[Counter], grades: np.ndarray, words: list[str], steps: int = 600, decay: float = 1e-4) -> SeverityModel:
    """Fits weights and ordered thresholds by gradient steps on the cumulative log loss; without texts, all is clean."""
    if not texts:
        return SeverityModel({}, np.full(1, np.inf))
    place = {w: i for i, w in enumerate(words)}
    row, col = [], []
    for i, t in enumerate(texts):
        found = [place[w] for w in t if w in place]
        row += [i] * len(found)
        col += found
    row, col = np.array(row, int), np.array(col, int)
    n, top = len(texts), max(int(grades.max(initial=0)), 1)
    above = grades[:, None] > np.arange(top)
    # The first threshold is free; each next one is higher by exp(step).
    values = np.zeros(len(words) + top)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        weights, free = values[: len(words)], values[len(words) :]
        gaps = np.append(free[0], np.exp(free[1:]))
        score = np.bincount(row, weights[col], n) if len(row) else np.zeros(n)
        error = 1 / (1 + np.exp(np.clip(np.cumsum(gaps) - score[:, None], -40, 40))) - above
        by_text = error.sum(axis=1) / max(n, 1)
        by_gap = -np.cumsum(error.mean(axis=0)[::-1])[::-1] if n else np.zeros(top)
        slope = np.concatenate([np.bincount(col, by_text[row], len(words))[: len(words)] + decay * weights, by_gap * np.append(1, gaps[1:])])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        values = values - 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    thresholds = np.cumsum(np.append(values[len(words)], np.exp(values[len(words) + 1 :])))
    return SeverityModel(dict(zip(words, values.tolist(), strict=False)), thresholds)


def train_on_labels(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> SeverityModel:
    """A model from yes-or-no labels, on at most ``MAX_LABELLED`` labelled documents, chosen by the hash of their ids."""
    chosen = labels.filter(F.col(label_col).isNotNull()).select(id_col, label_col).orderBy(F.xxhash64(id_col)).limit(MAX_LABELLED)
    texts, toxic = [], []

    def count(batch: pd.Series) -> pd.Series:
        return batch.map(lambda t: dict(Counter(words_of(t))))

    counted = docs.select(id_col, text_col).join(F.broadcast(chosen), id_col).select(F.pandas_udf(count, "map<string,int>")(text_col), label_col)
    for words, label in counted.toLocalIterator():
        texts.append(Counter(words))
        toxic.append(label > 0)
    toxic = np.array(toxic, bool)
    words = telling_words(texts, toxic)
    return fit_severity(texts, grade_by_density(texts, toxic, words), words)


def score_severity(docs: DataFrame, model: SeverityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document: id, ``expected_severity`` (the mean grade) and ``toxic``, whether the chance of a grade above 0 reaches ``TOXIC_CHANCE``."""

    def score(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            chances = np.array([model.chances(t) for t in batch]).reshape(len(batch), -1)
            yield pd.DataFrame({"expected_severity": chances.sum(axis=1), "toxic": chances[:, 0] >= TOXIC_CHANCE})

    scored = docs.select(id_col, F.pandas_udf(score, "expected_severity double, toxic boolean")(text_col).alias("_s"))
    return scored.select(id_col, "_s.*")
