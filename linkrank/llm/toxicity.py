"""Toxicity by a chain of linear classifiers.

The chain predicts one category after the other. Every model sees which words a
text holds and, as further inputs, the log-odds of the categories before it.
While training, those come from models that did not see the row (out of fold),
so a later model learns how reliable they are on new texts.

Models are logistic regressions over hashed words and word beginnings, each
scaled by how unevenly it falls on the two classes (its naive Bayes log ratio).
They are fitted on a sample of labelled rows whose size has a fixed bound, then
applied to all documents where these lie.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.words import word_hashes

CATEGORIES = ("poor", "toxic")
MAX_TRAINING_ROWS = 8_000
FOLDS = 3
MIN_ROWS_OF_A_WORD = 4  # rarer words say nothing about new texts
_STEM = 5  # bytes; catches a word with other endings, or at the start of compounds
_FEATURE_BITS = 18
_STEPS = 100


def _features(text: str | None) -> np.ndarray:
    """The hashed words and word beginnings a text holds, each once."""
    hashes = np.concatenate([word_hashes(text), ~word_hashes(text, _STEM)])
    return np.unique((hashes >> np.uint64(64 - _FEATURE_BITS)).astype(np.int32))


@dataclass
class _Rows:
    """Word features of several texts, one after the other."""

    words: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, features: Sequence[np.ndarray]) -> _Rows:
        words = np.concatenate([*features, np.zeros(0, np.int32)])
        return cls(words.astype(np.int32), np.array([len(f) for f in features], np.int64))

    def sums(self, weights: np.ndarray) -> np.ndarray:
        row = np.repeat(np.arange(len(self.lengths)), self.lengths)
        return np.bincount(row, weights[self.words], len(self.lengths))

    def take(self, keep: np.ndarray) -> _Rows:
        return _Rows(self.words[np.repeat(keep, self.lengths)], self.lengths[keep])


@dataclass
class _Model:
    """A logistic regression over words and earlier log-odds."""

    words: np.ndarray
    earlier: np.ndarray
    bias: float

    def log_odds(self, rows: _Rows, earlier: np.ndarray) -> np.ndarray:
        return rows.sums(self.words) + earlier @ self.earlier + self.bias


def _fit(rows: _Rows, earlier: np.ndarray, label: np.ndarray) -> _Model:
    """Accelerated full-batch gradient descent; always the same result for the same rows."""
    size, n_rows = 1 << _FEATURE_BITS, max(1, len(label))
    common = np.bincount(rows.words, minlength=size) >= MIN_ROWS_OF_A_WORD
    used = common[rows.words]
    row = np.repeat(np.arange(len(label)), rows.lengths)[used]
    column = (np.cumsum(common) - 1)[rows.words[used]]
    n, k = int(common.sum()), earlier.shape[1]
    yes = np.bincount(column, label[row], n) + 1
    no = np.bincount(column, 1 - label[row], n) + 1
    ratio = np.log(yes / (label.sum() + 2)) - np.log(no / ((1 - label).sum() + 2))
    value = ratio[column]
    scale = np.abs(earlier).max(axis=0, initial=1.0)
    inputs = earlier / scale
    rate = 4 / (1 + k + np.bincount(row, value**2, n_rows).mean())
    weights = ahead = np.zeros(n + k + 1)
    for step in range(_STEPS):
        odds = np.bincount(row, ahead[column] * value, len(label)) + inputs @ ahead[n : n + k] + ahead[-1]
        error = 1 / (1 + np.exp(-np.clip(odds, -30, 30))) - label
        slope = np.concatenate([np.bincount(column, error[row] * value, n), inputs.T @ error, [error.sum()]]) / n_rows
        moved = ahead - rate * slope
        ahead = moved + step / (step + 3) * (moved - weights)
        weights = moved
    words = np.zeros(size, np.float32)
    words[common] = weights[:n] * ratio
    return _Model(words, weights[n : n + k] / scale, float(weights[-1]))


@dataclass
class ClassifierChain:
    """One fitted model for each category, in order."""

    categories: tuple[str, ...]
    models: list[_Model]

    def _log_odds(self, rows: _Rows) -> np.ndarray:
        found = np.zeros((len(rows.lengths), 0))
        for model in self.models:
            found = np.column_stack([found, model.log_odds(rows, found)])
        return found

    def probabilities(self, text: Column) -> Column:
        """A struct with one probability for each category. A null text counts as empty."""

        @F.pandas_udf(", ".join(f"`{c}` double" for c in self.categories))
        def apply(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for texts in batches:
                odds = self._log_odds(_Rows.of([_features(t) for t in texts]))
                yield pd.DataFrame(1 / (1 + np.exp(-np.clip(odds, -30, 30))), columns=self.categories)

        return apply(text)


def _features_of_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"doc_id": batch["doc_id"], "labels": batch["labels"], "words": [_features(t).tobytes() for t in batch["text"]]})


def fit_chain(
    labelled: DataFrame,
    categories: Sequence[str] = CATEGORIES,
    folds: int = FOLDS,
    max_rows: int = MAX_TRAINING_ROWS,
) -> ClassifierChain:
    """Fit a chain on ``labelled(doc_id, text, <category> 0/1 …)``.

    Training reads at most ``max_rows`` rows, chosen by a hash of ``doc_id``;
    only their hashed words come to the driver. Rows with a null id or category
    are not used. Without any rows, every probability is one half.
    """
    marks = F.array(*[F.col(c).cast("double") for c in categories])
    rows = labelled.select("doc_id", "text", marks.alias("labels")).where(
        F.col("doc_id").isNotNull() & ~F.exists("labels", lambda x: x.isNull())
    )
    chosen = (
        rows.mapInPandas(_features_of_rows, "doc_id bigint, labels array<double>, words binary")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "words")
        .limit(max_rows)
        .toPandas()
    )
    texts = _Rows.of([np.frombuffer(w, np.int32) for w in chosen["words"]])
    labels = np.array(chosen["labels"].tolist(), float).reshape(len(chosen), len(categories))
    fold = np.arange(len(chosen)) % folds
    models, earlier = [], np.zeros((len(chosen), 0))
    for i in range(len(categories)):
        models.append(_fit(texts, earlier, labels[:, i]))
        held_out = np.zeros(len(chosen))
        for k in range(folds if i + 1 < len(categories) else 0):
            seen = fold != k
            model = _fit(texts.take(seen), earlier[seen], labels[seen, i])
            held_out[~seen] = model.log_odds(texts.take(~seen), earlier[~seen])
        earlier = np.column_stack([earlier, held_out])
    return ClassifierChain(tuple(categories), models)


def fit_from_labels(docs: DataFrame, labels: DataFrame) -> ClassifierChain:
    """The chain from poor quality to toxicity, from ``labels(doc_id, quality, toxic)``.

    Of rows that repeat a ``doc_id`` in ``labels``, the largest values count. At
    most ``MAX_TRAINING_ROWS`` ids, the first by hash, are matched with ``docs``.
    """
    marks = (
        labels.where("doc_id is not null and quality is not null and toxic is not null")
        .groupBy("doc_id")
        .agg((1 - F.max("quality")).alias("poor"), F.max("toxic").alias("toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(MAX_TRAINING_ROWS)
    )
    return fit_chain(docs.select("doc_id", "text").join(F.broadcast(marks), "doc_id"))
