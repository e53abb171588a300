"""Toxic texts, by a linear classifier on character n-grams.

A feature is whether an n-gram occurs in the text. It is scaled by its naive Bayes log-count
ratio: how much more often labelled toxic texts hold it than others. Logistic regression learns
the weights of the scaled features.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankmart.llm.words import mixed

LENGTHS = (3, 4, 5)
FEATURE_BITS = 18
#: Labelled texts of either kind that the classifier is fitted on, at most.
SAMPLE = 3000
STEPS = 80
#: Texts whose n-grams are worked on together while fitting.
LOT = 250


def features(text: str | None) -> np.ndarray:
    """Numbers of the character n-grams in a text, each once; case is ignored."""
    letters = np.frombuffer((text or "").lower().encode("utf-32-le"), np.uint32).astype(np.uint64)
    present = np.zeros(1 << FEATURE_BITS, bool)
    grams = letters
    for n in range(2, max(LENGTHS) + 1):
        grams = grams[:-1] * np.uint64(0x9E3779B97F4A7C15) + letters[n - 1:]
        if n in LENGTHS:
            present[mixed(grams + np.uint64(n)) >> np.uint64(64 - FEATURE_BITS)] = True
    return np.flatnonzero(present)


def fit(texts: list[str | None], toxic: np.ndarray, toxic_share: float) -> tuple[np.ndarray, float]:
    """Weights of all features and the intercept.

    ``toxic_share`` is the share of toxic texts among those to be judged; the sample may have
    another. Without examples of both kinds, every text gets that share as its score.
    """
    odds = float(np.log(toxic_share / (1 - toxic_share))) if 0 < toxic_share < 1 else -10.0
    weights = np.zeros(1 << FEATURE_BITS)
    if toxic.all() or not toxic.any():
        return weights, odds
    counts = np.ones((2, len(weights)))
    for kind, text in zip(toxic.astype(int), texts):
        counts[kind][features(text)] += 1
    ratio = np.log(counts[1] / (toxic.sum() + 2)) - np.log(counts[0] / ((~toxic).sum() + 2))
    # N-grams that both kinds hold about equally often only add noise, and are most of them.
    telling = np.abs(ratio) > 0.7
    # The n-grams are found again rather than kept, and the texts taken in lots, to bound the memory.
    lots, share = [], toxic.mean()
    for k in range(0, len(texts), LOT):
        found = [(own := features(text))[telling[own]].astype(np.int32) for text in texts[k:k + LOT]]
        lots.append((slice(k, k + len(found)), np.concatenate(found), np.array([len(own) for own in found])))
    each = np.where(toxic, 0.5 / share, 0.5 / (1 - share)) / len(toxic)
    bias, speed, scale = 0.0, np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)
    for step in range(1, STEPS + 1):  # Adam
        scaled, slope, errors = weights * ratio, np.zeros(len(weights)), 0.0
        for lot, column, lengths in lots:
            row = np.repeat(np.arange(len(lengths)), lengths)
            z = np.bincount(row, scaled[column], minlength=len(lengths)) + bias
            error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - toxic[lot]) * each[lot]
            slope += np.bincount(column, error[row], minlength=len(weights))
            errors += error.sum()
        slope = np.append(slope * ratio + 1e-5 * weights, errors)
        speed, scale = 0.9 * speed + 0.1 * slope, 0.99 * scale + 0.01 * slope ** 2
        move = 0.02 * speed / (1 - 0.9 ** step) / (np.sqrt(scale / (1 - 0.99 ** step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return weights * ratio, bias + odds


class ToxicityModel:
    """Scores texts between 0 and 1; the higher, the likelier toxic."""

    def __init__(self, docs: DataFrame, labels: DataFrame):
        """Fits on texts of ``docs`` ``(doc_id, text)`` that ``labels`` ``(doc_id, toxic)`` marks
        1 or 0: ``SAMPLE`` of each kind at most, picked by a hash of doc_id. One task does it."""
        labels = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
        counts = {x.toxic: x["count"] for x in labels.groupBy("toxic").count().collect()}
        share = counts.get(1, 0) / max(1, sum(counts.values()))
        kinds = [labels.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE) for kind in (0, 1)]
        sample = docs.select("doc_id", "text").join(F.broadcast(kinds[0].union(kinds[1])), "doc_id")

        def fitted(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values(["doc_id", "toxic"])
            weights, bias = fit(rows.text.tolist(), (rows.toxic == 1).to_numpy(), share)
            return pd.DataFrame({"weights": [weights.astype(np.float32).tobytes()], "bias": [bias]})

        model = sample.groupBy().applyInPandas(fitted, "weights binary, bias double").first()
        weights, bias = (np.frombuffer(model.weights, np.float32), model.bias) if model else (np.zeros(1 << FEATURE_BITS, np.float32), -10.0)
        self._model = docs.sparkSession.sparkContext.broadcast((weights, bias))

    def score(self, text: Column) -> Column:
        """The score of each text; null and empty texts get that of a text without n-grams."""
        model = self._model

        @F.pandas_udf("double")
        def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            weights, bias = model.value
            for texts in batches:
                z = np.array([weights[features(x)].sum(dtype=float) for x in texts], float) + bias
                yield pd.Series(1 / (1 + np.exp(-np.clip(z, -500, 500))))

        return scores(text)
