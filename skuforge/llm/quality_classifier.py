"""A quality classifier learned from trusted good texts and unlabelled web text.

Bad texts are never labelled as such during learning. With an estimate of the share of good
texts in the web (the class prior), the risk on bad texts follows from the unlabelled texts minus
the good ones among them. That difference can go below zero when a model overfits, so it is held
at zero (the non-negative risk estimator) and the gradient is turned there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from skuforge.llm.text_stats import COUNTS

MAX_EXAMPLES = 20_000
HIDDEN = 12
EPOCHS = 600


def features(stats: pd.DataFrame) -> np.ndarray:
    """Shares and lengths that describe how a text is written, one row per text."""
    c = {name: stats[name].to_numpy(float) for name in COUNTS}
    words, chars = np.maximum(c["n_words"], 1), np.maximum(c["word_chars"], 1)
    letters = np.maximum(c["n_upper"] + c["n_lower"], 1)
    return np.column_stack(
        [
            np.log1p(c["n_words"]),
            c["word_chars"] / words,
            np.sqrt(c["n_symbols"] / chars),
            c["n_dup_lines"] / np.maximum(c["n_lines"], 1),
            np.sqrt(c["n_repeat_words"] / words),
            c["n_distinct_words"] / words,
            c["n_upper"] / letters,
            np.sqrt(c["n_digits"] / chars),
            np.minimum(c["n_marks"] / words, 2),
            np.log1p(c["n_words"] / np.maximum(c["n_lines"], 1)),
        ]
    )


@dataclass
class QualityModel:
    """A small network over standardised features; ``score`` is near the chance of a good text."""

    mean: np.ndarray
    scale: np.ndarray
    inner: np.ndarray
    outer: np.ndarray

    def _hidden(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.scale, -5, 5)
        return np.column_stack([np.tanh(np.column_stack([z, np.ones(len(z))]) @ self.inner), z, np.ones(len(z))])

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._hidden(x) @ self.outer, -30, 30)))


def train(positive: np.ndarray, unlabelled: np.ndarray, prior: float, seed: int = 7) -> QualityModel:
    """Minimise the non-negative positive-unlabelled risk with logistic loss.

    Without positives or unlabelled texts there is nothing to learn from; every text then scores
    the prior.
    """
    width = positive.shape[1]
    rng = np.random.default_rng(seed)
    model = QualityModel(
        np.zeros(width), np.ones(width), rng.normal(0, 0.3, (width + 1, HIDDEN)), np.zeros(HIDDEN + width + 1)
    )
    prior = min(max(prior, 0.01), 0.99)
    model.outer[-1] = np.log(prior / (1 - prior))
    if not len(positive) or not len(unlabelled):
        return model
    model.mean = unlabelled.mean(0)
    model.scale = unlabelled.std(0) + 1e-3
    first = {"inner": 0.0, "outer": 0.0}
    second = {"inner": 0.0, "outer": 0.0}
    x = np.vstack([positive, unlabelled])
    is_positive = np.arange(len(x)) < len(positive)
    z = np.column_stack([np.clip((x - model.mean) / model.scale, -5, 5), np.ones(len(x))])
    for epoch in range(1, EPOCHS + 1):
        hidden = model._hidden(x)
        margin = np.clip(hidden @ model.outer, -30, 30)
        chance = 1 / (1 + np.exp(-margin))
        as_bad = np.logaddexp(0, margin)
        bad_risk = as_bad[~is_positive].mean() - prior * as_bad[is_positive].mean()
        # Derivatives by margin: log loss as good is chance - 1, as bad is chance.
        slope_bad = np.where(is_positive, -prior * chance / len(positive), chance / len(unlabelled))
        if bad_risk >= 0:
            slope = slope_bad + np.where(is_positive, prior * (chance - 1) / len(positive), 0)
        else:
            slope = -slope_bad
        grads = {"outer": hidden.T @ slope + 1e-4 * model.outer}
        back = np.outer(slope, model.outer[:HIDDEN]) * (1 - hidden[:, :HIDDEN] ** 2)
        grads["inner"] = z.T @ back + 1e-4 * model.inner
        for name, grad in grads.items():
            first[name] = 0.9 * first[name] + 0.1 * grad
            second[name] = 0.99 * second[name] + 0.01 * grad**2
            step = first[name] / (1 - 0.9**epoch) / (np.sqrt(second[name] / (1 - 0.99**epoch)) + 1e-8)
            setattr(model, name, getattr(model, name) - 0.02 * step)
    return model


def _share(rows: int, wanted: int) -> int:
    """Parts in a million of ``rows`` that give about ``wanted`` rows."""
    return min(1_000_000, int(1_000_000 * wanted / max(rows, 1)) + 1)


def _sampled(df: DataFrame, rows: int, wanted: int) -> DataFrame:
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1_000_000)) < _share(rows, wanted))


def learn_quality(stats: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> QualityModel:
    """Train on about ``max_examples`` trusted good texts and as many unlabelled ones.

    ``stats`` has the counts of the texts to learn from and ``labels`` their ``quality``. Both
    samples are drawn by a hash of the id, so a rerun draws the same rows. The class prior is the
    share of good texts among all labelled ones.
    """
    marked = stats.join(labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality"), "doc_id")
    known, good = marked.agg(F.count("*"), F.coalesce(F.sum("quality"), F.lit(0))).first()
    positives = _sampled(marked.where("quality = 1"), good, max_examples).select(*COUNTS).toPandas()
    web = _sampled(stats, stats.count(), max_examples).select(*COUNTS).toPandas()
    return train(features(positives), features(web), good / known if known else 0.5)


def score_quality(stats: DataFrame, model: QualityModel) -> DataFrame:
    """``stats`` with ``score`` (0 to 1, higher for good texts); every row gets one."""

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(score=model.score(features(frame)))

    kept = stats.drop("score")
    return kept.mapInPandas(score, StructType([*kept.schema.fields, StructField("score", DoubleType())]))
