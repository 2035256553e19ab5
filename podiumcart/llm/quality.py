"""Quality by positive-unlabelled learning: trusted good texts against unlabelled web text.

The features describe form, not topic: repetition, symbols, capitals, digits, word and text length.
A linear model minimises the non-negative unbiased risk of Kiryo et al. (2017): unlabelled texts
count as bad, less the share of good ones that the class prior expects among them. The prior is
estimated from how the scores of trusted and unlabelled texts are distributed. Labels of bad texts
are never used. A null or empty text is scored by its features, like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podiumcart.llm import words as w
from podiumcart.llm.repetition import measure
from podiumcart.llm.samples import fold, sample_texts

#: At most so many trusted and unlabelled texts are learned from.
TRUSTED_ROWS, UNLABELLED_ROWS = 6_000, 10_000
STEPS, RATE = 1500, 0.05
THRESHOLD = 0.3
CLASSES = np.stack([np.isin(np.arange(256), list(c)) for c in (range(65, 91), range(48, 58), b"!?", b".,;:", range(97, 123))])


def features(texts: pa.Array) -> np.ndarray:
    """A row of numbers from about 0 to 1 for each text."""
    found = measure(texts)
    data, offsets = w.flat_bytes(texts)
    words = np.maximum(found["n_words"], 1)
    size = np.maximum(np.diff(offsets), 1)
    rows = [found["n_repeat_words"] / words, found["gram_cover"], found["line_cover"],
            np.minimum(found["n_symbols"] / words, 1), np.minimum(found["word_chars"] / words / 20, 1),
            np.log1p(found["n_words"]) / 10, found["n_words"] < 20]
    for kind in CLASSES:
        count = np.append(0, np.cumsum(kind[data]))
        rows.append((count[offsets[1:]] - count[offsets[:-1]]) / size)
    return np.stack(rows, axis=1).astype(float)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class PositiveUnlabelled:
    """A linear model of whether a text is good."""

    def __init__(self, trusted: np.ndarray, unlabelled: np.ndarray) -> None:
        both = np.concatenate([trusted, unlabelled])
        self.mean, self.spread = both.mean(axis=0), both.std(axis=0) + 1e-3
        trusted, unlabelled = self.scaled(trusted), self.scaled(unlabelled)
        self.weights = self.fit(trusted, unlabelled, None)
        self.prior = self.estimate_prior(trusted @ self.weights, unlabelled @ self.weights)
        self.weights = self.fit(trusted, unlabelled, self.prior)

    def scaled(self, rows: np.ndarray) -> np.ndarray:
        return np.column_stack([np.clip((rows - self.mean) / self.spread, -8, 8), np.ones(len(rows))])

    @staticmethod
    def estimate_prior(trusted: np.ndarray, unlabelled: np.ndarray) -> float:
        """The largest share of good texts that leaves no score range with fewer unlabelled texts than that."""
        cuts = np.quantile(trusted, np.linspace(0, 0.7, 29))
        shares = [(unlabelled >= cut).mean() / (trusted >= cut).mean() for cut in cuts]
        return float(np.clip(min(shares), 0.05, 0.98))

    @staticmethod
    def fit(trusted: np.ndarray, unlabelled: np.ndarray, prior: float | None) -> np.ndarray:
        """Gradient descent on the risk; without a prior, on telling the two samples apart."""
        weights = np.zeros(trusted.shape[1])
        step, square = np.zeros_like(weights), np.zeros_like(weights)
        for t in range(1, STEPS + 1):
            good, mixed = sigmoid(trusted @ weights), sigmoid(unlabelled @ weights)
            as_good = (good - 1) @ trusted / len(trusted)
            as_bad = mixed @ unlabelled / len(unlabelled)
            if prior is None:
                slope = as_good + as_bad
            else:
                less = prior * good @ trusted / len(trusted)
                risk = -np.log(1 - mixed + 1e-12).mean() + prior * np.log(1 - good + 1e-12).mean()
                # A negative risk of the bad class means overfitting; the step then goes back up.
                slope = prior * as_good + as_bad - less if risk >= 0 else less - as_bad
            slope = slope + 1e-3 * weights
            step, square = 0.9 * step + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
            weights = weights - RATE * (step / (1 - 0.9 ** t)) / (np.sqrt(square / (1 - 0.999 ** t)) + 1e-8)
        return weights

    def score(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(self.scaled(features(texts)) @ self.weights)


def text_quality(docs: DataFrame, labels: DataFrame, learn: Column) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``score`` and ``predicted``.

    ``labels`` has ``doc_id`` and ``quality``; only rows for which ``learn`` holds are learned from.
    Without trusted texts every text gets 0.5.
    """
    trusted, unlabelled = (np.concatenate([features(part.column("text")) for part in w.slices(
        pa.table({"text": texts}).to_batches())] or [np.zeros((0, 12))]) for texts in (
        sample_texts(docs, labels.where(learn & (F.col("quality") == 1)), TRUSTED_ROWS),
        sample_texts(docs, docs.where(learn), UNLABELLED_ROWS)))
    model = PositiveUnlabelled(trusted, unlabelled) if len(trusted) and len(unlabelled) else None

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in w.slices(batches):
            score = model.score(part.column("text")) if model else np.full(part.num_rows, 0.5)
            yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "score": score})

    return (docs.select("doc_id", "text").mapInArrow(rate, "doc_id long, score double")
            .select("doc_id", (~learn).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")))


def text_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every document of ``documents``; one document in five is held out of learning."""
    return text_quality(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"),
                        fold() != 0)
