"""Document quality scoring with regularised quadratic discriminant analysis (Friedman, 1989).

Each class is a Gaussian over a few transformed statistics of the whole text. Its covariance is
shrunk towards the pooled covariance and then towards the identity. Moments are aggregated over all
labelled rows, so there is no sampling and only two small matrices are collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, avg, col

from tallywalk.llm.arrays import (
    TokenizedTexts,
    to_list_array,
    byte_mask,
    run_start_mask,
    iter_text_chunks,
)
from tallywalk.llm.corpus import select_document_texts
from tallywalk.workspace import ship_library_to_workers

CHARACTER_CLASSES = {
    "capitals": r"[A-Z]",
    "digits": r"[0-9]",
    "punctuation": r"[.,;:?'\"()-]",
    "symbols": r"[!#$%&*+/<=>@\[\\\]^_`{|}~]",
}
STATISTICS = (
    "words",
    "word_length",
    *CHARACTER_CLASSES,
    "short_words",
    "repeated_words",
    "repeated_phrases",
)
PHRASE_WORDS = 4
SHORT_WORD_BYTES = 3
# Smooth the ratios by adding this many words to each denominator, so one unusual word does not skew a short text.
PADDING_WORDS = 10
PADDING_BYTES = 6 * PADDING_WORDS


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(offsets) - 1)
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.int64)
    return sums


def _count_repeated_ngrams(words: TokenizedTexts, ngram_size: int) -> np.ndarray:
    """Count the n-grams in each text that duplicate an earlier one in the same text."""
    starts, ngram_counts = words.windows(ngram_size)
    text_indices = np.repeat(
        np.arange(len(ngram_counts), dtype=np.uint64), ngram_counts
    )
    keys = np.sort(
        text_indices << np.uint64(44)
        | words.span_hashes(starts, ngram_size) >> np.uint64(20)
    )
    return np.bincount(
        text_indices[~run_start_mask(keys)].astype(np.int64),
        minlength=len(ngram_counts),
    )


def _compute_chunk_statistics(texts: pa.Array) -> np.ndarray:
    words = TokenizedTexts.of(texts)
    lengths = words.ends - words.starts
    n_bytes = np.diff(words.offsets) + PADDING_BYTES
    n_words = words.counts + PADDING_WORDS
    ratios = [
        _segment_sums(byte_mask(words.data, pattern), words.offsets) / n_bytes
        for pattern in CHARACTER_CLASSES.values()
    ]
    counts = [
        _segment_sums(lengths <= SHORT_WORD_BYTES, words.bounds),
        _count_repeated_ngrams(words, 1),
        _count_repeated_ngrams(words, PHRASE_WORDS),
    ]
    ratios += [count / n_words for count in counts]
    return np.column_stack(
        [np.log(n_words), np.log(n_bytes / n_words), *np.arcsin(np.sqrt(ratios))]
    )


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text: log-transformed sizes and variance-stabilised ratios."""
    chunks = [
        _compute_chunk_statistics(chunk["text"])
        for chunk in iter_text_chunks([pa.record_batch({"text": texts})])
    ]
    return np.vstack([np.empty((0, len(STATISTICS))), *chunks])


@dataclass(frozen=True)
class Gaussian:
    """The distribution of one class, with the inverse of its covariance's Cholesky factor cached as ``whitener``."""

    mean: np.ndarray
    whitener: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> Gaussian:
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self, points: np.ndarray) -> np.ndarray:
        """Return the log density of each point, up to an additive constant shared by all classes."""
        mahalanobis = np.square((points - self.mean) @ self.whitener.T).sum(axis=1)
        return np.log(np.diag(self.whitener)).sum() - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """A binary classifier of good versus poor documents. If both Gaussians are equal, every score is the prior."""

    poor: Gaussian
    good: Gaussian
    log_odds: float

    def probabilities(self, statistics: np.ndarray) -> np.ndarray:
        log_odds = (
            self.log_odds
            + self.good.log_density(statistics)
            - self.poor.log_density(statistics)
        )
        return np.exp(-np.logaddexp(0, -log_odds))

    def _score(self) -> Column:
        score_udf = arrow_udf(
            lambda texts: pa.array(self.probabilities(compute_text_statistics(texts))),
            "double",
        )
        return score_udf(col("text").cast("string"))

    def score(self, docs: DataFrame, cutoff: float = 0.3) -> DataFrame:
        """Add ``score``, the probability that a document is good, and ``predicted``, 1 if ``score >= cutoff``.

        Only ``text`` is read, and null is treated as empty. Rows with null or duplicate ids are scored
        too. No shuffle is needed. Existing ``score`` and ``predicted`` columns are overwritten.
        """
        scored = ship_library_to_workers(docs).withColumn("score", self._score())
        return scored.withColumn("predicted", (col("score") >= cutoff).cast("int"))

    def keep_good(self, docs: DataFrame, cutoff: float = 0.3) -> DataFrame:
        """Return the rows that score at least ``cutoff``, unchanged."""
        return ship_library_to_workers(docs).filter(self._score() >= cutoff)


def _compute_class_moments(
    docs: DataFrame, labels: DataFrame
) -> dict[int, tuple[int, np.ndarray, np.ndarray]]:
    """Return the count, mean and covariance of the text statistics for each label present."""
    n_features = len(STATISTICS)

    def extract_features(texts: pa.Array) -> pa.Array:
        return to_list_array(
            compute_text_statistics(texts).ravel(),
            np.arange(len(texts) + 1) * n_features,
        )

    features = ship_library_to_workers(select_document_texts(docs)).select(
        "doc_id", arrow_udf(extract_features, "array<double>")("text").alias("x")
    )
    valid_labels = (
        labels.select("doc_id", col("label").cast("int"))
        .filter(col("label").isin(0, 1))
        .distinct()
    )
    x = col("x")
    pairs = list(combinations_with_replacement(range(n_features), 2))
    aggregates = (
        features.join(valid_labels, "doc_id")
        .groupBy("label")
        .agg(
            F.count("*"),
            array(*(avg(x[i]) for i in range(n_features))),
            array(*(avg(x[i] * x[j]) for i, j in pairs)),
        )
    )
    moments = {}
    for label, count, mean, products in aggregates.collect():
        second_moments = np.zeros((n_features, n_features))
        second_moments[np.triu_indices(n_features)] = products
        moments[label] = (
            count,
            np.array(mean),
            second_moments + np.triu(second_moments, 1).T - np.outer(mean, mean),
        )
    return moments


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, pooling: float = 0.5, ridge: float = 0.2
) -> QualityModel:
    """Fit the model on the documents that have a ``label`` of 0 (poor) or 1 (good) in ``labels``.

    ``pooling`` is the weight of the pooled covariance in each class covariance, and ``ridge`` is the
    weight of the identity on standardised statistics. Null and other labels are ignored, and duplicate
    labels count once. A document with both labels is an example of both classes. If either class has
    no examples, every text scores the smoothed proportion of good documents.
    """
    moments = _compute_class_moments(docs, labels)
    n_poor, n_good = (moments[label][0] if label in moments else 0 for label in (0, 1))
    log_odds = float(np.log((n_good + 1) / (n_poor + 1)))
    n_features = len(STATISTICS)
    if not (n_poor and n_good):
        standard_normal = Gaussian.of(np.zeros(n_features), np.eye(n_features))
        return QualityModel(standard_normal, standard_normal, log_odds)
    pooled = (n_poor * moments[0][2] + n_good * moments[1][2]) / (n_poor + n_good)
    variances = np.diag(np.maximum(np.diag(pooled), 1e-6))

    def fit_regularized_gaussian(label: int) -> Gaussian:
        _, mean, covariance = moments[label]
        return Gaussian.of(
            mean,
            (1 - ridge) * ((1 - pooling) * covariance + pooling * pooled)
            + ridge * variances,
        )

    return QualityModel(
        fit_regularized_gaussian(0), fit_regularized_gaussian(1), log_odds
    )
