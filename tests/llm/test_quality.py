from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg

from tallywalk.llm.quality import (
    CHARACTER_CLASSES,
    STATISTICS,
    Gaussian,
    fit_quality_model,
    compute_text_statistics,
)
from tallywalk.llm.queries import quality_scores, train_quality_model
from tallywalk.sources.tables import read_table
from tests.helpers import assert_same_rows, frame, collect_rows, sample_dir, write_table
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_words,
    load_sample_documents,
    split_on_whitespace,
)

LABEL_SCHEMA = "doc_id bigint, label int"


def make_labelled_documents():
    """Return documents and labels: synthetic prose is labelled good, and all-caps or repetitive text poor."""
    good = [" ".join(generate_words(seed, 40 + seed)) for seed in range(30)]
    poor = [text.upper().replace(" ", "!! ") for text in good[:10]] + [
        "buy now " * (20 + n) for n in range(10)
    ]
    return list(enumerate(good + poor)), [
        (doc_id, int(doc_id < 30)) for doc_id in range(50)
    ]


def test_predicts_held_out_labels(spark):
    data_dir = sample_dir("sf0.1")
    held_out_df = (
        quality_scores(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    positive_rates = dict(
        held_out_df.groupBy("quality").agg(avg("predicted")).collect()
    )
    assert positive_rates[1] > 0.97 and positive_rates[0] < 0.25


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows, labels = make_labelled_documents()
    docs, model_params = documents(spark, rows), []
    held_out_ids = {
        row[0]
        for row in collect_rows(docs.filter("crc32(cast(doc_id AS string)) % 5 = 0"))
    }
    for name, flipped_ids in (("true", set()), ("flipped", held_out_ids)):
        label_rows = [
            (doc_id, label ^ (doc_id in flipped_ids)) for doc_id, label in labels
        ]
        write_table(
            tmp_path / name / "labels.parquet", label_rows, "doc_id bigint, quality int"
        )
        model = train_quality_model(spark, docs, str(tmp_path / name))
        model_params.append([model.log_odds, *model.good.mean, *model.poor.mean])
    assert held_out_ids and model_params[0] == pytest.approx(model_params[1])


def test_scores_every_row_and_preserves_columns(spark):
    rows, labels = make_labelled_documents()
    noisy_labels = [*labels, labels[0], (1, None), (None, 1), (2, 7), (777, 0)]
    docs = documents(spark, rows + make_edge_case_documents())
    model = fit_quality_model(docs, frame(spark, noisy_labels, LABEL_SCHEMA))
    scored = model.score(docs).collect()
    assert len(scored) == docs.count() and all(
        0 <= row["score"] <= 1 and row["a.b"] == "a.b" for row in scored
    )
    assert (
        sorted(
            (row["doc_id"], row["predicted"])
            for row in scored
            if row["doc_id"] in range(50)
        )
        == labels
    )
    assert model.keep_good(docs).count() == sum(row["predicted"] for row in scored)


@pytest.mark.parametrize(("labels", "prior"), [([], 1 / 2), ([(0, 1), (1, 1)], 3 / 4)])
def test_score_falls_back_to_prior_when_a_class_is_missing(spark, labels, prior):
    docs = documents(spark, [(0, "a"), (1, None)])
    scores = (
        fit_quality_model(docs, frame(spark, labels, LABEL_SCHEMA))
        .score(docs)
        .select("score")
    )
    assert collect_rows(scores) == [(pytest.approx(prior),)] * 2


def test_log_density_from_cached_factor_matches_direct_formula():
    rng = np.random.default_rng(0)
    covariance = np.cov(rng.normal(size=(4, 9)))
    points = rng.normal(size=(5, 4))
    distances = np.einsum(
        "ij,jk,ik->i", points - 1, np.linalg.inv(covariance), points - 1
    )
    expected = -(distances + np.linalg.slogdet(covariance)[1]) / 2
    assert Gaussian.of(np.ones(4), covariance).log_density(points) == pytest.approx(
        expected
    )


def test_statistics_use_full_text_and_are_independent_of_batch():
    text = " ".join(generate_words(0, 400_000))
    batch_stats = compute_text_statistics(pa.array([text, None, text + " ###", ""]))
    assert batch_stats.shape == (4, len(STATISTICS)) and np.isfinite(batch_stats).all()
    assert (batch_stats[1] == batch_stats[3]).all() and (
        batch_stats[0] != batch_stats[2]
    ).any()
    assert (compute_text_statistics(pa.array([text])) == batch_stats[0]).all()


def compute_expected_statistics(text):
    data = text.encode()
    words = [word.encode() for word in split_on_whitespace(text)]
    n_bytes = len(data) + 60
    n_words = len(words) + 10
    ngrams = list(zip(words, words[1:], words[2:], words[3:]))
    ratios = [
        len(re.findall(pattern, text)) / n_bytes
        for pattern in CHARACTER_CLASSES.values()
    ]
    counts = [
        sum(len(word) <= 3 for word in words),
        len(words) - len(set(words)),
        len(ngrams) - len(set(ngrams)),
    ]
    ratios += [count / n_words for count in counts]
    return [np.log(n_words), np.log(n_bytes / n_words), *np.arcsin(np.sqrt(ratios))]


def test_scores_match_reference_discriminant_analysis(spark):
    rows = load_sample_documents()
    features = {doc_id: compute_expected_statistics(text) for doc_id, text in rows}
    labels = [(doc_id, int(len(text) % 3 > 0)) for doc_id, text in rows]
    labels.append((labels[0][0], 1 - labels[0][1]))
    class_samples = [
        np.array([features[doc_id] for doc_id, label in labels if label == class_label])
        for class_label in (0, 1)
    ]
    pooled_covariance = sum(
        len(samples) * np.cov(samples.T, bias=True) for samples in class_samples
    ) / len(labels)

    def log_posterior(samples):
        covariance = 0.8 * (
            np.cov(samples.T, bias=True) + pooled_covariance
        ) / 2 + 0.2 * np.diag(np.diag(pooled_covariance))
        centred = np.array(list(features.values())) - samples.mean(axis=0)
        distances = np.einsum(
            "ij,jk,ik->i", centred, np.linalg.inv(covariance), centred
        )
        return (
            np.log(len(samples) + 1)
            - (distances + np.linalg.slogdet(covariance)[1]) / 2
        )

    log_poor, log_good = map(log_posterior, class_samples)
    docs = documents(spark, rows)
    scores = (
        fit_quality_model(docs, frame(spark, labels, LABEL_SCHEMA))
        .score(docs)
        .select("doc_id", "score")
    )
    assert_same_rows(
        scores,
        zip(features, np.exp(log_good - np.logaddexp(log_poor, log_good)).tolist()),
    )


def test_score_cutoff_is_inclusive(spark):
    docs = documents(spark, [(0, "a")])
    model = fit_quality_model(docs, frame(spark, [], LABEL_SCHEMA))
    [(score,)] = collect_rows(model.score(docs).select("score"))
    assert [
        model.score(docs, cutoff).first()["predicted"]
        for cutoff in (score, np.nextafter(score, 1))
    ] == [1, 0]
