"""Tests for quality and toxicity scores on held-out documents and the underlying estimators."""

from __future__ import annotations

import numpy as np
import pytest

from fillbook.llm import queries
from fillbook.llm.label_model import fit_label_model
from fillbook.llm.quality_classifier import (
    estimate_prior,
    minimize_risk,
    score_quality,
    train_quality_model,
)
from fillbook.llm.toxicity import score_toxicity, train_toxicity_model
from fillbook.llm.training import sample_texts
from tests.comparison import assert_rows, to_tuples
from tests.llm.corpus import collect_by_id, documents, random_prose, table, write_corpus
from tests.llm.labelled import is_held_out, labelled_texts

TEXTS, LABELS = labelled_texts(900)
SCORES = {"quality": queries.quality_scores, "toxic": queries.toxicity_scores}


@pytest.mark.parametrize(("label", "column"), [("quality", 1), ("toxic", 2)])
def test_held_out_accuracy_without_label_leakage(
    spark, tmp_path_factory, label, column
):
    flipped = [(i, 1 - q, 1 - t) if is_held_out(i) else (i, q, t) for i, q, t in LABELS]

    def compute_scores(labels: list[tuple]) -> list[tuple]:
        data_dir = write_corpus(
            tmp_path_factory.mktemp(label), table(TEXTS), labels[::2]
        )
        return sorted(to_tuples(SCORES[label](spark, data_dir)))

    baseline = compute_scores(LABELS)
    assert_rows(compute_scores(flipped), baseline)
    assert [held_out for _, held_out, _, _ in baseline] == [
        is_held_out(i) for i in range(900)
    ]
    correct = [
        predicted == LABELS[i][column]
        for i, held_out, _, predicted in baseline
        if held_out
    ]
    assert np.mean(correct) >= 0.98


@pytest.mark.parametrize(("label", "least"), [("quality", 0.95), ("toxic", 0.8)])
def test_balanced_accuracy_on_sample_documents(spark, medium_dir, label, least):
    labels = queries.read_table(spark, medium_dir, "labels")
    held_out = SCORES[label](spark, medium_dir).where("held_out").join(labels, "doc_id")
    positive_rates = dict(to_tuples(held_out.groupBy(label).avg("predicted")))
    assert (positive_rates[1] + 1 - positive_rates[0]) / 2 >= least


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = documents(spark, TEXTS * 2, ids=[*range(900)] * 2)
    first, second = (
        sorted(to_tuples(sample_texts(docs.repartition(n), 50))) for n in (1, 7)
    )
    assert first == second and len(set(first)) == 50


def test_class_prior_is_estimated_from_positive_labels_only(spark):
    docs = documents(spark, TEXTS)
    trusted_docs = docs.where(
        docs.doc_id.isin([i for i, quality, _ in LABELS[::3] if quality])
    )
    model = train_quality_model(docs, trusted_docs)
    assert model.prior == pytest.approx(0.8, abs=0.06)
    trailing_spam_text = f"{random_prose(1, 5000)} {'buy$$$ ' * 20_000}"
    texts = [random_prose(1, 25_000), trailing_spam_text, None, ""]
    clean, spam, null, empty = collect_by_id(
        score_quality(documents(spark, texts), model), "score"
    )
    assert spam < 0.1 and clean > 0.9 and null == empty


def test_class_prior_includes_documents_outside_training_sample(spark):
    docs = documents(spark, TEXTS)
    trusted_ids = [i for i, quality, _ in LABELS[::3] if quality]
    train_ids = {
        *trusted_ids,
        *(row.doc_id for row in sample_texts(docs, 300).collect()),
    }
    # Replace every text not used to fit the weights with synthetic low-quality text.
    texts = [
        text if i in train_ids else "### ".join(text.split())
        for i, text in enumerate(TEXTS)
    ]
    model = train_quality_model(
        documents(spark, texts), docs.where(docs.doc_id.isin(trusted_ids)), 300
    )
    assert model.prior == pytest.approx(
        sum(LABELS[i][1] for i in train_ids) / 900, abs=0.06
    )


@pytest.mark.parametrize("prior", [0.3, 0.6, 0.9])
def test_risk_minimization_separates_known_mixture(prior):
    rng = np.random.default_rng(0)
    is_positive = rng.random(4000) < prior
    positive = np.column_stack([rng.normal(3, 1, 1000), np.ones(1000)])
    unlabelled = np.column_stack(
        [rng.normal(np.where(is_positive, 3, -3)), np.ones(4000)]
    )
    estimated_prior = estimate_prior(positive[:, 0], unlabelled[:, 0])
    assert estimated_prior == pytest.approx(prior, abs=0.03)
    weights = minimize_risk(positive, unlabelled, estimated_prior)
    assert np.mean((unlabelled @ weights > 0) == is_positive) > 0.98


def test_toxicity_model_trains_on_built_in_lexicons_without_labels(spark):
    # Three common insults from the built-in lexicons, plus a synthetic term that is not in them.
    texts, _ = labelled_texts(1500, abuse=("idiot", "scum", "loser", "grobnak"))
    empty_labels = spark.createDataFrame([], "doc_id long, label int")
    model = train_toxicity_model(documents(spark, texts), empty_labels)
    trailing_toxic_text = f"{random_prose(1, 20_000)} {'you “IDIOT”, scum! ' * 200}"
    eval_docs = documents(
        spark,
        [
            "Such a loser, such an idiot.",
            trailing_toxic_text,
            random_prose(1, 20_000),
            None,
        ],
    )
    short_toxic, trailing_toxic, clean, null = collect_by_id(
        score_toxicity(eval_docs, model), "score"
    )
    assert min(short_toxic, trailing_toxic) > 0.5 and null <= clean < 0.1


def test_label_model_handles_correlated_labelling_functions():
    rng = np.random.default_rng(1)
    y_true = rng.random(50_000) < 0.3
    accuracies = [0.95, 0.9, 0.85, 0.85, 0.7]
    votes = [y_true ^ (rng.random(len(y_true)) > accuracy) for accuracy in accuracies]
    votes += [votes[-1] ^ (rng.random(len(y_true)) < 0.02) for _ in range(2)]
    votes = np.column_stack(votes).astype(int)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)

    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan))
    assert model.prior() == pytest.approx(0.3, abs=0.03)
    assert model.accuracies()[:5] == pytest.approx(accuracies, abs=0.03)
    assert model.correlations()[4, 5] > 0.9 and abs(model.correlations()[0, 4]) < 0.1
    model_pred = model.posterior(votes) > 0.5
    majority_pred = votes.mean(axis=1) > 0.5
    assert np.mean(model_pred == y_true) > np.mean(majority_pred == y_true) + 0.05
