"""Toxicity scoring trained with weak supervision.

1. Labeling functions (lexicons and regex patterns) vote on every document. If manual labels are
   available, additional lexicons are mined from the labeled documents.
2. A generative label model is fitted to the votes across the whole corpus. It estimates the
   accuracy of each labeling function and which of them are correlated.
3. A linear classifier over words and stems is trained on the label model's posteriors. It learns
   one weight per term, so scoring needs neither the labeling functions nor the label model.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillbook.llm.batches import Columns, apply_text_udf, release_memory
from fillbook.llm.columns import with_struct_fields
from fillbook.llm.label_model import LabelModel, fit_label_model
from fillbook.llm.terms import (
    LabeledTermFeatures,
    TermCounts,
    TermPositions,
    select_term_features,
    locate_terms,
)
from fillbook.llm.toxicity_voters import LabelingFunctions
from fillbook.llm.training import deduplicate_texts, sample_texts, sigmoid
from fillbook.storage.scratch import materialize

MAX_TRAINING_DOCUMENTS = 20_000
MAX_TERMS = 8192

_MINING_FOLDS = 4
_TRAINING_STEPS = 600
# A text can be abusive without matching any term, so scores are floored at about 1%.
_MIN_BIAS = -4.5
# L1 and L2 penalties on a weight and half its square, relative to the loss summed over documents.
_LINEAR_PENALTY, _SQUARE_PENALTY = 0.7, 0.02
# Sliding window size. When a longer text is scored as a whole, counts are scaled to this length.
_SHORT_TEXT_WORDS = 100
# Running sums use fixed-point arithmetic so that rounding errors don't carry over between texts.
_FIXED_POINT_UNIT = 2.0**-32


@dataclass(frozen=True)
class ToxicityModel:
    """The classifier's weights and bias, with the labeling functions and fitted label model."""

    weights: Mapping[str, float]
    bias: float
    voters: LabelingFunctions
    label_model: LabelModel


def train_toxicity_model(
    documents: DataFrame,
    labels_df: DataFrame,
    labeling_functions: LabelingFunctions = LabelingFunctions(),
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Train on ``documents`` and ``labels_df``, which has at most one 0/1 ``label`` per ``doc_id``.

    Votes are aggregated over all documents. Lexicons are mined from up to ``max_documents`` labeled
    texts, and the classifier is fitted on up to as many texts, labeled or not; duplicates count
    once. Its features are all lexicon terms plus up to ``max_terms`` others.
    ``labels_df`` may be empty. If ``documents`` is empty, the model classifies nothing as toxic.
    """
    deduplicated_df = materialize(deduplicate_texts(documents, labels_df), "originals")
    labels_df = deduplicated_df.dropna()
    labeled_df = sample_texts(documents, max_documents, among=labels_df).join(
        labels_df, "doc_id"
    )
    labeled_df = materialize(labeled_df, "labelled")
    features = select_term_features(labeled_df, max_terms)
    base_functions, labeling_functions = (
        labeling_functions,
        labeling_functions.with_mined(features, np.ones(len(features.labels), bool)),
    )

    # A lexicon overfits the documents it was mined from. To avoid label leakage, use out-of-fold
    # lexicons for those documents and the full lexicons for all others.
    remaining_df = documents.join(
        F.broadcast(labeled_df.select("doc_id")), "doc_id", "left_anti"
    )
    votes_df = remaining_df.select(
        labeling_functions.ballot().alias("ballot"), F.lit(None).alias("label")
    )
    for fold in range(_MINING_FOLDS):
        out_of_fold_functions = base_functions.with_mined(
            features, features.doc_ids % _MINING_FOLDS != fold
        )
        holdout_df = labeled_df.where(F.pmod("doc_id", F.lit(_MINING_FOLDS)) == fold)
        votes_df = votes_df.union(
            holdout_df.select(out_of_fold_functions.ballot(), "label")
        )
    label_model = _fit_label_model_from_votes(votes_df, labeling_functions)

    def compute_posterior(texts: pa.Array) -> Columns:
        return {"toxic": label_model.posterior(labeling_functions.vote(texts))}

    soft_label = apply_text_udf(compute_posterior, "toxic double")["toxic"]
    sample_df = sample_texts(documents, max_documents, among=deduplicated_df).join(
        labels_df, "doc_id", "left"
    )
    sample_df = sample_df.withColumn("label", F.coalesce("label", soft_label))
    features = select_term_features(
        materialize(sample_df, "posteriors"), max_terms, labeling_functions.terms()
    )
    weights, bias = _fit_classifier(features)
    release_memory()
    return ToxicityModel(weights, bias, labeling_functions, label_model)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` in [0, 1] that depends only on the row's full text.

    The result is the maximum of the whole-text score and the score of every 100-word window, so
    padding can't dilute an abusive passage. Null and empty texts get the minimum possible score.
    Duplicate rows and other columns are preserved.
    """
    terms = list(model.weights)
    weights = np.array([*model.weights.values()])
    bias = model.bias

    def score_texts(texts: pa.Array) -> Columns:
        term_positions = locate_terms(texts, terms)
        term_counts = term_positions.counted()
        full_text_scores = np.bincount(
            term_counts.rows,
            weights[term_counts.terms] * _compute_term_features(term_counts),
            len(texts),
        )
        return {
            "score": sigmoid(
                bias
                + np.maximum(
                    full_text_scores, _compute_max_window_score(term_positions, weights)
                )
            )
        }

    return with_struct_fields(documents, apply_text_udf(score_texts, "score double"))


def _fit_label_model_from_votes(
    votes_df: DataFrame, labeling_functions: LabelingFunctions
) -> LabelModel:
    """Fit the label model, collecting only the count of each distinct vote pattern to the driver."""
    vote_counts = votes_df.groupBy("ballot", "label").count().toArrow()
    vote_counts = vote_counts.sort_by([("ballot", "ascending"), ("label", "ascending")])
    votes = labeling_functions.unpack(vote_counts["ballot"].to_numpy())
    return fit_label_model(
        votes, vote_counts["count"].to_numpy(), vote_counts["label"].to_numpy()
    )


def _compute_term_features(term_counts: TermCounts) -> np.ndarray:
    """Return each term's feature value: the square root of its length-normalized frequency."""
    return np.sqrt(
        term_counts.counts
        / np.maximum(1, term_counts.lengths[term_counts.rows] / _SHORT_TEXT_WORDS)
    )


def _compute_max_window_score(
    term_positions: TermPositions, weights: np.ndarray
) -> np.ndarray:
    """Return each text's maximum weighted feature sum over windows of ``_SHORT_TEXT_WORDS`` words.

    As the window slides, the sum changes only when a term occurrence enters or leaves it.
    """
    # Insert gaps between texts so that no window spans two of them.
    entry_positions = term_positions.places + term_positions.rows * _SHORT_TEXT_WORDS
    event_order = np.argsort(
        np.append(entry_positions + _SHORT_TEXT_WORDS, entry_positions), kind="stable"
    )
    count_deltas = np.repeat([-1, 1], len(entry_positions))[event_order]
    rows = np.tile(term_positions.rows, 2)[event_order]
    term_ids = np.tile(term_positions.terms, 2)[event_order]

    # Each term's running count returns to zero before the next term's events begin.
    term_order = np.argsort(term_ids, kind="stable")
    term_scores = np.rint(
        weights[term_ids[term_order]]
        * np.sqrt(np.cumsum(count_deltas[term_order]))
        / _FIXED_POINT_UNIT
    )
    score_deltas = np.empty(len(count_deltas), np.int64)
    score_deltas[term_order] = np.diff(term_scores, prepend=0)
    max_scores = np.zeros(len(term_positions.lengths), np.int64)
    np.maximum.at(max_scores, rows, np.cumsum(score_deltas))
    return max_scores * _FIXED_POINT_UNIT


def _fit_classifier(features: LabeledTermFeatures) -> tuple[dict[str, float], float]:
    """Fit a logistic regression on soft labels, with sparse, non-negative weights.

    Uses accelerated projected gradient descent. Each weight's step size is the inverse of a bound
    on its curvature, so rare terms converge as fast as common ones.
    """
    n_documents = len(features.labels) + 1
    n_features = len(features.terms) + 1
    # The last feature is the bias. The last document is a synthetic empty, non-toxic example.
    rows = np.append(features.found.rows, np.arange(n_documents))
    feature_ids = np.append(features.found.terms, np.full(n_documents, n_features - 1))
    # Floor values at 1: a term counts fully in its window, so long non-toxic texts must penalize it.
    values = np.append(
        np.maximum(1, _compute_term_features(features.found)), np.ones(n_documents)
    )
    labels = np.append(features.labels, 0)
    is_term = np.arange(n_features) < n_features - 1
    curvature = (
        np.bincount(feature_ids, values * np.bincount(rows, values)[rows]) / 4
        + _SQUARE_PENALTY
    )

    weights = lookahead = np.zeros(n_features)
    for step in range(_TRAINING_STEPS):
        errors = sigmoid(np.bincount(rows, values * lookahead[feature_ids])) - labels
        gradient = np.bincount(feature_ids, values * errors[rows])
        gradient += is_term * (_LINEAR_PENALTY + _SQUARE_PENALTY * lookahead)
        new_weights = np.maximum(
            lookahead - gradient / curvature, np.where(is_term, 0, _MIN_BIAS)
        )
        weights, lookahead = new_weights, new_weights + step / (step + 3) * (
            new_weights - weights
        )
    nonzero_ids = np.flatnonzero(weights[:-1])
    return {
        features.terms[term_id]: float(weights[term_id]) for term_id in nonzero_ids
    }, float(weights[-1])
