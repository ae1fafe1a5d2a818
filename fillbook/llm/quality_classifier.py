"""Document quality scoring with positive-unlabeled (PU) learning.

The model is trained on trusted documents (positives) and unlabeled web text, which mixes positives
and negatives. Given the class prior, the negative risk is the risk on the unlabeled data minus the
positives' contribution. Training minimizes that estimate while keeping it non-negative (Kiryo et
al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017). Features and scores are
DataFrame expressions over the full text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillbook.functions.columns import let
from fillbook.llm.columns import (
    extract_matches,
    drop_leading_elements,
    sanitized_text,
    split_into_words,
)
from fillbook.llm.training import probability, sample_texts, sigmoid
from fillbook.storage.scratch import materialize

MAX_TRAINING_DOCUMENTS = 20_000

# Regex character classes for the character-ratio features.
_CHARACTER_CLASSES = {
    "capitals": r"\p{Lu}",
    "digits": "0-9",
    "symbols": r"#*$%&|<>=+~^_{}\[\]\\",
    "exclamations": "!?",
    "stops": ".,;:",
}
FEATURES = (
    *_CHARACTER_CLASSES,
    "lone_symbols",
    "stuttered_words",
    "repeated_word_pairs",
    "repeated_lines",
)

# Smooth the denominators so that a single capital or repetition doesn't penalize a very short text.
_EXTRA_CHARACTERS, _EXTRA_ITEMS = 20, 4
_STEPS, _STEP_SIZE, _WEIGHT_DECAY = 400, 0.1, 1e-4
# Beyond this precision, floating-point sums depend on summation order.
_DECIMALS = 9


@dataclass(frozen=True)
class QualityModel:
    """A linear model over :data:`FEATURES`, with the positive class prior used to train it."""

    weights: tuple[float, ...]
    bias: float
    prior: float


def train_quality_model(
    documents: DataFrame,
    trusted: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
) -> QualityModel:
    """Train with the ``doc_id`` values in ``trusted`` as positives and ``documents`` as unlabeled.

    Feature means and standard deviations, and the unlabeled score distribution used to estimate the
    prior, are computed over all rows. Weights are fitted on up to ``max_documents`` from each set,
    and only their features are collected to the driver. Rows with a null ID are not sampled. If
    there are no trusted documents, the returned model scores every text 0.5.
    """
    positive = _collect_feature_matrix(
        sample_texts(documents, max_documents, among=trusted)
    )
    if not len(positive):
        return QualityModel((0.0,) * len(FEATURES), bias=0.0, prior=0.5)
    unlabeled = _collect_feature_matrix(sample_texts(documents, max_documents))
    features_df = documents.select(
        extract_text_features(sanitized_text()).alias("features")
    )
    features_df = materialize(features_df, "quality-features")

    mean, stddev = _compute_feature_stats(features_df)
    scale = stddev + 0.01
    positive, unlabeled = (
        np.column_stack([(matrix - mean) / scale, np.ones(len(matrix))])
        for matrix in (positive, unlabeled)
    )
    # A prior of 0.5 is too low for most corpora, but any prior ranks the documents well enough.
    initial_weights = minimize_risk(positive, unlabeled, prior=0.5)
    coefficients = initial_weights[:-1] / scale
    positive_scores = positive @ initial_weights
    initial_score = _compute_logit(
        F.col("features"),
        coefficients.tolist(),
        float(initial_weights[-1] - coefficients @ mean),
    )
    prior = estimate_prior(
        positive_scores,
        *_compute_score_histogram(features_df, initial_score, _cuts(positive_scores)),
    )
    *weights, bias = minimize_risk(positive, unlabeled, prior)
    unscaled_weights = np.array(weights) / scale
    return QualityModel(
        tuple(unscaled_weights.tolist()), float(bias - unscaled_weights @ mean), prior
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column between 0 and 1, computed solely from each document's full text.

    The features measure defects, so null or empty text scores high; length is checked by the
    quality rules instead. Duplicate rows and other columns are preserved.
    """
    logit = _compute_logit(
        extract_text_features(sanitized_text()), list(model.weights), model.bias
    )
    return documents.withColumn("score", probability(logit))


def extract_text_features(text: Column) -> Column:
    """Return the :data:`FEATURES` values as an array of length-normalized ratios."""

    def character_ratio(char_class: str) -> Column:
        count = F.length(F.concat_ws("", extract_matches(text, f"[{char_class}]+")))
        return count / (F.length(text) + _EXTRA_CHARACTERS)

    def smoothed_ratio(count: Column, items: Column) -> Column:
        return count / (F.size(items) + _EXTRA_ITEMS)

    def duplicate_ratio(items: Column) -> Column:
        return smoothed_ratio(F.size(items) - F.size(F.array_distinct(items)), items)

    def build_features(words: Column) -> Column:
        adjacent_repeats = F.zip_with(
            words,
            drop_leading_elements(words),
            lambda word, next_word: word == next_word,
        )
        bigram_hashes = F.zip_with(
            words,
            drop_leading_elements(words),
            lambda word, next_word: F.xxhash64(word, next_word),
        )
        return F.array(
            *map(character_ratio, _CHARACTER_CLASSES.values()),
            smoothed_ratio(F.regexp_count(text, F.lit(r" \p{Punct}++(?= )")), words),
            smoothed_ratio(
                F.size(F.filter(adjacent_repeats, lambda is_repeat: is_repeat)), words
            ),
            let(bigram_hashes, duplicate_ratio),
            let(F.array_remove(F.split(text, "\n"), ""), duplicate_ratio),
        )

    return let(split_into_words(text), build_features)


def estimate_prior(
    positive_scores: np.ndarray,
    unlabeled_scores: np.ndarray,
    counts: np.ndarray | None = None,
) -> float:
    """Estimate the fraction of positives in the unlabeled data, optionally weighted by ``counts``.

    At a score threshold that no negative reaches, the ratio of the unlabeled pass rate to the
    positive pass rate equals the prior; at other thresholds it is larger. The threshold with the
    lowest upper confidence bound is therefore used (Garg et al., "Mixture Proportion Estimation and
    PU Learning", 2021). One standard error is then subtracted: overestimating the prior causes
    false positives, while slightly underestimating it only makes the scores less well separated.
    """
    counts = np.ones(len(unlabeled_scores)) if counts is None else counts
    thresholds = _cuts(positive_scores)[:, None]
    num_unlabeled = counts.sum()
    positive_rate = (positive_scores >= thresholds).mean(axis=1)
    unlabeled_rate = (unlabeled_scores >= thresholds) @ counts / num_unlabeled
    error_margin = 1 / np.sqrt(len(positive_scores)) + 1 / np.sqrt(num_unlabeled)
    best_index = np.argmin((unlabeled_rate + error_margin) / positive_rate)
    variance = positive_rate * (1 - positive_rate) / len(positive_scores)
    variance += unlabeled_rate * (1 - unlabeled_rate) / num_unlabeled
    return float(
        np.clip(
            (unlabeled_rate[best_index] - np.sqrt(variance[best_index]))
            / positive_rate[best_index],
            0.01,
            0.99,
        )
    )


def minimize_risk(
    positive: np.ndarray, unlabeled: np.ndarray, prior: float
) -> np.ndarray:
    """Return the weights that minimize the non-negative PU risk with logistic loss, using Adam.

    The risk is ``prior * L+(positive) + max(0, L-(unlabeled) - prior * L-(positive))``. When the
    unclipped second term is negative, the model is overfitting, so the step increases it instead.
    """
    weights = np.zeros(positive.shape[1])
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, _STEPS + 1):
        positive_logits = positive @ weights
        unlabeled_logits = unlabeled @ weights
        negative_risk = (
            np.logaddexp(0, unlabeled_logits).mean()
            - prior * np.logaddexp(0, positive_logits).mean()
        )
        negative_grad = sigmoid(unlabeled_logits) @ unlabeled / len(unlabeled_logits)
        negative_grad -= (
            prior * sigmoid(positive_logits) @ positive / len(positive_logits)
        )
        positive_grad = (
            -prior * sigmoid(-positive_logits) @ positive / len(positive_logits)
        )
        grad = positive_grad + negative_grad if negative_risk >= 0 else -negative_grad
        grad += _WEIGHT_DECAY * weights

        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights -= _STEP_SIZE * (1 - step / _STEPS) * direction
    return weights


def _compute_logit(features: Column, weights: list[float], bias: float) -> Column:
    terms = F.zip_with(features, F.lit(weights), lambda x, w: x * w)
    return F.aggregate(terms, F.lit(bias), lambda acc, term: acc + term)


def _cuts(positive_scores: np.ndarray) -> np.ndarray:
    return np.quantile(positive_scores, np.linspace(0, 0.9, 91), method="lower")


def _compute_feature_stats(features_df: DataFrame) -> np.ndarray:
    """Return the mean and population standard deviation of each feature over all rows."""
    feature_cols = [F.col("features")[i] for i in range(len(FEATURES))]
    stats_df = features_df.agg(
        *(F.array(*map(agg_func, feature_cols)) for agg_func in (F.avg, F.stddev_pop))
    )
    return np.round(list(stats_df.first()), _DECIMALS)


def _compute_score_histogram(
    features_df: DataFrame, score: Column, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Bin scores by ascending ``thresholds`` and return the bins' lower edges and row counts."""
    edges = F.lit((thresholds - 10.0**-_DECIMALS).tolist())
    bin_index = let(
        score, lambda value: F.size(F.filter(edges, lambda edge: value >= edge))
    )
    histogram = (
        features_df.select(bin_index.alias("reached"))
        .groupBy("reached")
        .count()
        .toArrow()
    )
    return (
        np.append(-np.inf, thresholds)[histogram["reached"].to_numpy()],
        histogram["count"].to_numpy(),
    )


def _collect_feature_matrix(sample_df: DataFrame) -> np.ndarray:
    table = sample_df.select(
        "doc_id", extract_text_features(F.col("text")).alias("features")
    ).toArrow()
    values = table.sort_by("doc_id")["features"].combine_chunks().flatten()
    return values.to_numpy().reshape(-1, len(FEATURES))
