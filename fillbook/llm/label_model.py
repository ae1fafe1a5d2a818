"""A generative model that combines votes from noisy, correlated voters into probabilistic labels.

Given the latent label, each vote may depend on one other vote. These dependencies form the tree
that explains the most correlation (Chow and Liu, 1968), so redundant voters are not counted as
independent evidence. The tree and probabilities are fitted by expectation-maximisation on the
counts of distinct vote patterns, regardless of the number of documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from fillbook.llm.training import sigmoid

_EM_ITERATIONS = 50
# Pseudocount added to every pair of votes to avoid zero probabilities. It is split by class prior;
# otherwise a voter that never fires would count as evidence for the majority class.
_SMOOTHING = 0.5
# Cap on the total weight of unlabelled rows: a base row count plus an amount per labelled row.
_UNLABELLED_ROWS, _UNLABELLED_PER_LABEL = 400, 0.1


@dataclass(frozen=True)
class LabelModel:
    """The fitted joint distribution of the label and the votes.

    Attributes:
        joint: At ``[y, i, j, a, b]``, the probability that the label is ``y``, voter ``i`` votes
            ``a`` and voter ``j`` votes ``b``.
        parents: The index of each voter's parent in the dependency tree. A root is its own parent.
    """

    joint: np.ndarray
    parents: np.ndarray

    def prior(self) -> float:
        """Return the prior probability of the positive class."""
        return float(self.joint[1, 0, 0].sum())

    def firing_rates(self) -> np.ndarray:
        """Return each voter's false positive rate (row 0) and true positive rate (row 1)."""
        marginal = self.joint[:, :, 0].sum(axis=-1)
        return marginal[..., 1] / marginal.sum(axis=-1)

    def accuracies(self) -> np.ndarray:
        """Return the probability that each voter agrees with the label."""
        false_positive_rates, recalls = self.firing_rates()
        return self.prior() * recalls + (1 - self.prior()) * (1 - false_positive_rates)

    def correlations(self) -> np.ndarray:
        """Return the pairwise correlations between voters, conditional on the label."""
        class_priors = np.array([1 - self.prior(), self.prior()])
        rates = self.firing_rates()
        covariance = (
            self.joint[..., 1, 1].sum(axis=0) - (class_priors * rates.T) @ rates
        )
        std = np.sqrt(class_priors @ (rates * (1 - rates)))
        return covariance / np.outer(std, std)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of a positive label for each row of 0/1 votes."""
        class_priors = self.joint[:, 0, 0].sum(axis=(1, 2))[:, None]
        log_joint = np.log(class_priors) + np.zeros(len(votes))
        for voter, parent in enumerate(self.parents):
            pair_probs = self.joint[:, voter, parent]
            if voter == parent:
                log_joint += np.log(pair_probs.sum(axis=2) / class_priors)[
                    :, votes[:, voter]
                ]
            else:
                conditional_probs = pair_probs / pair_probs.sum(axis=1, keepdims=True)
                log_joint += np.log(conditional_probs)[
                    :, votes[:, voter], votes[:, parent]
                ]
        return sigmoid(log_joint[1] - log_joint[0])


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit a label model to vote patterns weighted by their ``counts``.

    ``labels`` is 0 or 1 for labelled rows, which anchor the meaning of the classes, and NaN for
    unlabelled rows.

    Unlabelled rows are downweighted so that they never dominate the labelled ones. In large numbers
    they would bias the classes towards whichever split the tree fits best (Nigam et al., 2000).

    With no labels, the tree could explain away the agreement that identifies the positives. Each
    dependency is then penalised for its two parameters by the Bayesian information criterion.
    """
    is_labelled = ~np.isnan(labels)
    max_unlabelled_weight = (
        _UNLABELLED_ROWS + _UNLABELLED_PER_LABEL * counts[is_labelled].sum()
    )
    counts = np.where(
        is_labelled,
        counts,
        counts
        * max_unlabelled_weight
        / max(max_unlabelled_weight, counts[~is_labelled].sum()),
    )
    posteriors, edge_penalty = _initialize_posteriors(votes, counts), -np.inf
    if not is_labelled.any():
        # Soft assignments mix the classes, making all accurate voters look conditionally dependent.
        posteriors, edge_penalty = posteriors.round(), np.log1p(counts.sum()) / max(
            counts.sum(), 1
        )
    one_hot_votes = np.stack([1 - votes, votes], axis=2).reshape(
        len(votes), 2 * votes.shape[1]
    )
    for _ in range(_EM_ITERATIONS):
        posteriors = np.where(is_labelled, labels, posteriors)
        expected_counts = np.stack(
            [
                (one_hot_votes.T * counts * class_probs) @ one_hot_votes
                for class_probs in (1 - posteriors, posteriors)
            ]
        )
        expected_counts = expected_counts.reshape(
            2, votes.shape[1], 2, votes.shape[1], 2
        ).transpose(0, 1, 3, 2, 4)
        class_priors = (expected_counts.sum(axis=(3, 4), keepdims=True) + 1) / (
            counts.sum() + 2
        )
        joint = (expected_counts + _SMOOTHING * class_priors) / (
            counts.sum() + 4 * _SMOOTHING
        )
        model = LabelModel(joint, _build_dependency_tree(joint, edge_penalty))
        posteriors = model.posterior(votes)
    return model


def _initialize_posteriors(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Score rows with above-average votes as likely positive, counting redundant voters as one."""
    cooccurrences = (votes.T * counts) @ votes
    union_counts = (
        np.add.outer(cooccurrences.diagonal(), cooccurrences.diagonal()) - cooccurrences
    )
    redundancy = ((cooccurrences / np.maximum(union_counts, 1)) ** 4).sum(axis=1)
    scores = votes @ (1 / np.maximum(redundancy, 1))
    return sigmoid(4 * (scores - scores @ counts / max(counts.sum(), 1) - 0.5))


def _build_dependency_tree(joint: np.ndarray, edge_penalty: float) -> np.ndarray:
    """Build the maximum spanning tree over conditional mutual information with Prim's algorithm.

    Edges with mutual information below ``edge_penalty`` are omitted.
    """
    independent_joint = joint.sum(axis=4, keepdims=True) * joint.sum(
        axis=3, keepdims=True
    )
    independent_joint /= joint.sum(axis=(3, 4), keepdims=True)
    mutual_info = (joint * np.log(joint / independent_joint)).sum(axis=(0, 3, 4))
    parents = np.zeros(len(mutual_info), int)
    in_tree = np.arange(len(mutual_info)) == 0
    while not in_tree.all():
        candidate_weights = np.where(np.outer(in_tree, ~in_tree), mutual_info, -np.inf)
        parent, voter = np.unravel_index(
            candidate_weights.argmax(), candidate_weights.shape
        )
        parents[voter] = voter if mutual_info[parent, voter] < edge_penalty else parent
        in_tree[voter] = True
    return parents
