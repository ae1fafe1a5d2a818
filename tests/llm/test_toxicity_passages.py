"""Tests for scoring toxic passages in long documents. All texts and abusive terms are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest

from fillbook.llm.toxicity import ToxicityModel, score_toxicity
from fillbook.llm.toxicity_voters import LabelingFunctions
from fillbook.llm.training import sigmoid
from tests.llm.corpus import collect_by_id, documents, random_prose

WEIGHTS = {"grobnak": 3.0, "snerfle": 2.0}
MODEL = ToxicityModel(WEIGHTS, -4.5, LabelingFunctions(), label_model=None)


def test_padding_does_not_change_passage_score(spark):
    passage = "grobnak ba snerfle"
    padded = [
        f"{random_prose(1, pos)} {passage} {random_prose(2, 20_000 - pos)}"
        for pos in (0, 99, 7049, 20_000)
    ]
    baseline, *padded_scores = collect_by_id(
        score_toxicity(documents(spark, [passage, *padded]), MODEL), "score"
    )
    assert baseline > 0.5 and padded_scores == [baseline] * 4


def test_scores_every_sliding_window_within_document_boundaries(spark):
    rng = random.Random(0)
    texts = [
        rng.choices([*WEIGHTS, "ba"], [1, 1, 90], k=size) for size in range(0, 400, 7)
    ]
    texts += [["grobnak", *["ba"] * gap, "snerfle"] for gap in (98, 99)] + [
        ["grobnak"]
    ] * 5

    def score(words: list[str]) -> float:
        total = sum(
            weight * np.sqrt(words.count(term)) for term, weight in WEIGHTS.items()
        )
        return sigmoid(MODEL.bias + total / np.sqrt(max(1, len(words) / 100)))

    def compute_max_score(words: list[str]) -> float:
        return max(
            map(
                score,
                [words, *(words[start : start + 100] for start in range(len(words)))],
            )
        )

    scored_df = score_toxicity(
        documents(spark, [" ".join(words) for words in texts]), MODEL
    )
    assert collect_by_id(scored_df, "score") == pytest.approx(
        [compute_max_score(words) for words in texts]
    )
