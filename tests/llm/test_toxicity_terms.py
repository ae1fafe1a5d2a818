"""Tests for the toxicity classifier's feature selection. All texts, abusive or not, are synthetic."""

from __future__ import annotations

import numpy as np
import pytest

from fillbook.llm.toxicity import score_toxicity, train_toxicity_model
from fillbook.llm.training import deduplicate_texts
from tests.comparison import assert_rows
from tests.llm.corpus import collect_by_id, documents, random_prose
from tests.llm.labelled import labelled_texts

LABEL_SCHEMA = "doc_id long, label int"


def test_deduplicates_texts_using_majority_label(spark):
    docs_df = documents(spark, ["a", "a", "a", "a", "b", "b", None, ""])
    labels_df = spark.createDataFrame(
        [(1, 1), (2, 0), (3, 0), (4, 0), (5, 1)], LABEL_SCHEMA
    )
    assert_rows(deduplicate_texts(docs_df, labels_df), [(1, 0), (4, 1), (6, None)])


@pytest.mark.parametrize("own_words", [0, 3], ids=["exact", "near"])
def test_duplicates_of_long_text_do_not_displace_other_toxic_terms(spark, own_words):
    texts, labels = labelled_texts(500)
    true_labels = [toxic for _, _, toxic in labels]
    long_toxic_text = " ".join(f"w{i}" if i % 20 else "idiot" for i in range(9000))
    duplicates = [
        f"{long_toxic_text} {random_prose(seed, own_words)}" for seed in range(70)
    ]
    labels_df = spark.createDataFrame(
        list(enumerate(true_labels + [1] * len(duplicates))), LABEL_SCHEMA
    )
    model = train_toxicity_model(documents(spark, texts + duplicates), labels_df)
    scores = np.array(
        collect_by_id(score_toxicity(documents(spark, texts), model), "score")
    )
    assert np.mean((scores > 0.5) == true_labels) >= 0.98


def test_lexicon_terms_are_exempt_from_max_terms(spark):
    texts, _ = labelled_texts(900, abuse=("idiot", "scum", "loser"))
    empty_labels_df = spark.createDataFrame([], LABEL_SCHEMA)
    model = train_toxicity_model(documents(spark, texts), empty_labels_df, max_terms=1)
    assert {"idiot*", "scum*", "loser*"} <= set(model.weights)
