"""End-to-end pipeline test with toxic, low-quality, duplicate and contaminated documents."""

from __future__ import annotations

from hashlib import sha256

import corpus_pipeline
from tests.comparison import assert_rows
from tests.llm.corpus import random_prose, table, write_corpus
from tests.llm.labelled import labelled_texts


def test_encodes_only_clean_deduplicated_documents(spark, tokenizer_dir, tmp_path):
    texts, labels = labelled_texts(700)
    clean_ids = [doc_id for doc_id, quality, toxic in labels if quality and not toxic]
    question = random_prose("question", 15)
    story = random_prose("story", 300)
    texts += [
        texts[clean_ids[0]],
        f"{texts[clean_ids[1]]} ba",
        f"{random_prose('before', 60)} {question} {random_prose('after', 60)}",
        f"{story} {'grobnak snerfle wuzzock ' * 3}",
        # Its near-duplicate has a smaller ID but is toxic, so this document must be kept.
        story,
    ]
    data_dir = write_corpus(tmp_path, table(texts), labels[::2], [(1, question)])
    result = corpus_pipeline.run(spark, data_dir)
    expected = [
        (i, sha256(texts[i].encode()).hexdigest()) for i in (*clean_ids, len(texts) - 1)
    ]
    assert_rows(result.select("doc_id", "decoded_sha256"), expected)
    assert result.where("size(ids) != n_tokens OR n_tokens = 0").isEmpty()
