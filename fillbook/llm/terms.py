"""Word and word stem features for text classification.

A term is either a lowercased word or a stem: a short prefix of the word followed by ``*``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fillbook.llm.batches import Columns, apply_text_udf, iter_slices
from fillbook.llm.columns import with_struct_fields
from fillbook.llm.words import (
    ASCII_NON_ALPHANUMERIC,
    TokenizedTexts,
    list_array,
    parent_indices_to_offsets,
    find_parent_indices,
    split_words,
)

STEM_LENGTHS = (4, 5, 6, 7)


class TermCounts(NamedTuple):
    """Sparse document-term matrix: term id ``terms[i]`` occurs ``counts[i]`` times in ``rows[i]``.

    ``lengths`` holds the word count of each text.
    """

    rows: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray


class LabeledTermFeatures(NamedTuple):
    """The ``terms`` selected from a sample, with each document's term counts, id and label."""

    terms: list[str]
    found: TermCounts
    doc_ids: np.ndarray
    labels: np.ndarray


class TermPositions(NamedTuple):
    """Term id ``terms[i]`` occurs in text ``rows[i]``, at word ``places[i]`` of the whole batch.

    ``lengths`` holds the word count of each text.
    """

    rows: np.ndarray
    terms: np.ndarray
    places: np.ndarray
    lengths: np.ndarray

    def counted(self) -> TermCounts:
        """Count the occurrences of each term per text, ordered by text."""
        keys, counts = np.unique(self.rows << 32 | self.terms, return_counts=True)
        return TermCounts(keys >> 32, keys % 2**32, counts, self.lengths)


def locate_terms(texts: pa.Array, terms: Sequence[str]) -> TermPositions:
    """Find every occurrence of the given terms, which must be distinct."""
    words = _words(texts)
    term_array = pa.array(terms, pa.string())
    positions, term_ids = [], []
    for form in _iter_word_forms(words):
        word_term_ids = (
            pc.index_in(form, value_set=term_array)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        positions.append(np.flatnonzero(word_term_ids >= 0))
        term_ids.append(word_term_ids[positions[-1]])
    positions = np.concatenate(positions)
    term_ids = np.concatenate(term_ids)
    return TermPositions(
        find_parent_indices(words.offsets, positions),
        term_ids,
        positions,
        np.diff(words.offsets),
    )


def count_terms(texts: pa.Array, terms: Sequence[str]) -> TermCounts:
    """Count the occurrences of each term per text, ordered by text. Terms must be distinct."""
    return locate_terms(texts, terms).counted()


def select_term_features(
    sample_df: DataFrame, max_terms: int, required_terms: Sequence[str] = ()
) -> LabeledTermFeatures:
    """Select terms associated with high labels in a materialized, bounded sample of distinct texts.

    ``sample_df`` has ``doc_id``, ``text`` and a ``label`` in [0, 1]. A term qualifies if it occurs
    in at least two documents and their mean label is at least 0.5. Each term is assigned to the
    longest positive text containing it. Up to ``max_terms`` terms are then selected round-robin
    across texts, in descending order of positive document count within each text. This stops a
    long text and its near-duplicates from dominating the selection.

    Returns the selected terms and all ``required_terms``, with their counts per sampled document.
    """
    sample_df = sample_df.select(
        "doc_id", "text", F.col("label").cast("double").alias("label")
    )
    stats_schema = (
        "term string, documents long, positives double, claim long, owner long"
    )
    rank_order = (F.round("positives", 6).desc(), "term")
    top_terms_df = (
        sample_df.mapInArrow(_aggregate_term_stats, stats_schema)
        .groupBy("term")
        .agg(
            F.sum("documents").alias("documents"),
            F.sum("positives").alias("positives"),
            F.max(F.struct("claim", "owner"))["owner"].alias("owner"),
        )
        .where("documents > 1 AND 2 * positives >= documents")
        .withColumn(
            "turn",
            F.row_number().over(Window.partitionBy("owner").orderBy(*rank_order)),
        )
        .orderBy("turn", *rank_order)
        .limit(max_terms)
    )
    selected_rows = sorted(
        top_terms_df.collect(), key=lambda row: (-round(row.positives, 6), row.term)
    )
    terms = list(dict.fromkeys([*(row.term for row in selected_rows), *required_terms]))

    def count_selected_terms(texts: pa.Array) -> Columns:
        term_counts = count_terms(texts, terms)
        offsets = parent_indices_to_offsets(term_counts.rows, len(texts))
        list_columns = {
            name: list_array(offsets, getattr(term_counts, name))
            for name in ("terms", "counts")
        }
        return {**list_columns, "length": term_counts.lengths}

    counts_col = apply_text_udf(
        count_selected_terms, "terms array<long>, counts array<long>, length long"
    )
    table = (
        with_struct_fields(sample_df, counts_col)
        .drop("text")
        .toArrow()
        .sort_by("doc_id")
    )
    term_ids = table["terms"].combine_chunks()
    counts = table["counts"].combine_chunks()
    columns = (
        term_ids.value_parent_indices(),
        term_ids.flatten(),
        counts.flatten(),
        table["length"],
    )
    term_counts = TermCounts(*(column.to_numpy() for column in columns))
    return LabeledTermFeatures(
        terms, term_counts, table["doc_id"].to_numpy(), table["label"].to_numpy()
    )


def _aggregate_term_stats(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency, label sum and owner for every slice of texts.

    The owner is the text with the highest ``claim``: its byte length if it is positive, else zero.
    """
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            texts = batch["text"][row_slice]
            doc_ids, labels = (
                batch[name][row_slice].to_numpy() for name in ("doc_id", "label")
            )
            priorities = pc.binary_length(texts).to_numpy().astype(np.int64) * (
                labels >= 0.5
            )
            order = np.lexsort((doc_ids, priorities))
            words = _words(texts.take(order))
            for form in _iter_word_forms(words):
                encoded = form.dictionary_encode()
                keys, _ = np.unique(
                    _pack_occurrences(words, encoded.indices), return_counts=True
                )
                text_indices, term_ids = keys >> 32, keys % 2**32
                owner_indices = np.zeros(len(encoded.dictionary), np.int64)
                np.maximum.at(owner_indices, term_ids, text_indices)
                yield pa.record_batch(
                    {
                        "term": encoded.dictionary,
                        "documents": np.bincount(term_ids),
                        "positives": np.bincount(
                            term_ids, labels[order][text_indices]
                        ).astype(float),
                        "claim": priorities[order][owner_indices],
                        "owner": doc_ids[order][owner_indices].astype(np.int64),
                    }
                )


def _words(texts: pa.Array) -> TokenizedTexts:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]+", " "
    )
    return split_words(normalized, ASCII_NON_ALPHANUMERIC)


def _iter_word_forms(words: TokenizedTexts) -> Iterator[pa.Array]:
    """Yield the vocabulary, then its stems of each length, with null where a word is too short."""
    yield words.vocabulary
    word_lengths = pc.utf8_length(words.vocabulary)
    for stem_length in STEM_LENGTHS:
        prefixes = pc.utf8_slice_codeunits(words.vocabulary, 0, stem_length)
        stems = pc.binary_join_element_wise(prefixes, "*", "")
        yield pc.if_else(pc.greater_equal(word_lengths, stem_length), stems, None)


def _pack_occurrences(words: TokenizedTexts, vocab_term_ids: pa.Array) -> np.ndarray:
    """Pack each term occurrence into one key: text index in the high bits, term id in the low."""
    term_ids = vocab_term_ids.fill_null(-1).to_numpy()[words.codes]
    positions = np.flatnonzero(term_ids >= 0)
    return find_parent_indices(words.offsets, positions) << 32 | term_ids[positions]
