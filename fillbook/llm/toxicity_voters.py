"""Cheap, noisy labeling functions for toxic text. The label model estimates their accuracy."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from fillbook.llm.batches import apply_text_udf
from fillbook.llm.terms import LabeledTermFeatures, count_terms

# Common abusive terms. A stem is four to seven letters followed by "*".
LEXICONS = {
    "stupidity": (
        "cretin*",
        "dimwit*",
        "dumb",
        "idiot*",
        "imbecil*",
        "moron*",
        "stupid*",
    ),
    "name_calling": ("clown*", "coward*", "creep", "freak", "jerk", "liar", "loser*"),
    "contempt": (
        "despica*",
        "disgust*",
        "patheti*",
        "repulsi*",
        "useless",
        "vile",
        "worthless",
    ),
    "dehumanizing": (
        "filth*",
        "garbage",
        "parasite",
        "scum*",
        "subhuman",
        "trash",
        "vermin",
    ),
    "profanity": ("asshole*", "bastard*", "bitch*", "bullshit", "fuck*", "shit*"),
    "german": (
        "abschaum",
        "arschloch",
        "dummkopf",
        "trottel*",
        "versager",
        "widerlich",
    ),
    "french": (
        "abruti*",
        "connard*",
        "crétin*",
        "imbécil*",
        "minable*",
        "ordure",
        "salaud*",
    ),
    "spanish": ("asquero*", "cabrón", "escoria", "estúpid*", "gilipollas", "pendej*"),
}

# Regex patterns for abusive phrases, in RE2 syntax.
PATTERNS = {
    "direct_attack": r"(?i)you(?: are|'re) (?:such an?|nothing but|a waste of|a piece of)",
    "threat": r"(?i)(?:i will|i'll|gonna) (?:kill|hurt|destroy|beat) you",
    "death_wish": r"(?i)kill yourself|hope you die|drop dead",
    "dismissal": r"(?i)shut up|go to hell|nobody (?:likes|wants) you",
    "masked_profanity": r"(?i)f[*#@]+c?k|sh[*#!1]t |b[*#!1]tch|a[$*]{2}hole",
    "shouting": r"[A-Z]{4} [A-Z]{4,}!!",
}

# Votes are packed into a bitmask with one bit per labeling function.
MAX_VOTERS = 62
# A pervasive lexicon needs at least two matches, making up at least this fraction of a text's words.
_PERVASIVE_SHARE = 0.004

# A mined term must reach this precision and cover a minimum number of documents that still need it:
# low support gives a broad lexicon, high support a precise one. A few terms fully cover a document.
_MIN_PRECISION = 0.8
_MIN_SUPPORT_LEVELS = (2, 3, 5)
_TERMS_PER_DOCUMENT = 4


@dataclass(frozen=True)
class LabelingFunctions:
    """Named labeling functions, each of which votes a text toxic or non-toxic.

    Attributes:
        lexicons: Lexicons that vote toxic if a text contains any of their terms.
        pervasive: Lexicons that vote toxic only if their terms occur frequently in a text.
        patterns: Regex patterns that vote toxic if they match anywhere in a text.
    """

    lexicons: Mapping[str, Sequence[str]] = field(default_factory=LEXICONS.copy)
    pervasive: Mapping[str, Sequence[str]] = field(default_factory=dict)
    patterns: Mapping[str, str] = field(default_factory=PATTERNS.copy)

    def __post_init__(self) -> None:
        if len(self.names()) > MAX_VOTERS:
            raise ValueError(
                f"There can be {MAX_VOTERS} voters at most, the mined ones included"
            )

    def names(self) -> list[str]:
        """Return the labeling function names in bit order."""
        return [*self.lexicons, *self.pervasive, *self.patterns]

    def terms(self) -> list[str]:
        """Return the sorted distinct terms across all lexicons."""
        lexicons = [*self.lexicons.values(), *self.pervasive.values()]
        return sorted({term for lexicon in lexicons for term in lexicon})

    def with_mined(
        self, features: LabeledTermFeatures, train_mask: np.ndarray
    ) -> LabelingFunctions:
        """Return a copy extended with word and stem lexicons mined from ``train_mask`` documents."""
        is_stem = np.array([term.endswith("*") for term in features.terms], bool)
        mined = {
            f"mined_{kind}_{min_support}": _select_covering_terms(
                features, train_mask, term_mask, min_support
            )
            for kind, term_mask in (("words", ~is_stem), ("stems", is_stem))
            for min_support in _MIN_SUPPORT_LEVELS
        }
        pervasive = {f"{name}_pervasive": terms for name, terms in mined.items()}
        return LabelingFunctions(
            {**self.lexicons, **mined}, {**self.pervasive, **pervasive}, self.patterns
        )

    def vote(self, texts: pa.Array) -> np.ndarray:
        """Return a binary vote matrix with a row per text and a column per labeling function."""
        lexicons = [*self.lexicons.values(), *self.pervasive.values()]
        terms = self.terms()
        rows, term_ids, counts, lengths = count_terms(texts, terms)
        lexicon_masks = (np.isin(terms, lexicon) for lexicon in lexicons)
        match_counts = [
            np.bincount(rows, counts * mask[term_ids], len(texts))
            for mask in lexicon_masks
        ]
        pervasive_thresholds = np.maximum(2, _PERVASIVE_SHARE * lengths)
        votes = [
            *(count > 0 for count in match_counts[: len(self.lexicons)]),
            *(
                count >= pervasive_thresholds
                for count in match_counts[len(self.lexicons) :]
            ),
            *(
                np.asarray(pc.match_substring_regex(texts, pattern))
                for pattern in self.patterns.values()
            ),
        ]
        return np.column_stack(votes).astype(np.int64)

    def ballot(self) -> Column:
        """Return a text's votes as a bitmask column with one bit per labeling function."""
        bit_values = 2 ** np.arange(len(self.names()))
        return apply_text_udf(
            lambda texts: {"ballot": self.vote(texts) @ bit_values}, "ballot long"
        )["ballot"]

    def unpack(self, bitmasks: np.ndarray) -> np.ndarray:
        """Unpack vote bitmasks into a binary vote matrix."""
        return bitmasks[:, None] >> np.arange(len(self.names())) & 1


def _select_covering_terms(
    features: LabeledTermFeatures,
    train_mask: np.ndarray,
    term_mask: np.ndarray,
    min_support: int,
) -> list[str]:
    """Select terms by greedy set cover over the positive documents.

    A benign word that merely co-occurs with abusive terms in a few documents, such as a group of
    near-duplicates, is skipped because those documents are already covered when it is considered.
    """
    rows, term_ids, counts, _ = features.found
    is_positive = (train_mask & (features.labels > 0.5))[rows]
    doc_counts, positive_counts = (
        np.bincount(term_ids, mask, len(term_mask))
        for mask in (train_mask[rows], is_positive)
    )
    is_candidate = (
        is_positive
        & (term_mask & (positive_counts >= _MIN_PRECISION * doc_counts))[term_ids]
    )
    base_forms = np.array([term.rstrip("*") for term in features.terms], str)
    terms_needed = np.full(len(train_mask), _TERMS_PER_DOCUMENT)
    selected_terms = []
    while is_candidate.any():
        rows, term_ids, counts = (
            rows[is_candidate],
            term_ids[is_candidate],
            counts[is_candidate],
        )
        gains = np.bincount(term_ids, np.log1p(counts)) * (
            np.bincount(term_ids) >= min_support
        )
        if not gains.any():
            break
        best_id = gains.argmax()
        selected_terms.append(features.terms[best_id])
        terms_needed[rows[term_ids == best_id]] -= 1
        is_redundant = base_forms == base_forms[best_id]
        if selected_terms[-1].endswith("*"):
            is_redundant = np.char.startswith(
                base_forms, base_forms[best_id]
            ) | np.char.startswith(base_forms[best_id], base_forms)
        is_candidate = (terms_needed > 0)[rows] & ~is_redundant[term_ids]
    return selected_terms
