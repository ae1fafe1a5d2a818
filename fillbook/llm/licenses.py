"""License notice detection with a trained paragraph classifier.

A multinomial logistic regression over binary unigram and bigram features predicts each paragraph's
license family, or "unknown". The margin over the runner-up class is calibrated into a probability
on held-out examples, and the prediction is confirmed by similarity to the family's templates.
Training uses Spark ML; inference is a single DataFrame expression with no shuffle or Python UDF.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillbook.functions.columns import let
from fillbook.llm.columns import (
    json_literal,
    literal_map,
    lookup_literal_map,
    drop_leading_elements,
    sanitized_text,
    with_struct_fields,
    split_into_words,
)
from fillbook.llm.license_templates import (
    NOTICE_PREFIXES,
    HARD_NEGATIVES,
    LICENSE_NAMES,
    LICENSE_NOTICES,
)
from fillbook.llm.training import NUM_FOLDS, probability, sample_texts
from fillbook.storage.scratch import materialize

UNKNOWN_LICENSE = "unknown"
LICENSE_FAMILIES = (UNKNOWN_LICENSE, *sorted({*LICENSE_NAMES, *LICENSE_NOTICES}))
MAX_BACKGROUND_PARAGRAPHS = 2000

_SEPARATOR_PATTERN = "[^ a-z0-9À-ɏ]"
# Corpus paragraphs with these keywords may be notices, so they can't be used as negative examples.
_LEGAL_KEYWORD_PATTERN = (
    r"(?i)licen[cs]|copyright|rights|permission|redistribut|commons|domain|gpl|\bcc\b"
)
# Match only the newline before a blank line, so that splitting preserves every line.
_PARAGRAPH_BREAK_PATTERN = r"\n(?=[^\S\n]*\n)"
_EXAMPLES_PER_FAMILY = 300
_WORD_DROPOUT_PERCENT = 4


@dataclass(frozen=True)
class LicenseModel:
    """Per-family n-gram weights and intercepts, plus the margin calibration parameters."""

    weights: Mapping[str, Sequence[float]]
    intercepts: Sequence[float]
    slope: float
    offset: float


def train_license_model(
    documents: DataFrame, max_paragraphs: int = MAX_BACKGROUND_PARAGRAPHS
) -> LicenseModel:
    """Train the classifier on license templates and background paragraphs from ``documents``.

    Samples one paragraph from each of up to ``max_paragraphs`` documents. Each paragraph is used
    once as an "unknown" example and once as context for a notice. The templates alone are enough
    for training, so ``documents`` may be empty.
    """
    training_texts = [
        text for family in LICENSE_FAMILIES for text in _get_training_texts(family)
    ]
    vocabulary = sorted(
        {ngram for text in training_texts for ngram in _extract_ngrams_local(text)}
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "grams", "features", binary=True
    )
    examples_df = materialize(
        _build_training_examples(documents, max_paragraphs), "license-examples"
    )
    # With only a few thousand rows, one sorted partition keeps iterations cheap and deterministic.
    examples_df = vectorizer.transform(
        examples_df.coalesce(1).sortWithinPartitions("draw", "label")
    )
    is_calibration = F.pmod("draw", F.lit(NUM_FOLDS)) == 0

    estimator = LogisticRegression(regParam=1e-5, standardization=False, maxIter=40)
    classifier = estimator.fit(examples_df.where(~is_calibration))
    scored_df = classifier.transform(examples_df.where(is_calibration))
    prediction = let(vector_to_array("rawPrediction"), _predict_family)
    outcomes_df = scored_df.select(
        prediction["lead"].alias("lead"),
        (prediction["label"] == F.col("label")).cast("int").alias("label"),
    )
    margins_df = VectorAssembler(inputCols=["lead"], outputCol="features").transform(
        outcomes_df
    )
    calibrator = estimator.fit(margins_df)

    weights = classifier.coefficientMatrix.toArray().T.round(3).tolist()
    return LicenseModel(
        weights=dict(zip(vocabulary, weights, strict=True)),
        intercepts=classifier.interceptVector.toArray().tolist(),
        slope=float(calibrator.coefficients[0]),
        offset=calibrator.intercept,
    )


def scan_licenses(
    documents: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.5,
    min_similarity: float = 0.8,
    paragraph_break: str | None = None,
) -> DataFrame:
    """Classify each document's paragraphs and add ``notices`` and ``license`` columns.

    ``notices`` lists the paragraphs whose predicted family reaches ``min_probability``; the rest
    are treated as unknown. Each entry has a zero-based ``paragraph`` index, ``family``,
    ``probability``, ``similarity`` (the highest fraction of a template's n-grams found in the
    paragraph) and ``confirmed``.

    ``license`` is the family of the most probable confirmed notice, with ties going to the
    earliest. It is "unknown" if no notice is confirmed, including for null or empty text. Duplicate
    rows and other columns are preserved.

    By default, each line is a paragraph. To detect hard-wrapped notices, each block of lines
    between blank lines is also classified as a whole, excluding individually confirmed lines. A
    block-level notice takes the index of the block's first line and, if confirmed, replaces
    unconfirmed fragments of the same family. If ``paragraph_break`` is set, the text is split on
    that regex instead, and only the resulting paragraphs are classified.
    """
    templates = [
        [_extract_ngrams_local(text) for text in _get_reference_templates(family)]
        for family in LICENSE_FAMILIES
    ]

    def detect_notice(ngrams: Column) -> Column:
        def score_prediction(prediction: Column) -> Column:
            confidence = probability(model.slope * prediction["lead"] + model.offset)
            family_templates = F.get(
                json_literal(templates, "array<array<array<string>>>"),
                prediction["label"],
            )
            similarities = F.transform(
                family_templates,
                lambda t: F.size(F.array_intersect(ngrams, t)) / F.size(t),
            )

            def build_notice(similarity: Column) -> Column:
                return F.struct(
                    F.lit(0).alias("paragraph"),
                    F.get(F.lit(list(LICENSE_FAMILIES)), prediction["label"]).alias(
                        "family"
                    ),
                    confidence.alias("probability"),
                    similarity.alias("similarity"),
                    (similarity >= min_similarity).alias("confirmed"),
                )

            return F.when(
                confidence >= min_probability,
                let(F.array_max(similarities), build_notice),
            )

        return let(
            let(_compute_logits(ngrams, model), _predict_family), score_prediction
        )

    def classify(paragraph: Column) -> Column:
        known_ngrams = F.filter(
            let(_words(paragraph), _extract_ngrams),
            lambda ngram: ngram.isin(*model.weights),
        )
        return let(F.array_distinct(known_ngrams), detect_notice)

    def scan_block(block: Column) -> Column:
        def add_block_notice(lines: Column, line_notices: Column) -> Column:
            unconfirmed_lines = F.zip_with(
                lines,
                line_notices,
                lambda line, notice: F.when(~_is_confirmed(notice), line),
            )
            start_index = F.when(F.get(lines, 0).rlike(r"\S"), 0).otherwise(1)
            block_notice = F.when(
                F.size(lines) > start_index + 1,
                classify(F.concat_ws(" ", unconfirmed_lines)),
            )
            return let(
                block_notice,
                lambda notice: _merge_notices(line_notices, notice, start_index),
            )

        def scan_lines(lines: Column) -> Column:
            return let(
                F.transform(lines, classify),
                lambda line_notices: add_block_notice(lines, line_notices),
            )

        return let(F.split(block, "\n"), scan_lines)

    def set_paragraph_index(notices: Column, index: Column) -> Column:
        return F.transform(notices, lambda notice: notice.withField("paragraph", index))

    def summarize_notices(notices: Column) -> Column:
        confirmed = F.filter(notices, lambda notice: notice["confirmed"])
        probabilities = confirmed["probability"]
        best_index = (
            F.array_position(probabilities, F.array_max(probabilities)).cast("int") - 1
        )
        family = F.coalesce(
            F.get(confirmed["family"], best_index), F.lit(UNKNOWN_LICENSE)
        )
        return F.struct(notices.alias("notices"), family.alias("license"))

    if paragraph_break is None:
        paragraph_notices = F.flatten(
            F.transform(F.split(sanitized_text(), _PARAGRAPH_BREAK_PATTERN), scan_block)
        )
    else:
        paragraphs = F.split(sanitized_text(), paragraph_break)
        paragraph_notices = F.transform(
            paragraphs, lambda paragraph: F.array(classify(paragraph))
        )
    notices = F.array_compact(
        F.flatten(F.transform(paragraph_notices, set_paragraph_index))
    )
    return with_struct_fields(documents, let(notices, summarize_notices))


def _is_confirmed(notice: Column) -> Column:
    return notice["confirmed"].eqNullSafe(True)


def _merge_notices(
    line_notices: Column, block_notice: Column, start_index: Column
) -> Column:
    """Return an array of nullable notices per line, placing ``block_notice`` at ``start_index``."""

    def is_same_family(notice: Column) -> Column:
        return notice["family"].eqNullSafe(block_notice["family"])

    def merge_line(notice: Column, index: Column) -> Column:
        is_fragment = (
            _is_confirmed(block_notice)
            & is_same_family(notice)
            & ~_is_confirmed(notice)
        )
        keep_block = _is_confirmed(block_notice) | ~F.exists(
            line_notices, is_same_family
        )
        return F.array(
            F.when(index == start_index, F.when(keep_block, block_notice)),
            F.when(~is_fragment, notice),
        )

    return F.transform(line_notices, merge_line)


def _compute_logits(ngrams: Column, model: LicenseModel) -> Column:
    weights = literal_map(model.weights, "array<double>")
    return F.aggregate(
        ngrams,
        json_literal(list(model.intercepts), "array<double>"),
        lambda logits, ngram: F.zip_with(
            logits, lookup_literal_map(weights, ngram), lambda a, b: a + b
        ),
    )


def _predict_family(logits: Column) -> Column:
    """Return the top known family's ``label`` and margin (``lead``) over all other classes."""
    known_logits = F.slice(logits, 2, len(LICENSE_FAMILIES))
    max_other_logit = F.greatest(
        F.get(logits, 0), F.get(F.sort_array(known_logits, asc=False), 1)
    )
    label = F.array_position(known_logits, F.array_max(known_logits)).cast("int")
    return F.struct(
        label.alias("label"),
        (F.array_max(known_logits) - max_other_logit).alias("lead"),
    )


def _build_training_examples(documents: DataFrame, max_paragraphs: int) -> DataFrame:
    """Build training examples with ``label``, ``grams`` and a pseudo-random key, ``draw``."""

    def sample_element(choices: Column, salt: str) -> Column:
        return F.get(choices, F.pmod(F.hash("draw", F.lit(salt)), F.size(choices)))

    paragraphs_df = (
        sample_texts(documents, max_paragraphs)
        .withColumn("draw", F.xxhash64("doc_id", F.lit("paragraph")))
        .select(
            "draw", sample_element(F.split("text", "\n"), "paragraph").alias("context")
        )
        .where(~F.col("context").rlike(_LEGAL_KEYWORD_PATTERN))
    )
    random_label = sample_element(
        F.lit(list(range(1, len(LICENSE_FAMILIES)))), "family"
    )
    with_context_df = paragraphs_df.withColumn(
        "label", F.explode(F.array(F.lit(None), random_label))
    )
    template_only_df = documents.sparkSession.range(
        _EXAMPLES_PER_FAMILY * len(LICENSE_FAMILIES)
    ).select(
        F.xxhash64("id").alias("draw"),
        (F.col("id") % len(LICENSE_FAMILIES)).cast("int").alias("label"),
    )

    def should_keep_word(_: Column, index: Column) -> Column:
        return F.pmod(F.hash("draw", index), F.lit(100)) >= _WORD_DROPOUT_PERCENT

    training_texts = json_literal(
        [_get_training_texts(family) for family in LICENSE_FAMILIES],
        "array<array<string>>",
    )
    text = F.concat_ws(
        " ", "context", sample_element(F.get(training_texts, F.col("label")), "wording")
    )
    return with_context_df.unionByName(
        template_only_df, allowMissingColumns=True
    ).select(
        "draw",
        F.coalesce("label", F.lit(LICENSE_FAMILIES.index(UNKNOWN_LICENSE))).alias(
            "label"
        ),
        let(F.filter(_words(text), should_keep_word), _extract_ngrams).alias("grams"),
    )


def _get_training_texts(family: str) -> list[str]:
    """Return the training texts for a license family."""
    if family == UNKNOWN_LICENSE:
        return ["", *HARD_NEGATIVES]
    short_notices = [
        f"{prefix} {name}"
        for name in LICENSE_NAMES.get(family, ())
        for prefix in NOTICE_PREFIXES
    ]
    return [*short_notices, *LICENSE_NOTICES.get(family, ()) * len(NOTICE_PREFIXES)]


def _get_reference_templates(family: str) -> tuple[str, ...]:
    """Return the names and notices used to confirm a prediction, without the shared prefixes."""
    return (*LICENSE_NAMES.get(family, ()), *LICENSE_NOTICES.get(family, ()))


def _words(text: Column) -> Column:
    normalized = F.replace(F.lower(text), F.lit("licence"), F.lit("license"))
    return split_into_words(normalized, _SEPARATOR_PATTERN)


def _extract_ngrams(words: Column) -> Column:
    bigrams = F.zip_with(
        words,
        drop_leading_elements(words),
        lambda word, next_word: F.concat_ws(" ", word, next_word),
    )
    return F.concat(words, bigrams)


def _extract_ngrams_local(text: str) -> list[str]:
    words = re.sub(_SEPARATOR_PATTERN, " ", text.lower()).split()
    return sorted({*words, *map(" ".join, pairwise(words))})
