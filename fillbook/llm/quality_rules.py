"""Rule-based boilerplate removal and document quality filtering.

Menus, footers and cookie notices are indistinguishable from prose within a single page, but they
recur across pages from the same host. All rules are implemented as DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillbook.functions.columns import let, quoted
from fillbook.llm.columns import (
    join_null_safe,
    total,
    sanitized_text,
    with_struct_fields,
    split_into_words,
)
from fillbook.operators.relational import lookup_join
from fillbook.storage.scratch import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 5


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for detecting boilerplate and rejecting documents.

    Attributes:
        line_documents: A line is removed if it appears in more than this many documents from the
            same host, regardless of the host's size.
        min_words: Minimum word count, both before and after boilerplate removal.
        max_removed_percent: Maximum percentage of words removed as boilerplate.
        max_repeat_percent: Maximum percentage of words covered by repeated 5-grams.
    """

    line_documents: int = 5
    min_words: int = 10
    max_removed_percent: int = 60
    max_repeat_percent: int = 20


def apply_quality_rules(
    documents: DataFrame,
    host_col: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Remove per-host boilerplate and flag the documents that pass the quality rules.

    Adds the fields of :func:`text_measures`, plus:

    * ``base_failed``: the original text is too short or too repetitive;
    * ``removed_lines`` (zero-based indices), ``n_removed_words`` and ``clean_text``;
    * ``kept``: the document passes the base checks and retains enough text after removal.

    Lines are compared by their lowercased letters; lines without letters are never removed.
    Identical texts count as one document, so duplicate pages don't become boilerplate and duplicate
    rows get the same result. Null hosts are grouped together. Null or empty text has no words and
    fails. Other columns are preserved. Text is shuffled only if the caller selects it.
    """
    host = quoted(host_col).cast("string")
    text_hash = F.unhex(F.md5(sanitized_text()))
    pages_df = documents.select(
        host.alias("host"),
        text_hash.alias("page"),
        _hash_lines(sanitized_text()).alias("lines"),
    )
    removals_df = _find_boilerplate_lines(
        materialize(pages_df.dropDuplicates(["host", "page"]), "lines"), limits
    )
    metrics_df = with_struct_fields(documents, text_measures(sanitized_text()))
    joined_df = join_null_safe(metrics_df, removals_df, host=host, page=text_hash)

    num_words = F.col("n_words")
    num_removed = F.coalesce("n_removed_words", F.lit(0))
    removed_indices = F.coalesce("removed_lines", F.array().cast("array<int>"))
    is_repetitive = (
        100 * F.col("n_repeat_words") > limits.max_repeat_percent * num_words
    )
    fails_base_checks = (num_words < limits.min_words) | is_repetitive
    fails_after_removal = (num_words - num_removed < limits.min_words) | (
        100 * num_removed > limits.max_removed_percent * num_words
    )
    return joined_df.withColumns(
        {
            "removed_lines": removed_indices,
            "n_removed_words": num_removed,
            "clean_text": let(
                _split_lines(sanitized_text()),
                lambda lines: _remove_lines(lines, removed_indices),
            ),
            "base_failed": fails_base_checks,
            "kept": ~fails_base_checks & ~fails_after_removal,
        }
    )


def text_measures(text: Column) -> Column:
    """Return a struct of text metrics, splitting words on ASCII whitespace.

    * ``n_words`` and ``word_chars``: the word count and total word length in code points;
    * ``n_symbols``: characters matching :data:`SYMBOL_PATTERN`;
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    * ``n_repeat_words``: words covered by any 5-gram that occurs more than once. N-grams are
      compared by 64-bit hash.
    """

    def compute_metrics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(
                F.filter(_split_lines(text), lambda line: line.rlike(r"\S")),
                _count_duplicates,
            ),
            "n_repeat_words": let(_hash_ngrams(words), _count_words_in_repeated_ngrams),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(split_into_words(text), compute_metrics)


def _find_boilerplate_lines(
    pages_df: DataFrame, limits: QualityThresholds
) -> DataFrame:
    """Return the indices and total word count of the boilerplate lines on each affected page."""
    boilerplate_df = (
        pages_df.select("host", F.explode(F.array_distinct("lines.line")).alias("line"))
        .groupBy("host", "line")
        .agg(F.count("*").alias("line_pages"))
        .where(F.col("line_pages") > limits.line_documents)
    )
    lines_df = pages_df.select("host", "page", F.inline("lines"))
    return (
        lookup_join(lines_df, boilerplate_df, ["host", "line"], "left_semi")
        .groupBy("host", "page")
        .agg(
            F.sort_array(F.collect_list("number")).alias("removed_lines"),
            F.sum("words").alias("n_removed_words"),
        )
    )


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _hash_lines(text: Column) -> Column:
    def build_line_entry(line: Column, index: Column) -> Column:
        letters = F.replace(
            F.regexp_replace(F.lower(line), r"[^ \p{L}\p{M}]+", ""), F.lit(" ")
        )
        line_hash = let(
            letters, lambda normalized: F.when(normalized != "", F.xxhash64(normalized))
        )
        num_words = F.size(split_into_words(line))
        return F.struct(
            line_hash.alias("line"), index.alias("number"), num_words.alias("words")
        )

    return F.filter(
        F.transform(_split_lines(text), build_line_entry),
        lambda entry: entry["line"].isNotNull(),
    )


def _remove_lines(lines: Column, indices: Column) -> Column:
    remaining_indices = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), indices)
    return F.concat_ws("\n", F.transform(remaining_indices, lambda i: F.get(lines, i)))


def _count_duplicates(items: Column) -> Column:
    return F.size(items) - F.size(F.array_distinct(items))


def _hash_ngrams(words: Column) -> Column:
    num_ngrams = F.greatest(F.size(words) - (REPEAT_WINDOW - 1), F.lit(0))
    shifted_words = (
        F.slice(words, 1 + offset, num_ngrams) for offset in range(REPEAT_WINDOW)
    )
    return F.transform(F.arrays_zip(*shifted_words), lambda ngram: F.xxhash64(ngram))


def _count_words_in_repeated_ngrams(windows: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting by hash to avoid a quadratic search."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_entry = F.get(sorted_ngrams, index - 1)
            next_entry = F.get(sorted_ngrams, index + 1)
            return (entry["window"] == prev_entry["window"]) | (
                entry["window"] == next_entry["window"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(starts, lambda start, i: F.get(starts, i + 1) - start)
        return total(F.transform(gaps, lambda gap: F.least(gap, F.lit(REPEAT_WINDOW))))

    indexed_ngrams = F.transform(
        windows, lambda key, i: F.struct(key.alias("window"), i.alias("start"))
    )
    count = let(
        let(F.sort_array(indexed_ngrams), find_duplicate_starts), count_covered_words
    )
    return F.when(_count_duplicates(windows) > 0, count).otherwise(0)
