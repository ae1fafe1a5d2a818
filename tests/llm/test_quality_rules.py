"""Tests for text metrics, boilerplate removal and document filtering."""

from __future__ import annotations

from fillbook.llm import queries
from fillbook.llm.quality_rules import QualityThresholds, apply_quality_rules
from tests.comparison import assert_rows, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_prose,
    run_sql,
    table,
    write_corpus,
)

MEASURES = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def line(seed: object, num_words: int) -> str:
    return random_prose(seed, num_words).replace("\n", " ")


def test_text_metrics_match_expected_values(spark):
    repeated_ngram = "a b c d e " * 2
    cases = {
        None: (0, 0, 0, 0, 0, True),
        "x #1\n \nx #1\n \nx #1 \n😀<>": (7, 12, 5, 1, 0, True),
        "a a a a a a": (6, 6, 0, 0, 6, True),
        repeated_ngram + " ".join(map(str, range(10, 50))): (50, 90, 0, 0, 10, False),
        repeated_ngram + " ".join(map(str, range(10, 49))): (49, 88, 0, 0, 10, True),
    }
    result_df = apply_quality_rules(
        documents(spark, list(cases), source=["a"] * len(cases))
    )
    assert_rows(result_df.select(MEASURES), cases.values())


def test_text_metrics_match_reference_sql(spark, small_dir, tmp_path):
    texts = [*EDGE_CASE_TEXTS, random_prose(1, 20_000) * 2, "la " * 20_000]
    for data_dir in (
        small_dir,
        write_corpus(tmp_path, table(texts, source=["a"] * len(texts))),
    ):
        result_df = queries.quality_rules(spark, data_dir)
        assert_rows(
            result_df.select("doc_id", *MEASURES),
            run_sql(queries.TEXT_MEASURES_SQL, data_dir),
        )
    assert "Python" not in get_physical_plan(result_df)


def test_line_frequency_counts_distinct_texts_per_host(spark):
    menus = ["Home | About us", "home, about us (2)", "HOME  ABOUT US"]
    menu_texts = [f"{menu}\n{line(menu, 12)}\n---\n{menu}" for menu in menus]
    rows = [
        *((text, None) for text in menu_texts),
        (f"{menus[0]}\n{line(1, 9)}", None),
        *((text, "other") for text in menu_texts[:2]),
        *[(line(2, 12), "copies")] * 5,
    ]
    texts, hosts = zip(*rows, strict=True)
    result_df = apply_quality_rules(
        documents(spark, texts, site=hosts), "site", QualityThresholds(2)
    )
    result = result_df.toArrow().sort_by("doc_id").to_pydict()
    assert result["removed_lines"] == [[0, 3]] * 3 + [[0]] + [[]] * 7
    assert result["clean_text"][0] == f"{line(menus[0], 12)}\n---"
    assert result["clean_text"][4:] == list(texts[4:])
    assert result["kept"] == [True] * 3 + [False] + [True] * 7
    assert not any(result["base_failed"])


def test_boilerplate_line_must_exceed_document_frequency_threshold(spark):
    notice = line("notice", 30)
    texts = [f"{notice}\n{line(seed, 19 + seed)}" for seed in range(3)]
    texts += [line(seed, 20) for seed in range(3, 6)]
    docs = documents(spark, texts, source=["a"] * 6)
    lenient, strict = (
        apply_quality_rules(docs, limits=QualityThresholds(n)) for n in (3, 2)
    )
    assert collect_by_id(lenient, "kept") == [True] * 6
    assert collect_by_id(strict, "kept") == [False] + [True] * 5


def test_filtering_is_independent_of_host_size(spark):
    shared_texts = [f"{line('six times', 30)}\n{line(seed, 12)}" for seed in range(6)]
    shared_texts += [
        f"{line('five times', 30)}\n{line(seed, 12)}" for seed in range(6, 11)
    ]
    filler_texts = [line(seed, 12) for seed in range(11, 4000)]
    hosts = ["small"] * 11 + ["large"] * 4000
    result_df = apply_quality_rules(
        documents(spark, shared_texts * 2 + filler_texts, source=hosts)
    )
    result = result_df.toArrow().sort_by("doc_id").to_pydict()
    assert result["removed_lines"] == ([[0]] * 6 + [[]] * 5) * 2 + [[]] * len(
        filler_texts
    )
    assert result["kept"] == ([False] * 6 + [True] * 5) * 2 + [True] * len(filler_texts)
