"""Tests for quality metrics and thresholds against manually computed values."""

import re

from tapstar.llm import queries
from tapstar.llm.quality_rules import Threshold, evaluate_quality, filter_by_quality
from tests.llm.corpora import (
    PYTHON_PLAN_NODE_PATTERN,
    documents,
    given,
    make_edge_case_documents,
    generate_text,
)
from tests.support import (
    assert_defined_as,
    assert_same_rows,
    data_folder,
    physical_plan,
)

EIGHT_WORDS = "a b c d e f g h"


def test_computes_quality_metrics(spark):
    expected = {
        None: (0, 0, 0, 0, 0),
        " \n\t\n": (0, 0, 0, 0, 0),
        "é🙂 x\x0b<a>|#": (2, 9, 4, 0, 0),
        "x\n\nx\n\nx \nx": (4, 4, 0, 2, 0),
        f"{EIGHT_WORDS} z {EIGHT_WORDS}": (17, 17, 0, 0, 16),
        f"{EIGHT_WORDS} i\n{EIGHT_WORDS}\ti j": (19, 19, 0, 0, 18),
        f"{EIGHT_WORDS} {EIGHT_WORDS.upper()}": (16, 16, 0, 0, 0),
        "w " * 8: (8, 8, 0, 0, 0),
        "w " * 9: (9, 9, 0, 0, 9),
    }
    evaluated_df = evaluate_quality(documents(spark, enumerate(expected)))
    metrics_df = evaluated_df.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert_same_rows(
        metrics_df,
        [(doc_id, *metrics) for doc_id, metrics in enumerate(expected.values())],
    )


def test_each_threshold_flags_its_violation(spark):
    clean_text = generate_text(1, 40)
    sentences = [generate_text(seed, 8) for seed in range(10)]
    expected = {
        clean_text: [],
        generate_text(1, 20): [],
        clean_text + "#" * 10: [],
        clean_text + "#" * 11: ["symbols"],
        generate_text(1, 19): ["too_short"],
        f"{clean_text} {clean_text}": ["repeated_passages"],
        clean_text + "z" * 600: ["word_length"],
        re.sub(r"\b(the|of|and) ", "", clean_text): ["stop_words"],
        clean_text.upper(): ["shouting"],
        clean_text + "\nmore" * 4: ["repeated_lines"],
        "\n".join(f" - {sentence}" for sentence in sentences): ["bullet_lines"],
        "\n".join(f"{sentence}... " for sentence in sentences): ["cut_lines"],
    }
    evaluated_df = evaluate_quality(documents(spark, enumerate(expected))).select(
        "doc_id", "broken", "kept"
    )
    assert_same_rows(
        evaluated_df,
        [
            (doc_id, violations, not violations)
            for doc_id, violations in enumerate(expected.values())
        ],
    )


def test_custom_thresholds(spark):
    docs_df = documents(spark, [(1, "aa bb"), (2, "aa bbb"), (3, "aa bb cc dd")])
    thresholds = [
        Threshold("long", "n_words", most=3),
        Threshold("wide", "word_chars", "n_words", most=2),
    ]
    assert_same_rows(
        evaluate_quality(docs_df, thresholds).select("doc_id", "broken"),
        [(1, []), (2, ["wide"]), (3, ["long"])],
    )
    assert filter_by_quality(docs_df, []).count() == 3


def test_handles_edge_case_rows_and_preserves_columns(spark):
    docs_df = documents(spark, make_edge_case_documents())
    assert evaluate_quality(docs_df).count() == len(make_edge_case_documents())
    assert_same_rows(filter_by_quality(docs_df), docs_df.where("length(text) > 100"))
    assert evaluate_quality(documents(spark, [])).collect() == []


def test_quality_verdicts_query_runs_in_one_pass_without_python_udfs(
    spark, given_tables
):
    verdicts_df = queries.quality_verdicts(spark, given_tables)
    assert_defined_as(verdicts_df, "quality_verdicts", given_tables)
    assert not re.search(
        f"{PYTHON_PLAN_NODE_PATTERN}|Exchange|Join", physical_plan(verdicts_df)
    )


def test_rules_agree_with_labels(spark):
    data_dir = data_folder("sf0.01")
    verdicts_pdf = queries.quality_verdicts(spark, data_dir).toPandas()
    verdicts_pdf["quality"] = verdicts_pdf.doc_id.map(
        dict(given(data_dir, "labels", "doc_id", "quality"))
    )
    assert (
        verdicts_pdf[
            (verdicts_pdf.quality == 1) & ~verdicts_pdf.base_failed
        ].kept.mean()
        > 0.98
    )
    assert verdicts_pdf[verdicts_pdf.quality == 0].kept.mean() < 0.05
