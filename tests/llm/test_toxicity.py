"""Tests for the toxicity model on held-out rows. The toxic terms in these texts are invented."""

import math

import numpy as np
import pytest

from tapstar.llm import queries, toxicity
from tapstar.llm.ftrl import FtrlModel, log_count_ratios
from tapstar.llm.word_features import INTERCEPT, extract_features
from tests.llm.corpora import documents, given, make_edge_case_documents, generate_text
from tests.support import assert_same_rows, data_folder, table

LABELS_SCHEMA = "doc_id long, toxic int"


def make_sample_text(doc_id: int) -> str:
    """Return a text with two fixed marker words. Every third text is toxic: exactly one word separates the markers."""
    gap_text = generate_text(doc_id + 5000, 1 if doc_id % 3 == 0 else 3)
    return f"{generate_text(doc_id, 10)} Blorp {gap_text} snarf! {generate_text(doc_id + 7000, 10)}"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, make_sample_text(doc_id)) for doc_id in range(600)
    ] + make_edge_case_documents()
    labels = [(doc_id, int(doc_id % 3 == 0)) for doc_id in range(600)] + [
        (901, 0),
        (902, None),
        (None, 1),
        (0, 0),
    ]
    return toxicity.train_toxicity_model(
        documents(spark, rows),
        table(spark, LABELS_SCHEMA, labels),
        max_examples=450,
        shard_bytes=30_000,
    )


def test_learns_skip_grams_across_shards_with_sparse_weights(spark, model):
    scores = dict(
        model.score(
            documents(
                spark,
                [(doc_id, make_sample_text(doc_id)) for doc_id in range(600, 750)],
            )
        ).collect()
    )
    assert all((score >= 0.7) == (doc_id % 3 == 0) for doc_id, score in scores.items())
    assert len(model.features) < 100


def test_scores_edge_case_rows_and_long_texts_without_truncation(spark, model):
    rows = [
        *make_edge_case_documents(),
        (1, "filler " * 200_000 + make_sample_text(603)),
    ]
    scores = model.score(documents(spark, rows)).collect()
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[901] == dict(scores)[902] < 0.7 <= dict(scores)[1]


def test_model_round_trips_through_table(spark, model):
    docs_df = documents(
        spark, [(doc_id, make_sample_text(doc_id)) for doc_id in range(5)]
    )
    assert_same_rows(
        toxicity.ToxicityModel.from_table(model.to_table(spark)).score(docs_df),
        model.score(docs_df),
    )


def test_empty_training_set(spark):
    empty_model = toxicity.train_toxicity_model(
        documents(spark, []), table(spark, LABELS_SCHEMA, [])
    )
    assert empty_model.score(documents(spark, [])).collect() == []
    assert_same_rows(empty_model.score(documents(spark, [(1, "anything")])), [(1, 0.5)])


def test_two_ftrl_updates_match_manual_calculation():
    weights = FtrlModel(alpha=1, beta=1, l1=0.1, passes=1).fit(
        [np.array([0]), np.array([0])], [1, 1], n_features=2
    )
    first_step_weight = (0.5 - 0.1) / (1 + 0.5)
    gradient = 1 / (1 + math.exp(-first_step_weight)) - 1
    norm = math.hypot(0.5, gradient)
    assert weights.tolist() == pytest.approx(
        [(0.5 - gradient + (norm - 0.5) * first_step_weight - 0.1) / (1 + norm), 0]
    )


def test_generalizes_to_unseen_inflections(spark):
    def make_inflected_text(doc_id):
        return f"{generate_text(doc_id, 10)} {'plimber' if doc_id % 4 else 'Grözzle'}{generate_text(doc_id + 3000, 1)}."

    docs_df = documents(
        spark, [(doc_id, make_inflected_text(doc_id)) for doc_id in range(240)]
    )
    labels_df = table(
        spark, LABELS_SCHEMA, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)]
    )
    scores = (
        toxicity.train_toxicity_model(docs_df, labels_df)
        .score(docs_df.where("doc_id >= 200"))
        .collect()
    )
    assert all((score >= 0.7) == (doc_id % 4 == 0) for doc_id, score in scores)


def test_extracts_word_stem_bigram_and_skip_gram_features():
    n_words = 3
    n_stems = 2
    n_bigrams = 2
    n_skip_grams = 1
    assert (
        len(extract_features("ab ba Écoles"))
        == 1 + n_words + n_stems + n_bigrams + n_skip_grams
    )
    assert (
        extract_features("AB,\nba -- écoles!").tolist()
        == extract_features("ab ba Écoles").tolist()
    )
    assert (
        extract_features("").tolist()
        == extract_features(" ?! ").tolist()
        == [INTERCEPT]
    )


def test_chunked_hashing_does_not_split_words():
    assert (
        extract_features("onomatopoeia is long " * 60_000).tolist()
        == extract_features("onomatopoeia is long " * 2).tolist()
    )


def test_log_count_ratios_match_manual_calculation():
    examples = [
        np.array([0, 1]),
        np.array([0, 1, 3]),
        np.array([0, 2]),
        np.array([0, 2]),
    ]
    ratios = log_count_ratios(examples, [1, 1, 0, 0], n_features=5, smoothing=2)
    assert ratios.tolist() == pytest.approx([0, math.log(3), -math.log(3), 0, 0])


def test_toxicity_scores_query_held_out_precision_and_recall(spark):
    data_dir = data_folder("sf0.1")
    scores_pdf = queries.toxicity_scores(spark, data_dir).toPandas()
    scores_pdf["toxic"] = scores_pdf.doc_id.map(
        dict(given(data_dir, "labels", "doc_id", "toxic"))
    )
    held_out_pdf = scores_pdf[scores_pdf.held_out].dropna()
    assert held_out_pdf[held_out_pdf.predicted == 1].toxic.mean() > 0.9
    assert held_out_pdf[held_out_pdf.toxic == 1].predicted.mean() > 0.65
