"""Tests for the q-gram filter against brute-force alignment of every window. Items and their edits are synthetic."""

import random
import re

import numpy as np
import pytest

from tapstar.llm import qgrams, queries
from tapstar.llm.decontamination import drop_contaminated, find_contamination
from tapstar.llm.qgrams import QGramIndex, MatchTolerance
from tests.llm.corpora import documents, given, make_edge_case_documents, generate_text
from tests.support import assert_same_rows, physical_plan, table

BENCHMARK_ITEMS = [(item_id, generate_text(100 + item_id, 35)) for item_id in range(6)]


def benchmark(spark, items):
    return table(spark, "item_id long, text string", items)


def min_edit_distance(pattern: str, text: str) -> int:
    text_chars = np.array(list(text))
    offsets = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for row, pattern_char in enumerate(pattern, 1):
        costs = np.append(
            row, np.minimum(costs[:-1] + (text_chars != pattern_char), costs[1:] + 1)
        )
        costs = np.minimum.accumulate(costs - offsets) + offsets
    return costs.min()


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "a", "b" + text[pos]]) + text[pos + 1 :]
    return text


@pytest.mark.parametrize(
    "tolerance",
    [
        MatchTolerance(24, 3, 4, 10),
        MatchTolerance(30, 5, 5, 12),
        MatchTolerance(12, 0, 6, 6),
    ],
)
@pytest.mark.parametrize("hits_at_once", [1 << 19, 20])
def test_search_has_no_false_negatives_or_false_positives(
    monkeypatch, tolerance, hits_at_once
):
    monkeypatch.setattr(qgrams, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(8)

    def random_string(length):
        return "".join(rng.choices("abcd", k=length))

    items = [random_string(length) for length in (5, 12, 17, 24, 31, 45)] + ["ab" * 16]
    index, n_matches = QGramIndex(items, tolerance), 0
    for _ in range(60):
        edited_item = apply_random_edits(
            rng.choice(items[1:]), rng.randint(0, tolerance.max_edits + 2), rng
        )
        text = (
            random_string(rng.choice([0, 3, 70]))
            + edited_item
            + random_string(rng.choice([0, 3, 70]))
        )
        expected, actual = {}, {}
        for item_idx, item in enumerate(items):
            window_size = min(len(item), tolerance.window)
            edits = min(
                min_edit_distance(item[start : start + window_size], text)
                for start in range(len(item) - window_size + 1)
            )
            if window_size >= tolerance.min_chars and edits <= tolerance.budget(
                window_size
            ):
                expected[item_idx] = edits
        for match in index.search(text):
            actual[match.item] = min(match.edits, actual.get(match.item, match.edits))
        assert actual == expected
        n_matches += len(actual)
    assert n_matches > 10


def test_match_offsets_are_code_points_in_original_text():
    item = BENCHMARK_ITEMS[0][1]
    prefix = "🙂 É --  "
    reformatted_item = item.upper().replace(" ", "!!\n")
    (match,) = QGramIndex([item], MatchTolerance()).search(
        f"{prefix}{reformatted_item}. {generate_text(1, 30)}"
    )
    assert match == (0, len(prefix), len(prefix) + len(reformatted_item), 0)


@pytest.mark.parametrize("block_chars", [1_000_000, 500])
def test_detects_contaminated_documents_and_keeps_clean_ones(spark, block_chars):
    item_texts = dict(BENCHMARK_ITEMS)
    contaminated_rows = [
        (
            1,
            f"{generate_text(1, 50)} {item_texts[0]} {generate_text(2, 50)} {item_texts[1]}",
        ),
        (
            2,
            f"{generate_text(3, 50)} {apply_random_edits(item_texts[2], 8, random.Random(1))}",
        ),
        (3, f"{item_texts[3][60:150]} {generate_text(4, 50)}"),
        (4, f"{generate_text(5, 60_000)} {item_texts[4]}"),
        (None, item_texts[5]),
        (None, item_texts[5]),
    ]
    clean_rows = [
        *make_edge_case_documents(),
        (5, f"{generate_text(6, 50)} {item_texts[0][:60]} yes"),
    ]
    benchmark_df = benchmark(
        spark,
        [
            *BENCHMARK_ITEMS,
            BENCHMARK_ITEMS[1],
            (6, item_texts[0]),
            (7, None),
            (8, ""),
            (9, "yes"),
            (10, "." * 99),
        ],
    )
    docs_df = documents(spark, contaminated_rows + clean_rows)
    result_df = find_contamination(
        docs_df, benchmark_df, block_chars=block_chars
    ).select("doc_id", "contaminated", "matches.item_id")
    expected = [
        (1, True, [0, 1, 6]),
        (2, True, [2]),
        (3, True, [3]),
        (4, True, [4]),
        *[(None, True, [5])] * 2,
    ]
    assert_same_rows(
        result_df, expected + [(doc_id, False, []) for doc_id, _ in clean_rows]
    )
    assert_same_rows(
        drop_contaminated(docs_df, benchmark_df, block_chars=block_chars),
        documents(spark, clean_rows),
    )


def test_empty_input(spark):
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    assert_same_rows(
        find_contamination(documents(spark, BENCHMARK_ITEMS[:1]), benchmark(spark, [])),
        [(0, False, [])],
    )


def test_benchmark_contamination_query_matches_reference_without_shuffle(
    spark, given_tables
):
    def normalize(text):
        return re.sub(r"[\W_]+", " ", text.lower()).strip()

    items = [normalize(text) for (text,) in given(given_tables, "benchmark", "text")]
    doc_texts = {
        doc_id: normalize(text)
        for doc_id, text in given(given_tables, "documents", "doc_id", "text")
    }
    result_df = queries.benchmark_contamination(spark, given_tables)
    expected = [
        (doc_id, any(item in text for item in items))
        for doc_id, text in doc_texts.items()
    ]
    assert_same_rows(result_df.drop("matches"), expected)
    assert "Exchange" not in physical_plan(result_df)
