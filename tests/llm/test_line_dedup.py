"""Tests for line deduplication against a reference implementation, and for its store of sorted runs."""

import random
import re
from collections import defaultdict
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import pyarrow.parquet as pq
import pytest

from tapstar.llm import queries
from tapstar.llm.line_dedup import restore_document_schema, dedup_batch, dedup_lines
from tapstar.llm.line_runs import LineRunStore
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    PYTHON_PLAN_NODE_PATTERN,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import (
    assert_defined_as,
    assert_same_rows,
    interrupted_at,
    physical_plan,
    table,
)

BOILERPLATE_LINE = "This notice is long enough to count as a line."


def reference_line_dedup(rows):
    def normalize(line):
        return line.strip(" \t\n\v\f\r").translate(
            str.maketrans(ascii_uppercase, ascii_lowercase)
        )

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    owner_by_line = {
        line: max(ids - {None})
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 40 and len(ids) >= 5
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if owner_by_line.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, len(lines), len(lines) - len(kept_lines), text and "\n".join(
            kept_lines
        )


def make_line_hashes_df(spark, rows):
    return table(spark, "doc_id long, line_hash binary", rows)


@pytest.mark.parametrize("batches", [1, 5])
def test_keeps_frequent_lines_only_in_document_with_max_id(spark, batches):
    rng = random.Random(4)
    line_pool = [generate_text(seed, 9) for seed in range(45)]
    line_pool += [
        BOILERPLATE_LINE,
        f"\t{BOILERPLATE_LINE.upper()} \r",
        "é" * 39,
        "é" * 40,
        "É" * 40,
        "",
        "🙂" * 39,
    ] * 2
    rows = [
        (doc_id, "\n".join(rng.choices(line_pool, k=rng.randint(1, 8))))
        for doc_id in range(60)
    ]
    rows += [
        *make_edge_case_documents(),
        (None, BOILERPLATE_LINE),
        (3, f"other\n{BOILERPLATE_LINE}"),
        (950, f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}"),
    ]
    rows += [(951, generate_text(951, 20))] * 6 + [(952, generate_text(951, 20))]
    result_df = dedup_lines(documents(spark, rows), batches=batches)
    assert_same_rows(result_df.drop("others"), reference_line_dedup(rows))
    assert not re.search(PYTHON_PLAN_NODE_PATTERN, physical_plan(result_df))
    assert_same_rows(
        restore_document_schema(result_df, CONFLICTING_COLUMNS).distinct(),
        [CONFLICTING_COLUMNS],
    )


def test_incremental_dedup_counts_earlier_batches_and_keeps_first_owner(spark, output):
    def count_dropped_lines(batch_id, doc_ids):
        docs_df = documents(
            spark, [(doc_id, f"own\n{BOILERPLATE_LINE}") for doc_id in doc_ids]
        )
        return dict(
            dedup_batch(docs_df, LineRunStore(spark, output), batch_id)
            .select("doc_id", "n_dropped")
            .collect()
        )

    assert (
        count_dropped_lines(0, [1, 2, 3])
        == count_dropped_lines(0, [1, 2, 3])
        == {1: 0, 2: 0, 3: 0}
    )
    assert count_dropped_lines(1, [4, 5]) == {4: 1, 5: 1}


def test_runs_are_sorted_compacted_and_never_shuffled(spark, output):
    store = LineRunStore(spark, output, runs_per_level=2)

    def add_batch(batch_id):
        store.add(
            batch_id,
            make_line_hashes_df(
                spark,
                [
                    (batch_id, bytes([value]))
                    for value in range(20 * batch_id, 20 * batch_id + 30)
                ],
            ),
        )

    add_batch(0)
    with interrupted_at("level1"):
        add_batch(1)
    for batch_id in range(1, 5):
        add_batch(batch_id)
    assert [run[:3] for run in store.live()] == [(2, 0, 3), (0, 4, 4)]
    merged = {
        line_hash[0]: tuple(entry) for line_hash, *entry in store.merged().collect()
    }
    assert len(merged) == 110 and (merged[0], merged[25], merged[35], merged[85]) == (
        (1, 0),
        (2, 0),
        (1, 1),
        (2, 3),
    )
    for path in Path(output).rglob("*.parquet"):
        hashes = pq.read_table(path)["line_hash"].to_pylist()
        assert hashes == sorted(hashes)

    unseen_df = store.unseen(
        make_line_hashes_df(
            spark, [(1, bytes([7])), (2, bytes([105])), (3, bytes([200]))]
        )
    )
    plan = physical_plan(unseen_df)
    assert (
        len(re.findall("SortMergeJoin.*LeftAnti", plan)) == 2
        and plan.count("Exchange") == 1
    )
    assert_same_rows(unseen_df.select("doc_id"), [(3,)])


def test_empty_input(spark):
    assert dedup_lines(documents(spark, [])).collect() == []


def test_deduplicated_lines_query_matches_reference(spark, given_tables):
    assert_defined_as(
        queries.deduplicated_lines(spark, given_tables),
        "deduplicated_lines",
        given_tables,
    )
