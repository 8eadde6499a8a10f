"""Tests for extendible hashing against a reference implementation, and for shard write/read round trips."""

import struct
from pathlib import Path

import xxhash

from tapstar.llm import queries, sharding
from tests.llm.corpora import documents, given, make_edge_case_documents, generate_text
from tests.support import assert_same_rows

ROWS = [(doc_id, generate_text(doc_id, doc_id % 40)) for doc_id in range(400)]


def reference_split(rows, max_bytes, prefix=""):
    def hash_bits(doc_id):
        return f"{xxhash.xxh64_intdigest(struct.pack('<q', doc_id), 42):064b}"

    bucket_rows = [
        (doc_id, text) for doc_id, text in rows if hash_bits(doc_id).startswith(prefix)
    ]
    n_bytes = sum(len(text.encode()) + sharding.ROW_BYTES for _, text in bucket_rows)
    if n_bytes <= max_bytes or len(bucket_rows) == 1:
        return [
            (
                f"b{prefix}",
                len(prefix),
                int(prefix or "0", 2),
                len(bucket_rows),
                n_bytes,
                n_bytes > max_bytes,
            )
        ]
    return reference_split(bucket_rows, max_bytes, prefix + "0") + reference_split(
        bucket_rows, max_bytes, prefix + "1"
    )


def test_splits_only_oversized_buckets(spark):
    expected = reference_split(ROWS, 200)
    assert max(depth for _, depth, *_ in expected) > 12
    assert_same_rows(sharding.plan_shards(documents(spark, ROWS), 200), expected)


def test_adding_a_row_changes_only_its_shard(spark):
    before_df = sharding.plan_shards(documents(spark, ROWS), 4000)
    after_df = sharding.plan_shards(documents(spark, [*ROWS, (1000, "x" * 3900)]), 4000)
    (assignment,) = (
        sharding.assign_shards(documents(spark, [(1000, None)]), before_df)
        .select("shard")
        .collect()
    )
    assert [row.shard for row in before_df.subtract(after_df).collect()] == [
        assignment.shard
    ]


def test_edge_case_rows_round_trip_with_one_file_per_shard(spark, output):
    docs_df = documents(spark, [*ROWS, *make_edge_case_documents()])
    directory_df = sharding.write_shards(docs_df, output, max_bytes=8000).where(
        "n_rows > 0"
    )
    written_df = sharding.read_shards(spark, output, docs_df.schema)
    assert_same_rows(written_df.drop("shard"), docs_df)
    assert_same_rows(
        written_df.groupBy("shard").count(), directory_df.select("shard", "n_rows")
    )
    oversized_df = written_df.join(directory_df.where("n_bytes > 8000"), "shard")
    assert_same_rows(oversized_df.select("doc_id", "oversized"), [(905, True)])
    assert len(list(Path(output, "shards").rglob("*.parquet"))) == directory_df.count()


def test_composite_key_splits_skewed_key(spark):
    docs_df = documents(spark, [(1, text) for _, text in ROWS])
    assert_same_rows(
        sharding.plan_shards(docs_df, 8000).select("shard", "oversized"), [("b", True)]
    )
    assert (
        sharding.plan_shards(docs_df, 8000, keys=["doc_id", "text"])
        .where("oversized")
        .isEmpty()
    )


def test_empty_input(spark, output):
    docs_df = documents(spark, [])
    assert_same_rows(sharding.write_shards(docs_df, output), [("b", 0, 0, 0, 0, False)])
    assert sharding.read_shards(spark, output, docs_df.schema).collect() == []


def test_document_shards_query_reports_row_sizes(spark, given_tables):
    expected_sizes = [
        (doc_id, len(text.encode()) + 8)
        for doc_id, text in given(given_tables, "documents", "doc_id", "text")
    ]
    assert_same_rows(
        queries.document_shards(spark, given_tables).select("doc_id", "row_bytes"),
        expected_sizes,
    )
