"""Tests for SimHash fingerprints and near-duplicate clusters against reference hashing and all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tapstar.llm import queries
from tapstar.llm.pigeonring import find_spanning_edges
from tapstar.llm.simhash import drop_near_duplicates, cluster_near_duplicates
from tests.llm.corpora import (
    reference_connected_components,
    documents,
    given,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows, table


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def reference_groups(fingerprints, max_distance):
    return reference_connected_components(
        fingerprints,
        (
            pair
            for pair in combinations(fingerprints, 2)
            if (pair[0] ^ pair[1]).bit_count() <= max_distance
        ),
    )


def reference_duplicate_classes(rows):
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = reference_groups({fingerprint for _, fingerprint in doc_fingerprints}, 4)
    for doc_id, fingerprint in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, other_fingerprint in doc_fingerprints
            if other_fingerprint in groups[fingerprint] and other_id is not None
        ]
        yield doc_id, fingerprint, min(member_ids, default=None)


def to_signed_long(value):
    return value - (value >> 63 << 64)


@pytest.mark.parametrize(
    "distance, bucket_size", [(4, 2048), (4, 12), (1, 4), (7, 2048), (0, 2048)]
)
def test_spanning_edges_preserve_components_with_skewed_buckets(
    spark, distance, bucket_size
):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(400):
        fingerprint = rng.getrandbits(64)
        fingerprints |= {
            fingerprint,
            fingerprint
            ^ sum(
                1 << bit for bit in rng.sample(range(64), distance + rng.randint(0, 1))
            ),
        }
    for n_bits in (7, 24):
        centre, variable_bits = rng.getrandbits(64), rng.sample(range(64), n_bits)
        fingerprints |= {
            centre ^ sum(rng.getrandbits(1) << bit for bit in variable_bits)
            for _ in range(150)
        }
    fingerprints_df = table(
        spark,
        "fingerprint long",
        [(to_signed_long(fingerprint),) for fingerprint in fingerprints],
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in find_spanning_edges(
            fingerprints_df, distance, bucket_size
        ).collect()
    ]
    assert reference_connected_components(fingerprints, edges) == reference_groups(
        fingerprints, distance
    )


def test_clusters_exact_duplicates_near_duplicates_and_edge_case_rows(spark):
    words = generate_text(1, 900).split()
    near_duplicate_rows = [
        (100 - step, " ".join(words[3 * step :])) for step in range(40)
    ]
    rows = [
        *near_duplicate_rows,
        *make_edge_case_documents(),
        *((200 + i, "Same  short TEXT") for i in range(50)),
    ]
    rows += [
        (None, "same short text"),
        (7, "one"),
        (8, "ÉCOLE a b c"),
        (9, "école a b c"),
    ]
    expected = list(reference_duplicate_classes(rows))
    clusters_df = cluster_near_duplicates(documents(spark, rows)).drop("document")
    assert_same_rows(
        clusters_df,
        [
            (doc_id, to_signed_long(fingerprint), canonical_id)
            for doc_id, fingerprint, canonical_id in expected
        ],
    )
    canonical_rows = [
        row
        for row, (doc_id, _, canonical_id) in zip(rows, expected, strict=True)
        if doc_id == canonical_id
    ]
    assert_same_rows(
        drop_near_duplicates(documents(spark, rows)), documents(spark, canonical_rows)
    )


def test_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_simhash_classes_query_matches_reference(spark, given_tables):
    expected = reference_duplicate_classes(
        given(given_tables, "documents", "doc_id", "text")
    )
    expected_hex = [
        (doc_id, f"{fingerprint:016x}", canonical_id)
        for doc_id, fingerprint, canonical_id in expected
    ]
    assert_same_rows(queries.simhash_classes(spark, given_tables), expected_hex)
