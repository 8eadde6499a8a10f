"""Tests for document chunking against direct tokenizer output, and for sequence packing."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tapstar.llm import queries, tokens
from tapstar.llm.packing import (
    best_fit_decreasing,
    pack_pieces,
    pack_documents,
    assemble_sequences,
)
from tapstar.llm.pieces import TOKEN_ID_DTYPE, DocumentChunker
from tapstar.llm.tokens import get_tokenizer_path
from tests.llm.corpora import (
    documents,
    given,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, table


def reference_chunks(rows, tokenizer_name, chunk_size):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0],
            TOKEN_ID_DTYPE,
        )
        for chunk_idx, start in enumerate(range(0, len(ids), chunk_size)):
            yield doc_id, chunk_idx, start, len(ids[start : start + chunk_size]), ids[
                start : start + chunk_size
            ].tobytes()


def validate_sequence_lengths(packed_df, capacity):
    """Assert that every sequence is contiguous and within capacity, and return the sequence lengths."""
    sequence_lengths = defaultdict(int)
    placements_df = packed_df.fillna(0, "length").select(
        "sequence_id", "offset", "length"
    )
    for sequence_id, offset, length in sorted(placements_df.collect()):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return list(sequence_lengths.values())


@pytest.mark.parametrize(
    "name, by_word",
    [(queries.PRETRAINING_TOKENIZER, True), ("byte_bpe_50k.json", False)],
)
def test_chunks_match_tokenizer_output(spark, name, by_word):
    rows = [
        *make_edge_case_documents(),
        (1, "a " * 99),
        (2, "a " * 100),
        (3, "It's 12́ ́x\x1cy\x85z 's"),
    ]
    chunks_df = DocumentChunker(
        spark, get_tokenizer_path(name), 0, max_tokens=100, by_word=by_word
    ).pieces(documents(spark, rows))
    assert_same_rows(chunks_df.drop("ids_crc32"), reference_chunks(rows, name, 100))


def test_word_encoder_matches_tokenizer_despite_cache_eviction(monkeypatch):
    monkeypatch.setattr(tokens, "_MAX_REMEMBERED_WORDS", 500)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.PRETRAINING_TOKENIZER))
    rng = random.Random(3)
    encoder = tokens.WordEncoder(tokenizer)
    fragments = [*"aJÉßÿİΣ語7 \n\x1c\xa0.,!?'×\u030c", "'s", "<|endoftext|>", "the"]
    for _ in range(10):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(200)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_best_fit_picks_bin_with_least_remaining_capacity():
    bins, offsets = best_fit_decreasing(np.array([2, 12, 9, 9]), 20)
    assert bins.tolist() == [2, 1, 2, 2] and offsets.tolist() == [18, 0, 0, 9]


def test_merges_underfilled_bins_across_partitions(spark):
    chunks_df = spark.range(0, 40, numPartitions=40).selectExpr("id", "5 AS length")
    assert validate_sequence_lengths(
        pack_pieces(chunks_df, capacity=100, packer_items=64), 100
    ) == [100, 100]


def test_packs_edge_case_rows_and_preserves_columns(spark):
    rng = random.Random(7)
    rows = [(rng.randint(1, 60), 9) for _ in range(2000)] + [
        (None, None),
        (0, 9),
        (100, 9),
        (100, 9),
    ]
    chunks_df = with_conflicting_columns(table(spark, "length long, offset long", rows))
    packed_df = pack_pieces(chunks_df, capacity=100, packer_items=128)
    sequence_lengths = validate_sequence_lengths(packed_df, 100)
    assert len(sequence_lengths) < 1.03 * sum(sequence_lengths) / 100
    assert_same_rows(packed_df.drop("sequence_id", "offset"), chunks_df.drop("offset"))


def test_rejects_chunk_exceeding_capacity(spark):
    with pytest.raises(Exception, match="cut longer pieces first"):
        pack_pieces(table(spark, "length long", [(101,)]), capacity=100)


def test_sequences_contain_each_chunk_at_its_offset(spark):
    packed_df = pack_documents(
        documents(spark, make_edge_case_documents()), queries.pretraining_cutter(spark)
    )
    actual = [
        (
            chunk.doc_id,
            chunk.piece,
            row.ids[4 * chunk.offset : 4 * (chunk.offset + chunk.length)],
        )
        for row in assemble_sequences(packed_df).collect()
        for chunk in row.pieces
    ]
    assert_same_rows(actual, packed_df.select("doc_id", "piece", "ids"))


def test_empty_input(spark):
    assert (
        pack_documents(
            documents(spark, []), queries.pretraining_cutter(spark)
        ).collect()
        == []
    )


def test_packed_pieces_query_matches_reference(spark, given_tables):
    packed_df = queries.packed_pieces(spark, given_tables)
    expected = reference_chunks(
        given(given_tables, "documents", "doc_id", "text"),
        queries.PRETRAINING_TOKENIZER,
        2048,
    )
    assert_same_rows(
        packed_df.drop("sequence_id", "offset"),
        [(*metadata, zlib.crc32(ids)) for *metadata, ids in expected],
    )
    sequence_lengths = validate_sequence_lengths(packed_df, 2048)
    assert len(sequence_lengths) <= 1.02 * sum(sequence_lengths) / 2048 + 1
