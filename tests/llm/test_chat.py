"""Tests for chat prefix trees: lossless round trips and per-token attention. All chat turns are synthetic."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapstar.llm import queries
from tapstar.llm.chat_template import MARKERS, escape, unescape
from tapstar.llm.chat_trees import build_prefix_trees, decode_conversations
from tapstar.llm.tokens import get_tokenizer_path
from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.support import assert_same_rows, table

CONTROL_TOKENS = (
    *MARKERS,
    "<|endoftext|>",
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
)
SYSTEM = ("system", "Be brief.")
QUESTION = ("user", "Which way?")


@pytest.fixture(scope="module")
def tokenizer():
    return get_tokenizer_path(queries.CHAT_TOKENIZER)


def make_turns_df(spark, rows):
    return with_conflicting_columns(
        table(spark, "conv_id long, turn long, role string, text string", rows)
    )


def make_conversations_df(spark, conversations):
    rows = [
        (conv_id, turn, *message)
        for conv_id, turns in conversations.items()
        for turn, message in enumerate(turns)
    ]
    return make_turns_df(spark, reversed(rows))


def collect_conversations(trees_df, tokenizer):
    return {
        row.conv_id: row for row in decode_conversations(trees_df, tokenizer).collect()
    }


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.sampled_from([*CONTROL_TOKENS, "\\", "<", "|", "[", "\n", "s>", "é"])
    ).map("".join)
)
def test_escape_is_reversible_and_leaves_no_control_tokens(text):
    assert unescape(escape(text)) == text
    assert not any(token in escape(text) for token in CONTROL_TOKENS)


def test_deduplicates_shared_turns_and_isolates_branches(spark, tokenizer):
    conversations = {
        1: [
            SYSTEM,
            QUESTION,
            ("assistant", "Left."),
            ("user", "Sure?"),
            ("assistant", "Yes."),
        ],
        2: [SYSTEM, QUESTION, ("assistant", "Right.")],
        3: [SYSTEM, QUESTION, ("assistant", "Right.")],
        4: [SYSTEM, QUESTION],
        5: [SYSTEM, ("user", "When?"), ("assistant", "Right.")],
    }
    (tree,) = build_prefix_trees(
        make_conversations_df(spark, conversations), tokenizer
    ).collect()
    assert sorted(turn.n_conversations for turn in tree.turns) == [
        1,
        1,
        1,
        1,
        1,
        2,
        4,
        5,
    ]
    assert [turn.start for turn in tree.turns] == [
        0,
        *(turn.end for turn in tree.turns[:-1]),
    ]
    for conv_id, last_turn_idx in tree.conversations:
        (standalone_tree,) = build_prefix_trees(
            make_conversations_df(spark, {conv_id: conversations[conv_id]}), tokenizer
        ).collect()
        last_turn = tree.turns[last_turn_idx]
        attended_indices = [
            i
            for interval in (*last_turn.ancestors, last_turn)
            for i in range(interval.start, interval.end)
        ]
        assert [
            tree.input_ids[i] for i in attended_indices
        ] == standalone_tree.input_ids
        assert [
            tree.loss_mask[i] for i in attended_indices
        ] == standalone_tree.loss_mask
        assert [tree.position_ids[i] for i in attended_indices] == list(
            range(len(attended_indices))
        )


def test_tree_size_is_bounded_with_common_prefix_and_many_duplicates(spark, tokenizer):
    conversations = {
        conv_id: [SYSTEM, ("assistant", generate_text(min(conv_id, 40), 5))]
        for conv_id in range(300)
    }
    trees_df = build_prefix_trees(
        make_conversations_df(spark, conversations), tokenizer, max_tokens=100
    )
    assert all(
        len(tree.input_ids) <= 100 and len(tree.conversations) <= 100
        for tree in trees_df.collect()
    )
    assert {
        conv_id: row.turns
        for conv_id, row in collect_conversations(trees_df, tokenizer).items()
    } == conversations


def test_edge_case_rows_round_trip(spark, tokenizer):
    injection_text = "\\".join(CONTROL_TOKENS) + " 🙂\r\n\\"
    long_text = generate_text(1, 20_000) + " " * 1_100_000 + "a" * 100_000
    rows = [
        *[
            (1, 0, "user", injection_text),
            (1, 1, "assistant", injection_text),
            (1, 2, injection_text, ""),
            (1, 3, "assistant", "<"),
        ],
        *[
            (2, None, "user", "last"),
            (2, 5, None, None),
            (2, 7, "user", "b"),
            (2, 7, "user", "a"),
        ],
        *[(3, 0, "assistant", long_text), (3, 0, "assistant", long_text)],
        (None, 0, "assistant", None),
    ]
    decoded = collect_conversations(
        build_prefix_trees(make_turns_df(spark, rows), tokenizer), tokenizer
    )
    assert {
        conv_id: (row.turns, row.loss_text) for conv_id, row in decoded.items()
    } == {
        1: (
            [
                ("user", injection_text),
                ("assistant", injection_text),
                (injection_text, ""),
                ("assistant", "<"),
            ],
            injection_text + "<",
        ),
        2: ([("", ""), ("user", "a"), ("user", "b"), ("user", "last")], ""),
        3: ([("assistant", long_text)] * 2, long_text * 2),
        None: ([("assistant", "")], ""),
    }
    assert decoded[None].formatted == "<|im_start|>assistant<|im_sep|><|im_end|>"


def test_chat_digests(spark):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    digests_df = queries.chat_digests(
        make_conversations_df(spark, {7: [("user", "é"), ("assistant", "</s>🙂")]})
    )
    expected = (
        7,
        2,
        sha256_hex("user\né\nassistant\n</s>🙂\n"),
        5,
        sha256_hex("</s>🙂"),
        2 * 32 + 13 + 7,
    )
    assert_same_rows(digests_df.drop("n_tokens", "n_shared_tokens"), [expected])
    assert queries.chat_digests(make_conversations_df(spark, {})).collect() == []


def test_rejects_lossy_tokenizer(spark, tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\nYg== 1\n")
    with pytest.raises(Exception, match="byte-level tokenizer"):
        build_prefix_trees(
            make_conversations_df(spark, {1: [SYSTEM]}), str(tmp_path / "ranks")
        ).collect()
