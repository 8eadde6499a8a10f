"""Format conversations as prefix trees so that shared leading turns are trained on only once.

Conversations are sorted by their turn hashes. Each then shares its longest prefix with its predecessor, so
appending its remaining turns builds the tree depth-first. Range partitioning and a per-tree token budget limit
skew: a system prompt used by a third of all chats is spread across many tasks and trees.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tapstar.llm.batches import to_list_array, iter_lists
from tapstar.llm.chat_template import (
    ChatTokenizer,
    chat_tokenizer,
    parse_conversation,
    unescape,
)
from tapstar.llm.text import null_to_empty

MAX_TREE_TOKENS = 8192
TRAINED_ROLE = "assistant"
_MAX_BATCH_TOKENS = 1 << 19
_INTERVAL_FIELDS = {"start": pa.int32(), "end": pa.int32()}
_TURN_FIELDS = {
    **_INTERVAL_FIELDS,
    "ancestors": pa.list_(pa.struct(_INTERVAL_FIELDS)),
    "n_conversations": pa.int32(),
}
_TOKEN_FIELDS = {
    "input_ids": pa.int32(),
    "position_ids": pa.int32(),
    "loss_mask": pa.bool_(),
}
_TREE_SCHEMA = pa.schema(
    {
        **{name: pa.list_(dtype) for name, dtype in _TOKEN_FIELDS.items()},
        "turns": pa.list_(pa.struct(_TURN_FIELDS)),
        "conversations": pa.list_(
            pa.struct({"conv_id": pa.int64(), "last_turn": pa.int32()})
        ),
    }
)
_CONVERSATION_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "formatted": pa.string(),
        "turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})),
        "loss_text": pa.string(),
        "n_tokens": pa.int64(),
        "n_shared_tokens": pa.int64(),
    }
)


def build_prefix_trees(
    conversations: DataFrame, tokenizer_path: str, max_tokens: int = MAX_TREE_TOKENS
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per prefix tree.

    The token-level columns are ``input_ids``, ``position_ids`` (relative to the token's conversation) and a
    ``loss_mask`` covering assistant text. ``turns`` holds each turn's ``start`` and exclusive ``end``, the intervals
    of the ``ancestors`` it attends to in addition to itself, and the ``n_conversations`` sharing it, which can be
    used as a loss weight. ``conversations`` holds each ``conv_id`` and the index of its ``last_turn``.

    Conversations are never split: one longer than ``max_tokens`` stays intact and its tree gets no more tokens.
    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role and text, and
    duplicate rows become repeated turns. Rows with a null id form one conversation. Other columns are ignored,
    and empty input produces no trees.
    """
    tokenizer_bc = conversations.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_bytes()
    )
    fields = [
        F.make_valid_utf8(null_to_empty(name)).alias(name) for name in ("role", "text")
    ]
    sorted_turns = F.sort_array(
        F.collect_list(
            F.struct(F.col("turn").isNull(), "turn", F.struct(*fields).alias("said"))
        )
    )
    key = F.struct(F.col("conv_id").cast("long").alias("conv_id")).alias("key")
    grouped_df = conversations.groupBy(key).agg(sorted_turns["said"].alias("said"))

    def build_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        if first_row := next(rows, None):
            trees = _build_trees(
                chain([first_row], rows), chat_tokenizer(tokenizer_bc.value), max_tokens
            )
            yield from _to_record_batches(
                trees, _TREE_SCHEMA, lambda tree: len(tree["input_ids"])
            )

    return _sort_by_shared_prefix(grouped_df).mapInArrow(
        build_partition, from_arrow_schema(_TREE_SCHEMA)
    )


def decode_conversations(trees: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each conversation as the model sees it, from the tokens its last turn attends to.

    Returns ``conv_id``, the ``formatted`` text, its ``turns`` as role and text, the unescaped ``loss_text`` selected
    by the loss mask, ``n_tokens``, and ``n_shared_tokens`` (those shared with other conversations in the tree).
    """
    tokenizer_bc = trees.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_bytes()
    )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokenizer = chat_tokenizer(tokenizer_bc.value)
            token_columns = iter_lists(batch["input_ids"]), iter_lists(
                batch["loss_mask"]
            )
            tree_rows = zip(
                *token_columns,
                batch["turns"].to_pylist(),
                batch["conversations"].to_pylist(),
                strict=True,
            )
            decoded = (
                row for tree in tree_rows for row in _decode_branches(*tree, tokenizer)
            )
            yield from _to_record_batches(
                decoded,
                _CONVERSATION_SCHEMA,
                lambda conversation: conversation["n_tokens"],
            )

    return (
        trees.select(*_TREE_SCHEMA.names)
        .drop("position_ids")
        .mapInArrow(decode_partition, from_arrow_schema(_CONVERSATION_SCHEMA))
    )


def _sort_by_shared_prefix(grouped_df: DataFrame) -> DataFrame:
    """Return ``conv_id`` and ``said``, sorting only conversations that share a first turn. The rest skip that shuffle."""
    first_turns = grouped_df.select(
        "key", F.xxhash64(F.col("said")[0]).alias("opening")
    )
    shared_first_turns = (
        first_turns.groupBy("opening").count().where(F.col("count") > 1)
    )
    shared_keys = (
        first_turns.join(shared_first_turns, "opening", "left_semi")
        .select("key")
        .hint("shuffle_hash")
    )
    unshared_df, shared_df = (
        grouped_df.join(shared_keys, "key", how) for how in ("left_anti", "left_semi")
    )
    hashed_df = shared_df.withColumn(
        "path", F.transform("said", lambda turn: F.xxhash64(turn))
    )
    sorted_df = hashed_df.repartitionByRange("path", "key").sortWithinPartitions(
        "path", "key"
    )
    return sorted_df.drop("path").union(unshared_df).select("key.conv_id", "said")


@dataclass
class _TreeBuilder:
    """Incrementally builds a prefix tree. Only the most recent conversation's ``branch`` can still be shared."""

    row: dict[str, list] = field(
        default_factory=lambda: {name: [] for name in _TREE_SCHEMA.names}
    )
    said: list[dict] = field(default_factory=list)
    branch: list[int] = field(default_factory=list)
    n_tokens: int = 0

    def shared_turns(self, messages: list[dict]) -> int:
        mismatches = (
            depth
            for depth, (old, new) in enumerate(zip(self.said, messages, strict=False))
            if old != new
        )
        return next(mismatches, min(len(self.said), len(messages)))

    def add(
        self,
        conv_id: int | None,
        messages: list[dict],
        new_turns: list[tuple[np.ndarray, int]],
    ) -> None:
        self.said, self.branch = messages, self.branch[: len(messages) - len(new_turns)]
        for ids, n_header in new_turns:
            self._append(
                ids,
                n_header,
                is_trained=messages[len(self.branch)]["role"] == TRAINED_ROLE,
            )
        for turn_index in self.branch:
            self.row["turns"][turn_index]["n_conversations"] += 1
        self.row["conversations"].append((conv_id, self.branch[-1]))

    def closed(self) -> dict:
        return self.row | {
            name: np.concatenate(self.row[name]) for name in _TOKEN_FIELDS
        }

    def _append(self, ids: np.ndarray, n_header: int, is_trained: bool) -> None:
        row, start = self.row, self.n_tokens
        ancestors = (
            _get_attention_intervals(row["turns"][self.branch[-1]])
            if self.branch
            else []
        )
        position = sum(interval["end"] - interval["start"] for interval in ancestors)
        self.branch.append(len(row["turns"]))
        row["turns"].append(
            {
                "start": start,
                "end": start + len(ids),
                "ancestors": ancestors,
                "n_conversations": 0,
            }
        )
        row["input_ids"].append(ids)
        row["position_ids"].append(
            np.arange(position, position + len(ids), dtype=np.int32)
        )
        row["loss_mask"].append(np.zeros(len(ids), bool))
        row["loss_mask"][-1][n_header:-1] = is_trained
        self.n_tokens += len(ids)


def _get_attention_intervals(turn: dict) -> list[dict]:
    """Return the token intervals of a turn and its ancestors, merging adjacent intervals."""
    ancestors = turn["ancestors"]
    if ancestors and ancestors[-1]["end"] == turn["start"]:
        return [*ancestors[:-1], {"start": ancestors[-1]["start"], "end": turn["end"]}]
    return [*ancestors, {"start": turn["start"], "end": turn["end"]}]


def _build_trees(
    conversations: Iterator[dict], tokenizer: ChatTokenizer, max_tokens: int
) -> Iterator[dict]:
    tree = _TreeBuilder()
    for conversation in conversations:
        messages = conversation["said"]
        n_shared = tree.shared_turns(messages)
        new_turns = [tokenizer.encode_turn(**turn) for turn in messages[n_shared:]]
        is_too_long = (
            new_turns
            and tree.n_tokens + sum(len(ids) for ids, _ in new_turns) > max_tokens
        )
        # Duplicate conversations add no tokens, so also cap the number of conversations per tree.
        if tree.said and (
            not n_shared or is_too_long or len(tree.row["conversations"]) >= max_tokens
        ):
            yield tree.closed()
            tree, new_turns = (
                _TreeBuilder(),
                [tokenizer.encode_turn(**turn) for turn in messages[:n_shared]]
                + new_turns,
            )
        tree.add(conversation["conv_id"], messages, new_turns)
    yield tree.closed()


def _decode_branches(
    ids: np.ndarray,
    loss_mask: np.ndarray,
    turns: list[dict],
    conversations: list[dict],
    tokenizer: ChatTokenizer,
) -> Iterator[dict]:
    lengths = [turn["end"] - turn["start"] for turn in turns]
    is_shared = np.repeat([turn["n_conversations"] > 1 for turn in turns], lengths)
    for conversation in conversations:
        spans = [
            slice(interval["start"], interval["end"])
            for interval in _get_attention_intervals(turns[conversation["last_turn"]])
        ]
        branch_ids, trained_mask, shared_mask = (
            np.concatenate([values[span] for span in spans])
            for values in (ids, loss_mask, is_shared)
        )
        formatted = tokenizer.decode(branch_ids)
        yield {
            "conv_id": conversation["conv_id"],
            "formatted": formatted,
            "turns": parse_conversation(formatted),
            "loss_text": unescape(tokenizer.decode(branch_ids[trained_mask])),
            "n_tokens": len(branch_ids),
            "n_shared_tokens": np.count_nonzero(shared_mask),
        }


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema, count_tokens: Callable
) -> Iterator[pa.RecordBatch]:
    buffer, n_tokens = [], 0
    for row in rows:
        buffer.append(row)
        n_tokens += count_tokens(row)
        if n_tokens >= _MAX_BATCH_TOKENS:
            yield _batch(buffer, schema)
            buffer, n_tokens = [], 0
    if buffer:
        yield _batch(buffer, schema)


def _batch(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    def build_column(name: str, dtype: pa.DataType) -> pa.Array:
        values = [row[name] for row in rows]
        return (
            to_list_array(values) if name in _TOKEN_FIELDS else pa.array(values, dtype)
        )

    return pa.record_batch(
        list(map(build_column, schema.names, schema.types)), schema=schema
    )
