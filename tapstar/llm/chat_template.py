"""Chat template and tokenizer. Each turn is formatted as ``<|im_start|>role<|im_sep|>text<|im_end|>``.

Text is escaped to prevent turn injection: backslashes are doubled, and a backslash is inserted after the first
character of anything resembling a special token of this or another common template. Escaping is reversible.
"""

import base64
import re
from collections.abc import Mapping
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import tiktoken

TURN_START, TEXT_START, TURN_END = MARKERS = (
    "<|im_start|>",
    "<|im_sep|>",
    "<|im_end|>",
)
_CONTROL_START_PATTERN = re.compile(r"\\|<(?=\||/?s>|</?SYS>>)|\[(?=/?INST\])")
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
# Pre-tokenization pattern that byte-level BPE applies before merging.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# _SPLIT_PATTERN overflows on very long runs, so text is encoded in chunks, split at word boundaries where possible.
_CHUNK_PATTERN = re.compile(r".{1,20000}(?= \S|\Z)|.{20000}", re.DOTALL)


def escape(text: str) -> str:
    """Escape backslashes and special tokens in the text."""
    return (
        _CONTROL_START_PATTERN.sub(r"\g<0>\\", text)
        if "\\" in text or "<" in text or "[" in text
        else text
    )


def unescape(text: str) -> str:
    """Reverse :func:`escape`."""
    return _ESCAPE_PATTERN.sub(r"\1", text) if "\\" in text else text


def parse_conversation(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into one ``(role, text)`` pair per turn."""
    turns = (
        turn.removeprefix(TURN_START).split(TEXT_START)
        for turn in formatted.split(TURN_END)[:-1]
    )
    return [(unescape(role), unescape(text)) for role, text in turns]


class ChatTokenizer:
    """Lossless byte-level tokenizer that assigns the three ids after its vocabulary to the special tokens."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if not all(bytes([byte]) in ranks for byte in range(256)):
            raise ValueError(
                "Chats need a byte-level tokenizer, with an id for every byte."
            )
        self.ranks = ranks
        self.markers = {
            marker.encode(): token_id
            for token_id, marker in enumerate(MARKERS, max(ranks.values()) + 1)
        }
        self.turn_start, self.text_start, self.turn_end = np.array(
            list(self.markers.values()), np.int32
        )[:, None]

    def encode_turn(self, role: str, text: str) -> tuple[np.ndarray, int]:
        """Return a turn's token ids and its header length. The text is followed by a single end token."""
        header = [self.turn_start, *self._encode(role), self.text_start]
        return np.concatenate([*header, *self._encode(text), self.turn_end]), sum(
            map(len, header)
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to formatted text, preserving special tokens and escapes."""
        tokens = self._spellings.take(ids)
        return (
            tokens.buffers()[-1][: tokens.total_values_length].to_pybytes().decode()
            if len(ids)
            else ""
        )

    def _encode(self, text: str) -> list[np.ndarray]:
        chunks = _CHUNK_PATTERN.findall(escape(text))
        return [
            self._encoding.encode_to_numpy(chunk, disallowed_special=()).view(np.int32)
            for chunk in chunks
        ]

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        markers = dict(zip(MARKERS, self.markers.values(), strict=True))
        return tiktoken.Encoding(
            "chat",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens=markers,
        )

    @cached_property
    def _spellings(self) -> pa.BinaryArray:
        id_to_token = {
            token_id: token
            for token, token_id in (*self.ranks.items(), *self.markers.items())
        }
        return pa.array(
            [
                id_to_token.get(token_id, b"")
                for token_id in range(max(id_to_token) + 1)
            ],
            pa.binary(),
        )


@lru_cache(maxsize=1)
def chat_tokenizer(rank_file: bytes) -> ChatTokenizer:
    """Build a tokenizer from the contents of a ``tiktoken`` rank file, cached across a worker's tasks."""
    entries = map(bytes.split, rank_file.splitlines())
    return ChatTokenizer(
        {base64.b64decode(token): int(rank) for token, rank in entries}
    )
