"""Tokenisation on executors, using a ``tokenizers`` definition file that only needs to exist on the driver."""

import json
import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

_MAX_REMEMBERED_WORDS = 1_000_000
_WORD_BATCH_SIZE = 500
_LETTER_PATTERN = "[A-Za-zÀ-ÖØ-öø-ÿ]"


def get_tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer definition (a few megabytes) with truncation and padding disabled."""
    definition = json.loads(Path(path).read_text(encoding="utf-8"))
    return spark.sparkContext.broadcast(
        json.dumps({**definition, "truncation": None, "padding": None})
    )


def load_tokenizer(tokenizer_broadcast: Broadcast) -> Tokenizer:
    """Load the broadcast tokenizer in a task. Parallelism is off by default because each task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Tokenizer.from_str(tokenizer_broadcast.value)


class TextEncoder:
    """Encodes each text with a single tokenizer call."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        encoded = [
            self.tokenizer.encode(text.as_py(), add_special_tokens=False).ids
            for text in texts
        ]
        return np.fromiter(chain.from_iterable(encoded), np.uint32), np.cumsum(
            [0, *map(len, encoded)]
        )


class WordEncoder(TextEncoder):
    """Encodes each distinct word once and caches its token ids.

    Matches :class:`TextEncoder` for a BPE tokenizer that drops whitespace, encodes each run of letters
    independently and uses an end-of-word suffix.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        if not (suffix := getattr(tokenizer.model, "end_of_word_suffix", None)):
            raise ValueError(
                "Only a tokenizer that marks the ends of words can encode by word."
            )
        self.ends_word = np.zeros(tokenizer.get_vocab_size(), bool)
        self.ends_word[
            [
                token_id
                for token, token_id in tokenizer.get_vocab().items()
                if token.endswith(suffix)
            ]
        ] = True
        self.words = pa.array([], pa.large_string())
        self.ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        word_lists = pc.ascii_split_whitespace(
            pc.replace_substring_regex(
                texts, f"({_LETTER_PATTERN})([,.:;!?])", r"\1 \2"
            )
        )
        occurrences = word_lists.flatten().dictionary_encode()
        token_ids = self._look_up(occurrences.dictionary.cast(pa.large_string())).take(
            occurrences.indices
        )
        return token_ids.flatten().to_numpy(), token_ids.offsets.to_numpy()[
            word_lists.offsets.to_numpy()
        ].astype(np.int64)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        if len(self.words) > _MAX_REMEMBERED_WORDS:
            # Evict the newest entries: the cache is in first-seen order, so frequent words tend to be at the front.
            self.words, self.ids = (
                self.words[: _MAX_REMEMBERED_WORDS // 2],
                self.ids[: _MAX_REMEMBERED_WORDS // 2],
            )
        cache_indices = pc.index_in(words, self.words).fill_null(-1).to_numpy().copy()
        misses = np.flatnonzero(cache_indices < 0)
        is_alpha = np.asarray(
            pc.match_substring_regex(words.take(misses), f"^{_LETTER_PATTERN}+$")
        )
        for indices, encode in (
            (misses[is_alpha], self._encode_plain),
            (misses[~is_alpha], self._encode_any),
        ):
            new_words = words.take(indices)
            cache_indices[indices] = len(self.words) + np.arange(len(new_words))
            encoded = [
                encode(new_words[i : i + _WORD_BATCH_SIZE].to_pylist())
                for i in range(0, len(new_words), _WORD_BATCH_SIZE)
            ]
            self.words, self.ids = pa.concat_arrays(
                [self.words, new_words]
            ), pa.concat_arrays([self.ids, *encoded])
        return self.ids.take(cache_indices)

    def _encode_plain(self, words: list[str]) -> pa.ListArray:
        """Encode alphabetic words as one text, which is twice as fast; each has one end-of-word token to split on."""
        (encoding,) = self.tokenizer.encode_batch_fast(
            [" ".join(words)], add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.uint32)
        return pa.ListArray.from_arrays(
            np.append(0, np.flatnonzero(self.ends_word[ids]) + 1).astype(np.int32), ids
        )

    def _encode_any(self, words: list[str]) -> pa.ListArray:
        encoding = self.tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(
            np.array(encoding.word_ids, np.int32), np.arange(len(words) + 1)
        )
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), np.array(encoding.ids, np.uint32)
        )
