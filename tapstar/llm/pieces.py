"""Tokenize documents and split those that exceed the training sequence length."""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapstar.llm.batches import slice_by_size, concat_ranges
from tapstar.llm.text import null_to_empty
from tapstar.llm.tokens import (
    TextEncoder,
    WordEncoder,
    load_tokenizer,
    broadcast_tokenizer,
)

MAX_SEQUENCE_TOKENS = 2048
TOKEN_ID_DTYPE = np.dtype("<u4")
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
_MAX_BATCH_BYTES = 4 << 20


class DocumentChunker:
    """Tokenizes each document, appends ``end_id`` and splits the result into pieces of ``max_tokens``.

    Only a document's last piece may be shorter. Each piece has a ``doc_id``, a zero-based ``piece`` index, ``start``
    (its token offset in the document), ``length``, and ``ids_crc32``, the checksum of its ``ids``. The ``ids`` are
    little-endian unsigned 32-bit integers and are included only if ``with_ids`` is set. Set ``by_word`` if the
    tokenizer is compatible with :class:`WordEncoder`, which produces the same ids several times faster.

    A null or empty text yields one piece containing only ``end_id``. Long texts are not truncated. Null ids and
    duplicate rows each produce their own pieces, other columns are ignored, and empty input produces no rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        tokenizer_path: str,
        end_id: int,
        max_tokens: int = MAX_SEQUENCE_TOKENS,
        by_word: bool = False,
        with_ids: bool = True,
    ):
        self.tokenizer = broadcast_tokenizer(spark, tokenizer_path)
        self.encoder = WordEncoder if by_word else TextEncoder
        self.end_id = end_id
        self.max_tokens = max_tokens
        self.schema = StructType.fromDDL(_PIECE_SCHEMA + ", ids binary" * with_ids)

    def pieces(self, documents: DataFrame) -> DataFrame:
        """Tokenize and split the documents, returning one row per piece."""
        return self.texts(documents).mapInArrow(self.cut, self.schema)

    @staticmethod
    def texts(documents: DataFrame) -> DataFrame:
        """Select and normalise the ``doc_id`` and ``text`` columns that :meth:`cut` expects."""
        return documents.select(
            F.col("doc_id").cast("long"),
            F.make_valid_utf8(null_to_empty("text")).alias("text"),
        )

    def cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Tokenize one partition's texts and yield batches of pieces."""
        encoder = self.encoder(load_tokenizer(self.tokenizer))
        for batch in batches:
            for row_slice in slice_by_size(
                pc.binary_length(batch["text"]).to_numpy(), _MAX_BATCH_BYTES
            ):
                ids, offsets = encoder.encode(batch["text"][row_slice])
                terminated_ids = np.insert(ids, offsets[1:], self.end_id).astype(
                    TOKEN_ID_DTYPE, copy=False
                )
                yield self._cut_ids(
                    batch["doc_id"][row_slice], terminated_ids, np.diff(offsets) + 1
                ).select(self.schema.names)

    def _cut_ids(
        self, doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray
    ) -> pa.RecordBatch:
        piece_counts = -(-doc_lengths // self.max_tokens)
        doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
        piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        lengths = np.minimum(
            doc_lengths[doc_indices] - piece_indices * self.max_tokens, self.max_tokens
        )
        byte_offsets = (
            np.append(0, np.cumsum(lengths)) * TOKEN_ID_DTYPE.itemsize
        ).astype(np.int32)
        piece_bytes = pa.Array.from_buffers(
            pa.binary(),
            len(lengths),
            [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)],
        )
        return pa.record_batch(
            {
                "doc_id": doc_ids.take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * self.max_tokens,
                "length": lengths,
                "ids_crc32": [zlib.crc32(piece.as_buffer()) for piece in piece_bytes],
                "ids": piece_bytes,
            }
        )
