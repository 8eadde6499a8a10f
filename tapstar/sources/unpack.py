"""Decode files stored in a binary column.

Spark cannot read Parquet from a column or decode malformed UTF-16, so this step runs in Python over
Arrow batches. It only opens each file and splits it into blocks. Spark then distributes the blocks
across the cluster, validates the headers and parses the lines.
"""

import codecs
import io
import math
import sys
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapstar.sources.manifest import PARQUET, TEXT

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Target block size in characters. For Parquet, it is estimated from the characters per value below.
BLOCK_SIZE = 4 << 20
_CHARACTERS_PER_VALUE = 16
# Parquet files of up to this many blocks are buffered in memory; larger ones are decoded twice instead.
_MAX_BUFFERED_BLOCKS = 16

_BLOCK_SCHEMA = (
    "encoding string, first_line string, parquet_columns array<string>, "
    "block int, size bigint, text string, records array<array<string>>"
)
_EMPTY_BLOCK = {"size": 0, "text": "", "rows": pa.array([], pa.list_(pa.string()))}


def read_headers(files_df: DataFrame) -> DataFrame:
    """Return each file's header as a single empty block, with the same schema as :func:`read_blocks`."""
    return _unpack(files_df, None)


def read_blocks(files_df: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Split each file's ``content`` into blocks of whole lines (``text``) or rows (``records``), numbered from 0.

    Every block includes its file's header: ``encoding`` and ``first_line`` for text, or ``parquet_columns``
    for Parquet unless the file is corrupt. A file with no rows produces one block of ``size`` 0.
    """
    return _unpack(files_df, block_size)


def lines_to_blocks(lines_df: DataFrame, charset: str) -> DataFrame:
    """Decode the raw ``line`` values of a scan into blocks by ``uri`` and ``split``, skipping header lines."""
    blocks_df = lines_df.mapInArrow(
        partial(_decode_lines, charset=charset), "uri string, text string"
    )
    return blocks_df.withColumn("records", F.array())


def rows_to_blocks(df: DataFrame) -> DataFrame:
    """Convert scanned Parquet rows, each prefixed with its file's ``uri``, into blocks of ``records``."""
    return df.mapInArrow(
        _format_rows, "uri string, records array<array<string>>"
    ).withColumn("text", F.lit(""))


def format_java_double(value: float) -> str:
    """The shortest digits that read back equal, laid out as the JVM does: ``71.0``, ``2.00100411E8``."""
    if not math.isfinite(value):
        return repr(value).replace("nan", "NaN").replace("inf", "Infinity")
    if value == 0 or 1e-3 <= abs(value) < 1e7:
        return repr(value)
    mantissa, exponent = np.format_float_scientific(value, trim="0").split("e")
    return f"{mantissa}E{int(exponent)}"


def _unpack(df: DataFrame, block_size: int | None) -> DataFrame:
    schema = StructType(
        [*df.drop("content").schema, *StructType.fromDDL(_BLOCK_SCHEMA)]
    )
    map_fn = partial(
        _unpack_batches, schema=to_arrow_schema(schema), block_size=block_size
    )
    return df.withColumn(
        "content", F.when(F.col("format").isNotNull(), F.col("content"))
    ).mapInArrow(map_fn, schema)


def _unpack_batches(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema, block_size: int | None
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pending, pending_size = [], 0
        for file_info, content in zip(
            batch.drop_columns("content").to_pylist(), batch["content"], strict=True
        ):
            for block in _iter_file_blocks(file_info, content.as_buffer(), block_size):
                pending.append(block)
                pending_size += block["size"]
                if pending_size >= BLOCK_SIZE:
                    yield _to_record_batch(pending, schema)
                    pending, pending_size = [], 0
        if pending:
            yield _to_record_batch(pending, schema)


def _to_record_batch(blocks: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from blocks. Rows stay in Arrow arrays to avoid conversion to Python objects."""
    rows = [block["rows"] for block in blocks]
    records = pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, rows)]), pa.concat_arrays(rows)
    )
    return pa.RecordBatch.from_pylist(blocks, schema).set_column(
        schema.get_field_index("records"), "records", records
    )


def _iter_file_blocks(
    file_info: dict, content: pa.Buffer | None, block_size: int | None
) -> Iterator[dict]:
    opener = {TEXT: _open_text, PARQUET: _open_parquet}.get(file_info["format"])
    header, payloads = opener(content, block_size) if opener else ({}, iter([]))
    output_payloads = chain([next(payloads, {})], payloads) if block_size else [{}]
    for block_index, payload in enumerate(output_payloads):
        yield {**file_info, **header, **_EMPTY_BLOCK, **payload, "block": block_index}


def _open_text(
    content: pa.Buffer, block_size: int | None
) -> tuple[dict, Iterator[dict]]:
    is_utf16 = content[:2].to_pybytes() in (codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)
    reader = io.TextIOWrapper(
        pa.BufferReader(content),
        "utf-16" if is_utf16 else "utf-8-sig",
        "replace",
        newline="\n",
    )
    first_line = reader.readline().removesuffix("\r\n").removesuffix("\n")

    def iter_payloads() -> Iterator[dict]:
        while text := reader.read(block_size) + reader.readline():
            yield {"size": len(text), "text": text}

    return {
        "encoding": "UTF-16" if is_utf16 else "UTF-8",
        "first_line": first_line,
    }, iter_payloads()


def _open_parquet(
    content: pa.Buffer, block_size: int | None
) -> tuple[dict, Iterator[dict]]:
    try:
        parquet_file = pq.ParquetFile(pa.BufferReader(content))
        column_names = parquet_file.schema_arrow.names
        rows_per_block = (block_size or BLOCK_SIZE) // (
            _CHARACTERS_PER_VALUE * len(column_names) or 1
        ) + 1
        batches = parquet_file.iter_batches(rows_per_block, use_threads=False)
        # Decode every page up front: a partially corrupt file must not produce any rows.
        if parquet_file.metadata.num_rows <= rows_per_block * _MAX_BUFFERED_BLOCKS:
            batches = list(batches)
        else:
            parquet_file.scan_contents()
    except (pa.ArrowException, OSError, ValueError) as error:
        if isinstance(error, MemoryError):
            raise
        return {}, iter([])

    def iter_payloads() -> Iterator[dict]:
        for batch in batches:
            records = _to_string_records(batch)
            yield {"size": records.nbytes, "rows": records}

    return (
        ({"parquet_columns": column_names}, iter_payloads())
        if column_names
        else ({}, iter([]))
    )


def _decode_lines(
    batches: Iterator[pa.RecordBatch], charset: str
) -> Iterator[pa.RecordBatch]:
    newline, previous_key = "\n".encode(charset), None
    for batch in batches:
        for group in _split_on_key_change(batch, "uri", "split"):
            split_key = group["uri"][0].as_py(), group["split"][0].as_py()
            n_headers = int(split_key != previous_key and split_key[1] == 0)
            previous_key = split_key
            text = newline.join([*group["line"][n_headers:].to_pylist(), b""]).decode(
                charset, "replace"
            )
            yield pa.record_batch({"uri": group["uri"][:1], "text": [text]})


def _format_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for group in _split_on_key_change(batch, "uri"):
            records = pa.ListArray.from_arrays(
                [0, group.num_rows], _to_string_records(group.drop_columns("uri"))
            )
            yield pa.record_batch({"uri": group["uri"][:1], "records": records})


def _split_on_key_change(batch: pa.RecordBatch, *keys: str) -> list[pa.RecordBatch]:
    """Split a batch into slices of consecutive rows with the same key values."""
    key_changed = np.any(
        [np.asarray(pc.not_equal(batch[key][1:], batch[key][:-1])) for key in keys],
        axis=0,
    )
    return [
        batch[start:stop]
        for start, stop in pairwise(
            [0, *np.flatnonzero(key_changed) + 1, batch.num_rows]
        )
    ]


def _to_string_records(batch: pa.RecordBatch) -> pa.ListArray:
    values = pa.concat_arrays([_cast_to_string(column) for column in batch.columns])
    n_columns = batch.num_columns
    row_major_indices = np.arange(len(values)).reshape(n_columns, -1).T.ravel()
    return pa.ListArray.from_arrays(
        np.arange(0, len(values) + 1, n_columns), values.take(row_major_indices)
    )


def _cast_to_string(column: pa.Array) -> pa.Array:
    if pa.types.is_float64(column.type):
        # Dictionary-encode so that each distinct bit pattern is formatted once rather than once per row.
        encoded = column.view(pa.int64()).dictionary_encode()
        formatted = [
            format_java_double(value)
            for value in encoded.dictionary.view(pa.float64()).to_pylist()
        ]
        return pa.array(formatted, pa.string()).take(encoded.indices)
    try:
        return column.cast(pa.string())
    except pa.ArrowException:
        return pa.array(
            [None if value is None else str(value) for value in column.to_pylist()],
            pa.string(),
        )
