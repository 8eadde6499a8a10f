"""Read landed files that are too large for a single task.

Spark's readers are used only to split files into lines and rows. Decoding and string conversion use the same
functions as for small files, and any file that Spark cannot split losslessly falls back to a whole-file read.
The output is therefore independent of file size.
"""

import codecs
import logging
import re
from collections import defaultdict
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegralType, StringType, StructType

from tapstar.functions.digests import rows_digest
from tapstar.functions.sql_text import quoted
from tapstar.operators.frames import create_literal_df, union_all
from tapstar.operators.joins import broadcast_if_small
from tapstar.session import checkpoint, map_concurrently
from tapstar.sources import folders
from tapstar.sources.manifest import (
    ACCEPTED,
    TEXT,
    with_path_metadata,
    validate_headers,
)
from tapstar.sources.unpack import lines_to_blocks, read_headers, rows_to_blocks

_HEADERS_SCHEMA = (
    "file_path string, can_split boolean, read_as string, digest string, "
    "parquet_columns array<string>, encoding string, first_line string"
)
# Types for which Spark's reader yields the same values as parsing the file's bytes directly.
_LOSSLESS_TYPES = (StringType, IntegralType, DoubleType, DateType)
# Root-cause messages indicating that a file was read but is corrupt, or has a schema Spark does not support.
_CORRUPT_ERROR_PATTERN = re.compile(
    "is not a Parquet file|corrupted file|ParquetDecodingException|TProtocolException|InvalidParquetMetadata|"
    "FAILED_TO_UNCOMPRESS|PARSING_ERROR|Zstd\\w*Exception|ZipException|ArrayIndexOutOfBounds"
)
_UNSUPPORTED_ERROR_PATTERN = re.compile(
    r"PARQUET_TYPE_|UNSUPPORTED_\w*TYPE|COLUMN_ALREADY_EXISTS"
)

log = logging.getLogger(__name__)


class LargeFileReader:
    """Split-based reader for text and Parquet files at the given paths under ``root``.

    ``headers`` has one validated row per splittable file. Its ``read_as`` column is the file's charset or
    schema, and files with the same value are read in a single scan. ``unsplit`` holds the non-splittable paths.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        text: Sequence[str],
        parquet: Sequence[str],
        default_year: int | None,
    ):
        self._spark, self._root = spark, root
        headers_df = union_all(
            [
                self._parquet_headers(parquet),
                *([self._text_headers(text)] if text else []),
            ]
        )
        validated_df = checkpoint(
            validate_headers(with_path_metadata(headers_df, default_year))
        )
        self.headers = validated_df.where("can_split")
        self.unsplit = {
            path
            for (path,) in validated_df.where("NOT can_split")
            .select("file_path")
            .collect()
        }

    def blocks(self, condition: Column) -> list[DataFrame]:
        """Return the blocks of the accepted files that match ``condition``, joined with their file headers."""
        headers_df = self.headers.where(condition & (F.col("status") == ACCEPTED))
        scan_groups = (
            headers_df.groupBy("format", "read_as")
            .agg(F.collect_list("file_path"))
            .collect()
        )
        return [
            (self._text_blocks if file_format == TEXT else self._parquet_blocks)(
                paths, read_as
            )
            .withColumn("file_path", folders.uri_to_relative_path(self._root, "uri"))
            .join(broadcast_if_small(headers_df), "file_path")
            for file_format, read_as, paths in scan_groups
        ]

    def _scan(
        self,
        paths: Sequence[str],
        file_format: str,
        schema: str | None = None,
        **options: str,
    ) -> DataFrame:
        escaped_paths = [folders.escape_glob(f"{self._root}/{path}") for path in paths]
        return self._spark.read.load(
            escaped_paths, file_format, schema, **folders.STRICT_READ_OPTIONS, **options
        )

    def _text_headers(self, paths: Sequence[str]) -> DataFrame:
        """Extract each file's header in a single pass over its LF-delimited byte segments."""
        segment = F.col("value").cast("binary")
        split_offset = F.col("_metadata.file_block_start")
        segments_df = self._scan(paths, "text", lineSep="\n").select(
            F.col("_metadata.file_path").alias("uri"),
            "_metadata.file_size",
            F.struct(split_offset, F.monotonically_increasing_id()).alias("position"),
            F.when(split_offset == 0, segment).alias("early"),
            F.length(segment).alias("size"),
            F.hex(F.substring(segment, -2, 2))
            .rlike("0D(00)?$")
            .alias("ends_in_return"),
            (F.substring(segment, 1, 1) == b"\x00").alias("starts_with_zero"),
            (F.substring(segment, -1, 1) == b"\x00").alias("ends_with_zero"),
            F.xxhash64(segment).alias("hash"),
        )
        # In UTF-16 the LF byte is followed (LE) or preceded (BE) by a zero byte, so segments have an odd length.
        # Any exception, other than at the start or end of the file, means the byte is part of another character.
        has_odd_length = F.col("size") % 2 == 1
        follows_le_newline = has_odd_length & F.col("starts_with_zero")
        precedes_be_newline = has_odd_length & F.col("ends_with_zero")
        file_stats_df = segments_df.groupBy("uri", "file_size").agg(
            F.min_by("early", "position").alias("first"),
            F.max_by(
                F.struct(precedes_be_newline.alias("closes_line"), "ends_in_return"),
                "position",
            ).alias("last"),
            (F.col("file_size") - F.sum(F.col("size") + 1)).alias("unseen_bytes"),
            F.count_if(~follows_le_newline).alias("n_unfollowing"),
            F.count_if(~precedes_be_newline).alias("n_unclosed"),
            rows_digest(["hash"]).alias("digest"),
        )
        # The reader strips a UTF-8 BOM and does not report a trailing LF. Infer both from the file size.
        has_utf8_bom = F.col("unseen_bytes") > 0
        lacks_trailing_lf = F.col("unseen_bytes").isin(-1, 2)
        first_line = F.concat(
            F.when(has_utf8_bom, F.lit(codecs.BOM_UTF8)).otherwise(F.lit(b"")), "first"
        )
        bom = F.hex(F.substring(first_line, 1, 2))
        has_even_size = F.col("file_size") % 2 == 0
        n_expected_unterminated = (lacks_trailing_lf & ~F.col("last.closes_line")).cast(
            "int"
        )
        is_aligned = (
            F.when(
                bom == "FFFE",
                has_even_size & lacks_trailing_lf & (F.col("n_unfollowing") == 1),
            )
            .when(
                bom == "FEFF",
                has_even_size & (F.col("n_unclosed") == n_expected_unterminated),
            )
            .otherwise(True)
        )
        first_lines_df = file_stats_df.select(
            folders.uri_to_relative_path(self._root, "uri").alias("file_path"),
            F.lit(TEXT).alias("format"),
            (is_aligned & ~(lacks_trailing_lf & F.col("last.ends_in_return"))).alias(
                "can_split"
            ),
            F.when(bom == "FFFE", "UTF-16LE")
            .when(bom == "FEFF", "UTF-16BE")
            .otherwise("UTF-8")
            .alias("read_as"),
            F.concat_ws(":", F.xxhash64("first"), "digest").alias("digest"),
            # The reader dropped the LF byte. These two bytes restore the line terminator in any supported encoding.
            F.concat(first_line, F.lit(b"\n\x00")).alias("content"),
        )
        return read_headers(first_lines_df).select(
            StructType.fromDDL(_HEADERS_SCHEMA).names
        )

    def _text_blocks(self, paths: Sequence[str], charset: str) -> DataFrame:
        lines_df = self._scan(paths, "text", lineSep="\n", encoding=charset).select(
            F.col("_metadata.file_path").alias("uri"),
            F.col("_metadata.file_block_start").alias("split"),
            F.col("value").cast("binary").alias("line"),
        )
        return lines_to_blocks(lines_df, charset)

    def _parquet_headers(self, paths: Sequence[str]) -> DataFrame:
        """Return each file's column names, or null if any part of the file is corrupt."""
        paths_by_schema, headers = defaultdict(list), []
        for path, (can_split, schema) in zip(
            paths, map_concurrently(self._spark, self._schema, paths), strict=True
        ):
            if can_split and schema:
                paths_by_schema[schema].append(path)
            else:
                headers.append((path, can_split, None, None, None))
        for schema, schema_paths in paths_by_schema.items():
            digests = self._digests_of_intact(schema_paths, schema)
            columns_by_path = dict.fromkeys(digests, schema.names)
            headers += [
                (
                    path,
                    True,
                    schema.toDDL(),
                    digests.get(path),
                    columns_by_path.get(path),
                )
                for path in schema_paths
            ]
        return create_literal_df(
            self._spark, [(*header, None, None) for header in headers], _HEADERS_SCHEMA
        )

    def _schema(self, path: str) -> tuple[bool, StructType | None]:
        """Return whether Spark can validate and split a Parquet file, and its schema (None if unreadable)."""
        try:
            schema = self._scan([path], "parquet").schema
        except (PySparkException, Py4JJavaError) as error:
            if _UNSUPPORTED_ERROR_PATTERN.search(_root_cause(error)):
                return False, None
            _raise_unless_corrupt(error, [path])
            return True, None
        return (
            all(isinstance(field.dataType, _LOSSLESS_TYPES) for field in schema),
            schema,
        )

    def _digests_of_intact(
        self, paths: Sequence[str], schema: StructType
    ) -> dict[str, str]:
        """Return the digest of each fully readable file. Scan all files at once, bisecting only on corruption."""
        scan_df = self._scan(paths, "parquet", schema.toDDL())
        digests_df = (
            scan_df.groupBy(_source_file_uri(scan_df))
            .agg(rows_digest(schema.names))
            .toDF("uri", "digest")
        )
        try:
            digest_rows = digests_df.select(
                folders.uri_to_relative_path(self._root, "uri"), "digest"
            ).collect()
        except (PySparkException, Py4JJavaError) as error:
            _raise_unless_corrupt(error, paths)
            halves = (
                [paths[: len(paths) // 2], paths[len(paths) // 2 :]]
                if len(paths) > 1
                else []
            )
            return {
                path: digest
                for half in halves
                for path, digest in self._digests_of_intact(half, schema).items()
            }
        return dict.fromkeys(paths, "") | dict(digest_rows)

    def _parquet_blocks(self, paths: Sequence[str], schema: str) -> DataFrame:
        scan_df = self._scan(paths, "parquet", schema)
        value_columns = (
            F.col(quoted(name)).alias(f"value_{index}")
            for index, name in enumerate(scan_df.columns)
        )
        return rows_to_blocks(
            scan_df.select(_source_file_uri(scan_df).alias("uri"), *value_columns)
        )


def _source_file_uri(scan_df: DataFrame) -> Column:
    """Return each row's source file URI, even if the data has its own column named ``_metadata``."""
    return scan_df.metadataColumn("_metadata")["file_path"]


def _root_cause(error: Exception) -> str:
    cause = getattr(error, "java_exception", None) or getattr(error, "_origin", None)
    while cause is not None and cause.getCause() is not None:
        cause = cause.getCause()
    return str(error) if cause is None else cause.toString()


def _raise_unless_corrupt(error: Exception, paths: Sequence[str]) -> None:
    """Re-raise ``error`` unless it indicates a corrupt file. Storage and cluster errors must fail the job."""
    if not _CORRUPT_ERROR_PATTERN.search(cause := _root_cause(error)):
        raise error
    if len(paths) == 1:
        log.warning("%s is corrupt: %s", paths[0], cause)
