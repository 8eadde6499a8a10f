"""Select and validate ridership files in the landing zone, and read their rows as strings.

Encoding, delimiter, header and column types vary between files. They are detected per file within
a single Spark job, so the job count does not grow with the file count, and an invalid file is
flagged with a status instead of failing the load.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cache
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapstar.functions.delimited import split_nullable_fields
from tapstar.functions.measures import total
from tapstar.functions.sql_text import literal
from tapstar.operators.frames import union_all
from tapstar.operators.joins import MAX_BROADCAST_ROWS
from tapstar.session import checkpoint
from tapstar.sources.large_files import LargeFileReader
from tapstar.sources.manifest import (
    ACCEPTED,
    DEFAULT_PARQUET_YEAR,
    MANIFEST_COLUMNS,
    with_path_metadata,
    validate_headers,
)
from tapstar.sources.records import RecordLayout
from tapstar.sources.unpack import BLOCK_SIZE, read_blocks, read_headers
from tapstar.vocabulary import PERIOD, SOURCE_FILE

FILES_SCHEMA = "file_path string, deposited_at timestamp, content binary"
# A backlog is loaded in chunks of roughly this size. This bounds the path list passed to a reader, the
# number of blocks cached at once, and the work lost on failure.
MAX_FILES_PER_CHUNK = 50_000
MAX_BYTES_PER_CHUNK = 256 << 30


@dataclass(frozen=True)
class FileBatch:
    """A batch of files: validated ``blocks`` for files read whole, plus any ``large`` files read in splits.

    As a context manager it persists the blocks, so that the manifest and the rows of all four
    datasets come from a single read of the source files.
    """

    blocks: DataFrame
    large: LargeFileReader | None = None

    def __enter__(self) -> Self:
        self.blocks.persist()
        self._outline.persist()
        return self

    def __exit__(self, *_exc_info) -> None:
        self._outline.unpersist()
        self.blocks.unpersist()

    @property
    def _outline(self) -> DataFrame:
        """Block metadata without content. Cached separately, as Spark fetches a whole cached block for any column."""
        return self.blocks.drop("text", "records")

    def manifest(self) -> DataFrame:
        """Return one row per file with its dataset, period, encoding, delimiter, status and column names."""
        header_dfs = [
            self._outline.where(F.col("block") == 0),
            *([self.large.headers] if self.large else []),
        ]
        return union_all(df.select(*MANIFEST_COLUMNS) for df in header_dfs)

    def block_sizes(self) -> DataFrame | None:
        """Return ``n_rows`` and lineage columns for each accepted block.

        Returns None if the batch has large files, because their blocks are not cached.
        """
        if self.large:
            return None
        accepted_df = self._outline.where(F.col("status") == ACCEPTED)
        return accepted_df.selectExpr(
            "dataset",
            f"period_label AS {PERIOD}",
            f"file_name AS {SOURCE_FILE}",
            "n_rows",
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return a DataFrame for each dataset that has an accepted file, with the union of its files' columns.

        Files without rows contribute no columns, so a malformed file that parses as one huge header
        cannot widen the schema.
        """
        metadata_df = self._outline.withColumn(
            "columns", F.when(F.col("size") > 0, F.col("columns"))
        )
        accepted_df = (
            replace(self, blocks=metadata_df)
            .manifest()
            .where(F.col("status") == ACCEPTED)
        )
        dataset_columns = (
            accepted_df.groupBy("dataset")
            .agg(F.array_distinct(F.flatten(F.collect_set("columns"))))
            .collect()
        )
        return {
            dataset: self.rows(RecordLayout(sorted(columns)), dataset)
            for dataset, columns in dataset_columns
        }

    def rows(self, layout: RecordLayout, dataset: str | None = None) -> DataFrame:
        """Return the rows of the accepted files, optionally filtered to one ``dataset``.

        Blocks are shuffled once, by period and block number. This co-locates a period's small files
        so that they are written together, and spreads a large file or period across many tasks.
        """
        dataset_filter = F.col("dataset") == dataset if dataset else F.lit(True)
        block_dfs = [
            self.blocks.where(dataset_filter).hint(
                "rebalance", "dataset", "period_label", "block"
            )
        ]
        block_dfs += self.large.blocks(dataset_filter) if self.large else []
        return layout.select(_parse_records(layout.locate(union_all(block_dfs))))


@dataclass(frozen=True)
class LandingZone:
    """Landed files represented as rows of ``file_path`` (relative to the zone), ``deposited_at`` and ``content``.

    Files are selected into ``chosen`` by name only, and their content is then fetched without a shuffle.
    """

    files: DataFrame
    default_year: int | None = DEFAULT_PARQUET_YEAR
    block_size: int = BLOCK_SIZE
    portion_files: int = MAX_FILES_PER_CHUNK
    chosen: DataFrame | None = None

    @classmethod
    def of_table(cls, scan_df: DataFrame, **options) -> Self:
        """Create a landing zone from a batch or streaming table scan. Each chunk reads only the data files it needs."""
        return cls(
            scan_df.selectExpr(
                "*", "_metadata.file_path AS uri", "_metadata.file_size AS length"
            ),
            **options,
        )

    def listing(self) -> DataFrame:
        """List the files without their content, each with the ``uri`` and ``length`` of its underlying data file."""
        if self.chosen is not None:
            return self.chosen
        listing_df = self.files.drop("content")
        return (
            listing_df
            if "uri" in listing_df.columns
            else listing_df.selectExpr("*", "string(NULL) AS uri", "0L AS length")
        )

    def only(self, listing_df: DataFrame) -> Self:
        """Restrict to a subset of the :meth:`listing`, such as one streaming micro-batch."""
        return replace(self, chosen=listing_df)

    def where(self, condition: Column) -> Self:
        """Filter files by a condition on their path or deposit time."""
        if self.chosen is None:
            return replace(self, files=self.files.where(condition))
        return self.only(self.chosen.where(condition))

    def without(self, keys_df: DataFrame) -> Self:
        """Exclude files whose ``dataset`` and ``file_name`` are in ``keys_df`` (anti join)."""
        return self._by_name(keys_df, "anti")

    def among(self, keys_df: DataFrame) -> Self:
        """Keep only files whose ``dataset`` and ``file_name`` are in ``keys_df`` (semi join)."""
        return self._by_name(keys_df, "semi")

    def portions(self, group_by: Sequence[str] = ()) -> list[Self]:
        """Split the files into bounded chunks, by the ``group_by`` columns if given, else by underlying data file."""
        files_df = checkpoint(
            self._described().withColumn(
                "n_alike", F.count("*").over(Window.partitionBy("uri"))
            )
        )
        n_files, n_bytes = files_df.agg(
            F.count("*"), total(F.col("length") / F.col("n_alike"))
        ).first()
        n_chunks = math.ceil(
            max(n_files / self.portion_files, n_bytes / MAX_BYTES_PER_CHUNK, 1)
        )
        salt = F.pmod(
            F.xxhash64("file_path"), F.ceil(F.col("n_alike") / self.portion_files)
        )
        chunk_id = F.pmod(
            F.hash(*group_by) if group_by else F.hash("uri") + salt, n_chunks
        )
        non_empty_chunks = (
            sorted(files_df.select(chunk_id).distinct().collect())
            if n_chunks > 1
            else [(0,)]
        )
        return [
            self.only(files_df.where(chunk_id == index).select(self.listing().columns))
            for (index,) in non_empty_chunks
        ]

    def manifest(self) -> DataFrame:
        """Return the :meth:`FileBatch.manifest` without parsing any data rows."""
        return FileBatch(
            validate_headers(read_headers(self._contents())), self._large_files
        ).manifest()

    def open(self) -> FileBatch:
        """Open the files as a :class:`FileBatch` for reading their manifest and rows."""
        blocks_df = validate_headers(read_blocks(self._contents(), self.block_size))
        return FileBatch(
            blocks_df.withColumn(
                "n_rows", F.size(_non_empty_lines()) + F.size("records")
            ),
            self._large_files,
        )

    def _described(self) -> DataFrame:
        return with_path_metadata(self.listing(), self.default_year)

    def _by_name(self, keys_df: DataFrame, how: str) -> Self:
        filtered_df = self._described().join(
            keys_df.select("dataset", "file_name"), ["dataset", "file_name"], how
        )
        return self.only(filtered_df.select(self.listing().columns))

    def _contents(self) -> DataFrame:
        """Return the files that are read whole, with their path metadata, ``content`` and content ``digest``."""
        digest = F.concat_ws(":", F.length("content"), F.xxhash64("content")).alias(
            "digest"
        )
        return with_path_metadata(
            self._fetch().select("file_path", "content", digest), self.default_year
        )

    def _fetch(self) -> DataFrame:
        if self.chosen is None:
            return self.files
        counts_by_uri = dict(self.chosen.groupBy("uri").count().collect())
        files_df = (
            filter_by_file_uris(self.files, list(counts_by_uri))
            if "uri" in self.files.columns
            else self.files
        )
        paths_df = self.chosen.select("file_path")
        can_broadcast = sum(counts_by_uri.values()) <= MAX_BROADCAST_ROWS
        return files_df.join(
            F.broadcast(paths_df) if can_broadcast else paths_df, "file_path", "semi"
        )

    @property
    def _large_files(self) -> LargeFileReader | None:
        return None


def filter_by_file_uris(scan_df: DataFrame, uris: Sequence[str]) -> DataFrame:
    """Filter a scan to the given files. Spark prunes its file listing with this filter, so no other file is opened."""
    return scan_df.where(f"uri IN ({', '.join(map(literal, uris)) or 'NULL'})")


def _parse_records(blocks_df: DataFrame) -> DataFrame:
    """Explode the blocks of accepted files into one row of ``fields`` per non-empty line or Parquet row."""
    entries, fields = _record_expressions()
    return blocks_df.select("*", entries).withColumn("fields", fields)


def _non_empty_lines() -> Column:
    """Split a block's text into an array of non-empty lines."""
    return F.array_remove(
        F.split(F.replace("text", F.lit("\r\n"), F.lit("\n")), "\n"), ""
    )


@cache
def _record_expressions() -> tuple[Column, Column]:
    # A block contains either lines or records, never both, so zipping them yields one row per line or record.
    entries = F.arrays_zip(
        _non_empty_lines().alias("line"), F.col("records").alias("record")
    )
    fields = F.coalesce(
        "record", split_nullable_fields(F.col("line"), F.col("delimiter"))
    )
    return F.inline(F.when(F.col("status") == ACCEPTED, entries)), fields
