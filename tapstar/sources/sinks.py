"""Append-only and versioned Parquet sinks that make an interrupted job safe to rerun."""

import re
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapstar.operators.frames import create_literal_df
from tapstar.session import tuned
from tapstar.sources import folders
from tapstar.vocabulary import BATCH

# Maximum open files per write task, one per output partition. Covers twelve years of quarterly partitions.
MAX_OPEN_FILES = 48


def unsorted_writes(spark: SparkSession) -> AbstractContextManager:
    """Temporarily enable concurrent output writers so that partitioned writes skip the sort.

    By default, each task sorts its rows by partition first and spills many times the bytes it writes.
    With this setting, it sorts only the rows that remain once it reaches the open file limit.
    """
    return tuned(spark, "spark.sql.maxConcurrentOutputFileWriters", MAX_OPEN_FILES)


def counted(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach an observation whose ``rows`` metric counts rows during the write, without an extra pass."""
    observation = Observation()
    return df.observe(observation, F.count("*").alias("rows")), observation


@contextmanager
def scratch_table(
    df: DataFrame, partition_by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Materialize ``df`` in the shared scratch directory for repeated reads, and delete it on exit."""
    with folders.scratch_folder(df.sparkSession) as folder:
        df.write.partitionBy(*partition_by).parquet(folder)
        yield df.sparkSession.read.schema(df.schema).parquet(folder)


class AppendOnlyTable:
    """An append-only table of numbered batches, each stored in its own folder.

    A batch is committed once its completion marker is written. Retrying an uncommitted batch overwrites
    it, so batches are atomic and never duplicated. Assumes a single writer.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def folder(self, batch_id: int) -> str:
        """Return the path of a batch."""
        return f"{self.path}/{BATCH}={batch_id}"

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        markers = folders.glob_paths(self.spark, self.path, f"{BATCH}=*/_COMPLETE")
        return sorted(
            int(re.search(r"=(-?\d+)/_COMPLETE$", marker)[1]) for marker in markers
        )

    def next_batch(self) -> int:
        """Return the ID after the last committed batch, starting from 1."""
        return max(self.batches(), default=0) + 1

    def write(
        self, batch_id: int, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Write a batch and commit it with a completion marker."""
        rows.write.mode("overwrite").partitionBy(*partition_by).parquet(
            self.folder(batch_id)
        )
        folders.touch(self.spark, f"{self.folder(batch_id)}/_COMPLETE")

    def read(
        self,
        schema: StructType | str | None = None,
        batches: Sequence[int] | None = None,
    ) -> DataFrame:
        """Read ``batches`` (all committed batches by default), merging their schemas unless ``schema`` is given."""
        paths = [
            self.folder(batch_id)
            for batch_id in (self.batches() if batches is None else batches)
        ]
        return self.read_folders(paths, schema)

    def read_folders(
        self, paths: Sequence[str], schema: StructType | str | None = None
    ) -> DataFrame:
        """Read the given batch or partition folders. The batch column is kept only if ``schema`` includes it."""
        if not paths:
            if schema is None:
                raise FileNotFoundError(
                    f"Nothing has been loaded into {self.path} yet."
                )
            return create_literal_df(self.spark, [], schema)
        reader = self.spark.read.option("basePath", self.path)
        if schema is None:
            return reader.parquet(*paths, mergeSchema=True).drop(BATCH)
        read_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        df = reader.schema(read_schema).parquet(*paths)
        return df if BATCH in read_schema.names else df.drop(BATCH)


class VersionedTable:
    """A table that is fully replaced by each new version, which may be computed from the current one.

    Versions alternate between two folders and are committed with a marker file, so an interrupted write
    leaves the current version intact and at most two copies are stored. Assumes a single writer.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _current(self) -> tuple[int | None, str | None]:
        markers = folders.glob_paths(self.spark, self.path, "[ab]/_VERSION_*")
        matches = [
            re.search(r"/([ab])/_VERSION_(-?\d+)$", marker) for marker in markers
        ]
        return max(
            ((int(match[2]), match[1]) for match in matches), default=(None, None)
        )

    def version(self) -> int | None:
        """Return the current version number, or None before the first write."""
        return self._current()[0]

    def folder(self) -> str | None:
        """Return the path of the current version, or None before the first write."""
        active_slot = self._current()[1]
        return active_slot and f"{self.path}/{active_slot}"

    def has_reached(self, version: int) -> bool:
        """Return whether ``version`` or a later one has been committed."""
        current_version = self.version()
        return current_version is not None and current_version >= version

    def write(
        self,
        rows: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Write and commit ``rows`` as the current version. ``version`` defaults to the next version number."""
        current_version, active_slot = self._current()
        if version is None:
            version = (current_version or 0) + 1
        if current_version is not None and version <= current_version:
            raise ValueError(
                f"{self.path} is already at version {current_version}; cannot write version {version}."
            )
        folder = f"{self.path}/{'b' if active_slot == 'a' else 'a'}"
        rows.write.option("partitionOverwriteMode", "static").parquet(
            folder, "overwrite", list(partition_by)
        )
        if partition_by and not folders.glob_paths(self.spark, folder, "*=*"):
            # An empty partitioned write produces no data files, so write an empty file to preserve the schema.
            create_literal_df(self.spark, [], rows.schema).write.mode(
                "overwrite"
            ).parquet(folder)
        folders.touch(self.spark, f"{folder}/_VERSION_{version}")

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the current version. If there is none and ``schema`` is given, return an empty DataFrame."""
        folder = self.folder()
        if folder is None:
            if schema is None:
                raise FileNotFoundError(f"Nothing has been written to {self.path} yet.")
            return create_literal_df(self.spark, [], schema)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(folder)
