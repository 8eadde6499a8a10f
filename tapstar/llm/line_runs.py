"""LSM-style store for the line hashes of earlier batches, with sorted runs saved as bucketed Parquet tables.

Each run has one row per hash, and all runs use the same bucketing and sort order. Spark can therefore sort-merge
join a new batch against the runs bucket by bucket, shuffling only the batch. When a level is full, its runs are
compacted into one run at the next level, so ``n`` batches leave O(log n) runs to join against.
"""

import re
import uuid
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapstar.functions.sql_text import literal
from tapstar.operators.frames import create_literal_df, union_all
from tapstar.sources import folders

SCHEMA = "line_hash binary, n_documents bigint, keeper bigint"


class Run(NamedTuple):
    """Metadata for a sorted run containing the hashes from batches ``first`` through ``last``."""

    level: int
    first: int
    last: int
    buckets: int

    @property
    def name(self) -> str:
        """The run's directory name."""
        return (
            f"level{self.level}_batches{self.first}-{self.last}_buckets{self.buckets}"
        )


class LineRunStore:
    """Stores each line hash's document count and ``keeper``, the document that retains the line.

    A run is visible only once marked complete, so an interrupted batch can be retried. Concurrent writers are not
    supported. Compacted runs stay on disk for in-flight readers; :meth:`live` lists the runs still required.
    """

    def __init__(self, spark: SparkSession, folder: str, runs_per_level: int = 3):
        if runs_per_level < 2:
            raise ValueError("A level must hold at least two runs.")
        self.spark = spark
        self.folder = folders.qualify_path(spark, folder)
        self.runs_per_level = runs_per_level

    def live(self) -> list[Run]:
        """Return the complete runs not superseded by compaction, oldest first."""
        markers = folders.glob_paths(self.spark, self.folder, "level*/_COMPLETE")
        complete_runs = [
            Run(*map(int, re.findall(r"\d+", marker.split("/")[-2])))
            for marker in markers
        ]
        live_runs = []
        for run in sorted(complete_runs, key=lambda run: (run.first, -run.level)):
            if not live_runs or run.first > live_runs[-1].last:
                live_runs.append(run)
        return live_runs

    def add(self, batch_id: int, line_hashes: DataFrame) -> None:
        """Add a batch of ``doc_id`` and ``line_hash`` rows, unless this or a later batch was already added.

        A new hash is permanently assigned its largest ``doc_id`` in the batch as keeper. For an existing hash, only
        the count increases. Batch ids must be non-negative, and each document must belong to a single batch.
        """
        runs = self.live()
        if not runs or batch_id > runs[-1].last:
            buckets = (
                runs[0].buckets
                if runs
                else int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            )
            pairs = line_hashes.select("line_hash", "doc_id").distinct()
            counts = pairs.groupBy("line_hash").agg(
                F.count("*").alias("n_documents"), F.max("doc_id").alias("keeper")
            )
            self._write(
                Run(0, batch_id, batch_id, buckets),
                self._with_new_keepers_only(counts, runs),
            )
        self._compact()

    def merged(self, runs: Sequence[Run] | None = None) -> DataFrame:
        """Merge ``runs`` (by default, all live runs) into ``line_hash``, ``n_documents`` and ``keeper``."""
        # Merge the small, recent runs first so the large ones are not shuffled.
        run_dfs = [
            self._read(run) for run in reversed(self.live() if runs is None else runs)
        ]
        return (
            reduce(_merge_runs, run_dfs)
            if run_dfs
            else create_literal_df(self.spark, [], SCHEMA)
        )

    def look_up(self, hashes: DataFrame) -> DataFrame:
        """Return the :meth:`merged` entries for the given ``line_hash`` values only, without shuffling any run."""
        entries = union_all(
            [
                create_literal_df(self.spark, [], SCHEMA),
                hashes.select("line_hash").distinct(),
            ]
        )
        for run in self.live():
            entries = _merge_runs(entries, self._read(run), "left")
        return entries

    def unseen(self, hashes: DataFrame, runs: Sequence[Run] | None = None) -> DataFrame:
        """Return the rows of ``hashes`` whose ``line_hash`` is in no run, using one sort-merge anti-join per run."""
        for run in self.live() if runs is None else runs:
            hashes = hashes.join(
                self._read(run).hint("merge"), "line_hash", "left_anti"
            )
        return hashes

    def _with_new_keepers_only(
        self, counts: DataFrame, runs: Sequence[Run]
    ) -> DataFrame:
        if not runs:
            return counts
        new_keepers = self.unseen(counts, runs).select("line_hash", "keeper")
        return counts.drop("keeper").join(
            new_keepers.hint("merge"), "line_hash", "left"
        )

    def _compact(self) -> None:
        while (
            len(latest_runs := self.live()[-self.runs_per_level :])
            == self.runs_per_level
        ):
            oldest = latest_runs[0]
            if any(run.level != oldest.level for run in latest_runs):
                break
            self._write(
                Run(
                    oldest.level + 1, oldest.first, latest_runs[-1].last, oldest.buckets
                ),
                self.merged(latest_runs),
            )

    def _write(self, run: Run, entries: DataFrame) -> None:
        table_name = _generate_table_name()
        writer = entries.repartition(run.buckets, "line_hash").write.bucketBy(
            run.buckets, "line_hash"
        )
        writer.sortBy("line_hash").saveAsTable(
            table_name, "parquet", "overwrite", path=f"{self.folder}/{run.name}"
        )
        self.spark.sql(f"DROP TABLE {table_name}")
        folders.touch(self.spark, f"{self.folder}/{run.name}/_COMPLETE")

    def _read(self, run: Run) -> DataFrame:
        table_name = _generate_table_name()
        self.spark.sql(
            f"CREATE TABLE {table_name} ({SCHEMA}) USING parquet CLUSTERED BY (line_hash) SORTED BY (line_hash) "
            f"INTO {run.buckets} BUCKETS LOCATION {literal(f'{self.folder}/{run.name}')}"
        )
        entries = self.spark.table(table_name)
        self.spark.sql(f"DROP TABLE {table_name}")
        return entries


def _merge_runs(newer: DataFrame, older: DataFrame, how: str = "full") -> DataFrame:
    """Merge two runs with a join.

    A union followed by ``groupBy`` is unsafe: Spark 4.1 then assumes bucketed partitioning without a bucketed scan.
    """
    joined_df = newer.join(
        older.toDF("line_hash", "n_before", "keeper_before").hint("merge"),
        "line_hash",
        how,
    )
    n_documents = F.zeroifnull("n_documents") + F.zeroifnull("n_before")
    return joined_df.select(
        "line_hash", n_documents, F.coalesce("keeper", "keeper_before")
    ).toDF(*newer.columns)


def _generate_table_name() -> str:
    """Return a unique name for a temporary catalog table.

    Spark reads bucketing metadata only from the catalog. The tables are external, so dropping one keeps its files.
    """
    return f"line_run_{uuid.uuid4().hex}"
