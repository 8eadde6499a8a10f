"""Deduplicate raw ridership that repeated loads and correction files would otherwise double count."""

import math
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapstar.functions.dates import quarter
from tapstar.layers.ridership import RAIL_DAILY
from tapstar.operators.frames import union_all
from tapstar.operators.joins import broadcast_if_small
from tapstar.operators.ranking import deduplicate_by_precedence
from tapstar.session import checkpoint, run_concurrently
from tapstar.sources import folders
from tapstar.sources.sinks import AppendOnlyTable, scratch_table
from tapstar.vocabulary import INGESTED_AT, SOURCE_FILE

GRAIN = ("jour", "transporteur_id", "reseau_id", "arret_code_stif", "categorie_titre")

_LOAD_KEY = [SOURCE_FILE, INGESTED_AT]
_PRECEDENCE = (INGESTED_AT, SOURCE_FILE, "nb_validations", "is_truncated")
_LOADS_SCHEMA = f"{SOURCE_FILE} string, {INGESTED_AT} timestamp"
_COUNTS_SCHEMA = (
    "jour date, transporteur_id string, reseau_id string, arret_code_stif string, categorie_titre string, "
    f"nb_validations bigint, is_truncated boolean, {_LOADS_SCHEMA}, n_rows bigint, quarter string"
)


def keep_latest_loads(raw_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the raw rows from the latest load of each file, and the kept and dropped row counts per file.

    The anti join only uses files that were loaded more than once, so the raw rows are not shuffled
    as long as that list is small enough to broadcast.
    """
    rows_kept = F.max_by("count", INGESTED_AT)
    file_stats = checkpoint(
        raw_df.groupBy(_LOAD_KEY)
        .count()
        .groupBy(SOURCE_FILE)
        .agg(
            F.count("*").alias("n_loads"),
            F.max(INGESTED_AT).alias("kept_load"),
            rows_kept.alias("rows_kept"),
            (F.sum("count") - rows_kept).alias("rows_dropped"),
        )
    )
    reloaded_files = file_stats.where(F.col("n_loads") > 1).select(
        F.col(SOURCE_FILE).alias("_reloaded_file"), "kept_load"
    )
    is_superseded = (raw_df[SOURCE_FILE] == reloaded_files["_reloaded_file"]) & (
        raw_df[INGESTED_AT] < reloaded_files["kept_load"]
    )
    return (
        raw_df.join(broadcast_if_small(reloaded_files), is_superseded, "anti"),
        file_stats,
    )


class CorrectedCounts:
    """Daily rail counts, deduplicated to the latest loaded value per day, stop code and fare.

    A merge reads and writes only the quarter partitions that its rows fall in. It commits by recording
    the applied loads as its last step, so a restart never applies a load twice.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._counts = AppendOnlyTable(spark, f"{path}/counts")
        self._quarantine = AppendOnlyTable(spark, f"{path}/quarantine")
        self._loads = AppendOnlyTable(spark, f"{path}/loads")

    def merge(self, raw_df: DataFrame) -> None:
        """Upsert the unprocessed loads of a raw rail table, quarantining rows with a null grain column."""
        new_df = raw_df.join(
            broadcast_if_small(self._loads.read(_LOADS_SCHEMA)), _LOAD_KEY, "anti"
        )
        clean_df = new_df.select(
            *RAIL_DAILY.clean_columns(raw_df.columns),
            INGESTED_AT,
            F.col("jour").alias("raw_jour"),
        )
        with scratch_table(
            clean_df.withColumn("quarter", quarter("jour"))
        ) as staged_df:
            batch_id = self._loads.next_batch()
            invalid_df = staged_df.where(
                F.greatest(*(F.col(name).isNull() for name in GRAIN))
            ).drop("quarter")
            run_concurrently(
                self.spark,
                lambda: self._counts.write(
                    batch_id, self._merged(staged_df.dropna(subset=GRAIN)), ["quarter"]
                ),
                lambda: self._quarantine.write(batch_id, invalid_df.hint("rebalance")),
            )
            self._loads.write(batch_id, staged_df.select(_LOAD_KEY).distinct())

    def read(self) -> DataFrame:
        """Return one row per grain key, with the latest count, its source file and the number of raw rows merged."""
        return self._current().select(
            *GRAIN, "nb_validations", "is_truncated", SOURCE_FILE, "n_rows"
        )

    def quarantined(self) -> DataFrame:
        """Return the cleaned rows that were quarantined, with their lineage columns and unparsed date."""
        return self._quarantine.read(batches=self._loads.batches())

    def _merged(self, new_df: DataFrame) -> DataFrame:
        """Merge new rows into their quarters. One shuffle both co-locates each grain key and sets the file layout."""
        affected_quarters = {
            name for (name,) in new_df.select("quarter").distinct().collect()
        }
        n_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        # Use enough hash buckets that a quarter holding a third of all rows does not skew the shuffle partitions.
        bucket = F.pmod(
            F.xxhash64(*GRAIN),
            F.lit(math.ceil(n_partitions / min(len(affected_quarters) or 1, 3))),
        )
        candidates_df = union_all(
            [new_df.withColumn("n_rows", F.lit(1)), self._current(affected_quarters)]
        )
        bucketed_df = candidates_df.withColumn("bucket", bucket).repartition(
            "quarter", "bucket"
        )
        return deduplicate_by_precedence(
            bucketed_df,
            ["quarter", "bucket", *GRAIN],
            _PRECEDENCE,
            n_rows=F.sum("n_rows"),
        ).drop("bucket")

    def _current(self, quarters: Collection[str] | None = None) -> DataFrame:
        """Read the latest committed version of each quarter partition, optionally limited to ``quarters``."""
        latest_paths = {
            path.rpartition("=")[2]: path
            for batch_id in self._loads.batches()
            for path in folders.glob_paths(
                self.spark, self._counts.folder(batch_id), "quarter=*"
            )
        }
        paths = [
            path
            for name, path in latest_paths.items()
            if quarters is None or name in quarters
        ]
        return self._counts.read_folders(paths, _COUNTS_SCHEMA)
