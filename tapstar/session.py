"""Spark session setup, checkpointing and helpers for running independent jobs concurrently."""

import atexit
import shutil
import tempfile
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

# Performance tuning only: these settings do not affect results.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Raw text columns compress to a few bytes per row, so even a small file is expensive to process.
    "spark.sql.files.openCostInBytes": "256k",
    # Tables are partitioned by period; listing a few hundred partitions is faster on the driver than in a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Keep the sketches for all months and fares in a hash map instead of falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # Let Spark delete checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Loading ICU case mappings takes seconds per JVM; Java's built-in ones give the same results for these labels.
    "spark.sql.icu.caseMappings.enabled": "false",
    # The cleaning rules generate the same code in many jobs.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_conf_override_counts: Counter[tuple[SparkSession, str]] = Counter()
_conf_override_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session tuned for these jobs. Omit ``master`` under ``spark-submit``."""
    builder = SparkSession.builder.appName("tapstar").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def tuned(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Temporarily set a Spark config that does not affect results, unless the session already sets it.

    Contexts may overlap across threads; the override is reference-counted and unset when the last one exits.
    """
    with _conf_override_lock:
        should_override = (spark, key) in _conf_override_counts or spark.conf.get(
            key, None
        ) is None
        if should_override:
            spark.conf.set(key, value)
            _conf_override_counts[spark, key] += 1
    try:
        yield
    finally:
        if should_override:
            with _conf_override_lock:
                _conf_override_counts[spark, key] -= 1
                if not _conf_override_counts[spark, key]:
                    del _conf_override_counts[spark, key]
                    spark.conf.unset(key)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may fall back on a temporary folder, which goes when the process ends; on a
    cluster that folder would exist on one machine alone.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="tapstar-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique path in the shared directory, for jobs that were given no output location."""
    return f"{get_shared_dir(spark)}/tapstar_{uuid.uuid4().hex[:16]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so it is computed once and survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` for each item in a thread pool, so that small Spark jobs share the cluster.

    Results preserve the order of ``items``. An exception is re-raised once the submitted jobs have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """Run independent jobs concurrently and return their results in order. See :func:`map_concurrently`."""
    return map_concurrently(spark, lambda job: job(), jobs)
