"""Path and directory utilities for any Hadoop-compatible file system available to the session."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapstar.session import new_scratch_dir

_SCHEME_AND_HOST_PATTERN = r"^[^:/]+:(?://[^/]*)?"

# Reader options that override any session config that would silently skip corrupt or missing files.
STRICT_READ_OPTIONS = {"ignoreCorruptFiles": "false", "ignoreMissingFiles": "false"}


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark readers treat paths as glob patterns."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", path)


def uri_to_relative_path(root: str, uri: str = "_metadata.file_path") -> Column:
    """Convert a file URI to a path relative to ``root``, which must be qualified (see :func:`qualify_path`).

    Spark percent-encodes the URI but leaves plus signs unescaped.
    """
    encoded = F.replace(
        F.regexp_replace(uri, _SCHEME_AND_HOST_PATTERN, ""), F.lit("+"), F.lit("%2B")
    )
    return F.substr(F.url_decode(encoded), F.lit(len(_path_prefix(root)) + 1))


def uri_to_literal_path(uri: str) -> str:
    """Convert a scanned file's ``uri`` to a decoded, glob-escaped path that matches only that file."""
    return escape_glob(unquote(uri))


def list_input_files(scan_df: DataFrame) -> DataFrame:
    """Return the ``uri`` of every input file of a scan, including empty files. The list stays in the JVM."""
    spark = scan_df.sparkSession
    uris = spark._jvm.scala.Predef.genericWrapArray(scan_df._jdf.inputFiles()).toList()
    java_dataset = spark._jsparkSession.createDataset(
        uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(java_dataset.toDF(), spark).toDF("uri")


def _path_prefix(root: str) -> str:
    return re.sub(_SCHEME_AND_HOST_PATTERN, "", root).rstrip("/") + "/"


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.createNewFile(hadoop_path)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary path in the shared scratch directory and delete it on exit."""
    folder = new_scratch_dir(spark)
    try:
        yield folder
    finally:
        file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
        file_system.delete(hadoop_path, True)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under ``folder`` that match a glob pattern."""
    file_system, hadoop_path = _get_filesystem_and_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def get_modification_time(spark: SparkSession, path: str) -> datetime:
    """Return a file's last modification time in UTC."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return datetime.fromtimestamp(
        file_system.getFileStatus(hadoop_path).getModificationTime() / 1000, UTC
    )


def require_listable(spark: SparkSession, folder: str) -> None:
    """Raise if Spark would silently skip files in ``folder``, which must be qualified (see :func:`qualify_path`).

    This affects local files with non-ASCII names, unless the JVM was started in a UTF-8 locale.
    """
    if folder.startswith("file:") and _file_name_encoding(spark) != "UTF-8":
        for path in Path(_path_prefix(folder)).rglob("*"):
            if not path.name.isascii():
                raise OSError(
                    f"Spark cannot see {path} in this locale; start it with LC_ALL=C.UTF-8."
                )


def _file_name_encoding(spark: SparkSession) -> str:
    return spark._jvm.System.getProperty("sun.jnu.encoding")
