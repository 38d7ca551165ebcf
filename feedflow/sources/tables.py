"""Recorded tables: one Parquet file or folder per table under a root folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from feedflow.session import accept_repeated_keys


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of ``<root>/<name>.parquet``; filters and projections reach the scan."""
    accept_repeated_keys(spark)
    return spark.read.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of ``<root>/<name>.parquet``.

    A file stream must watch a folder, so the root is watched with a file-name
    filter; when the table is itself a folder of part files, that folder is
    watched.  The schema is taken from the table's footer.
    """
    accept_repeated_keys(spark)
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = spark.read.parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet"):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)


def read_landed(read: Callable[[str], DataFrame], path: str) -> DataFrame | None:
    """What jobs have written to ``path``, or None when nothing was written yet.

    Any other failure to read is raised: taken for "no data", it would make a
    job write everything again or restart its numbering.
    """
    try:
        return read(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
