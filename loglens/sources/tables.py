"""Parquet tables in a folder, read as batch or as a file stream."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of ``<folder>/<name>.parquet``; pruning and pushdown reach the scan."""
    return spark.read.parquet(table_path(folder, name))


def read_table_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream ``<folder>/<name>.parquet``, one file or a folder of part files.

    New part files are picked up as they appear. A table that doesn't exist
    when the stream starts is an error.
    """
    spark.read.schema(schema).parquet(table_path(folder, name))  # raises if there is no such path
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A file stream takes a single file only as a match of a pattern; braces match the name itself.
    return reader.parquet(f"{folder.rstrip('/')}/{{{name}.parquet}}")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the cluster's shared checkpoint folder.

    Jobs that must materialise intermediate tables, model hand-offs or
    stream sinks put them here. The root is read from ``spark.checkpoint.dir``
    (or the context's checkpoint folder); it must be shared storage on a
    cluster, so there is no fallback to a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder on shared storage"
        )
    return f"{root.rstrip('/')}/loglens/{name}-{uuid.uuid4().hex[:12]}"
