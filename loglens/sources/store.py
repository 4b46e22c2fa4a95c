"""The metric result store: versioned Parquet whose batches appear one commit at a time.

A batch is written to a folder of its own, ``<store>/data/batch=<batch>~<attempt>``,
partitioned by metric and date. An empty file of the folder's name under
``<store>/commits`` then makes it part of the store. So a half-written batch is
never read, and a batch that is committed already is skipped when it is replayed.
Every row carries its version, ``(written_at, write_id)``; reads keep, per key, the
row with the greatest, so the last write wins without rewriting older files.

:func:`compact_results` folds all batches into one. A file under
``<store>/snapshots`` names the new folder and those that it stands for; creating
that file is the swap. Folders that a snapshot stands for aren't read any more, and
storage rules may expire them once no reader is older than the snapshot.
"""

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

KEY_COLUMNS = ["metric", "path", "timestamp"]
VALUE_COLUMNS = ["date", "value", "min", "max", "avg", "flagged"]
VERSION_COLUMNS = ["written_at", "write_id"]

STORED = StructType(
    [
        StructField("path", StringType()),
        StructField("timestamp", TimestampType()),
        StructField("value", LongType()),
        StructField("min", LongType()),
        StructField("max", LongType()),
        StructField("avg", DoubleType()),
        StructField("flagged", LongType()),
        StructField("written_at", TimestampType()),
        StructField("write_id", LongType()),
        StructField("metric", StringType()),
        StructField("date", DateType()),
        StructField("batch", StringType()),
    ]
)


def _conform(df: DataFrame) -> DataFrame:
    cols = []
    for f in STORED.fields:
        if f.name == "batch":
            continue
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def stamp_versions(df: DataFrame, write_id: int | Column, written_at: Column | None = None) -> DataFrame:
    """Give computed result rows a version: a write time and a write id."""
    wid = write_id if isinstance(write_id, Column) else F.lit(write_id)
    return df.withColumn("written_at", written_at if written_at is not None else F.current_timestamp()).withColumn(
        "write_id", wid.cast("bigint")
    )


def stamp_after_stored(df: DataFrame, store: str) -> DataFrame:
    """Give result rows a version above every stored one, even those from a clock that ran ahead."""
    last = read_store_rows(df.sparkSession, store).agg(F.max(F.unix_micros("written_at"))).first()[0]
    now = F.current_timestamp()
    return stamp_versions(df, 0, now if last is None else F.greatest(now, F.timestamp_micros(F.lit(last + 1))))


def _path(spark: SparkSession, path: str):
    """A Hadoop path and its file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_names(spark: SparkSession, pattern: str) -> list[str]:
    """Sorted names of the files that match a path pattern."""
    path, fs = _path(spark, pattern)
    return sorted(found.getPath().getName() for found in fs.globStatus(path) or [])


def create_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file; an error if it exists."""
    p, fs = _path(spark, path)
    out = fs.create(p, False)
    out.write(bytearray(text.encode()))
    out.close()


def _write(rows: DataFrame, store: str, folder: str) -> None:
    rows.write.partitionBy("metric", "date").parquet(f"{store.rstrip('/')}/data/batch={folder}")


def upsert_results(df: DataFrame, store: str, batch_id: str) -> bool:
    """Write one batch of result rows into the store; False if it was already written.

    ``df`` holds ``metric``, key and value columns and the version columns
    ``written_at`` and ``write_id``. A batch id takes letters, digits and ``._-``.
    """
    if not re.fullmatch(r"[\w.-]+", batch_id):
        raise ValueError(f"not a batch id: {batch_id!r}")
    spark, commits = df.sparkSession, f"{store.rstrip('/')}/commits"
    if list_names(spark, f"{commits}/{batch_id}~*"):
        return False
    folder = f"{batch_id}~{uuid.uuid4().hex}"
    _write(_conform(df), store, folder)
    create_file(spark, f"{commits}/{folder}")
    return True


def live_folders(spark: SparkSession, store: str, committed: list[str]) -> list[str]:
    """Names of the data folders that make up the store with these ``committed`` batches."""
    root = store.rstrip("/")
    snapshots = list_names(spark, f"{root}/snapshots/*")
    if not snapshots:
        return committed
    # One line for each folder: the compacted one with a plus, those that it stands for with a minus.
    lines = [r["value"] for r in spark.read.text(f"{root}/snapshots/{snapshots[-1]}").collect()]
    folded = {x[1:] for x in lines if x[0] == "-"}
    return [x[1:] for x in lines if x[0] == "+"] + [x for x in committed if x not in folded]


def compact_results(spark: SparkSession, store: str) -> DataFrame:
    """Fold all batches of the store into one that holds only the latest write of each key.

    Returns per ``metric`` and ``date`` the ``writes`` before, those ``kept`` and those
    ``removed``, each counted under its own metric and date. Reading the store gives the same
    rows before and after. Stopped midway, the job changes nothing; batches
    committed meanwhile stay as they are; of two compactions at once, one fails.
    """
    root = store.rstrip("/")
    number = len(list_names(spark, f"{root}/snapshots/*"))
    committed = list_names(spark, f"{root}/commits/*")
    rows = _read_folders(spark, store, live_folders(spark, store, committed))
    kept = latest_per_key(rows, KEY_COLUMNS, [*VALUE_COLUMNS, *VERSION_COLUMNS], VERSION_COLUMNS)
    folder = f"compact~{uuid.uuid4().hex}"
    # Ranges keep a date's rows in few files, however many tasks write.
    _write(_conform(kept).repartitionByRange("metric", "date", "timestamp", "path"), store, folder)
    create_file(spark, f"{root}/snapshots/{number:012d}", "\n".join(["+" + folder, *["-" + x for x in committed]]))
    writes = rows.groupBy("metric", "date").agg(F.count("*").alias("writes"))
    left = _read_folders(spark, store, [folder]).groupBy("metric", "date").agg(F.count("*").alias("kept"))
    report = writes.join(left, ["metric", "date"], "left").fillna(0, ["kept"])
    return report.withColumn("removed", F.col("writes") - F.col("kept"))


def latest_per_key(
    df: DataFrame,
    keys: list[str],
    values: list[str],
    order: list[str],
) -> DataFrame:
    """Per key, the values of the row with the greatest ``order`` tuple.

    Null keys are equal to each other. The aggregate is partial, so a key
    written many times is reduced map-side before the shuffle.
    """
    best = F.max_by(F.struct(*[F.col(v) for v in values]), F.struct(*[F.col(o) for o in order]))
    return df.groupBy(*keys).agg(best.alias("_best")).select(
        *keys, *[F.col("_best").getField(v).alias(v) for v in values]
    )


def _read_folders(spark: SparkSession, store: str, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], STORED)
    data = spark.read.schema(STORED).option("basePath", f"{store.rstrip('/')}/data")
    return data.parquet(*[f"{store.rstrip('/')}/data/batch={x}" for x in folders])


def read_store_rows(spark: SparkSession, store: str) -> DataFrame:
    """All versions that the store holds."""
    return _read_folders(spark, store, live_folders(spark, store, list_names(spark, f"{store.rstrip('/')}/commits/*")))


def read_results(
    spark: SparkSession,
    store: str,
    metric: str | None = None,
    start_ms: int | None = None,
    end_ms: int | None = None,
) -> DataFrame:
    """The store as it stands: one row per key with its latest written values.

    Optional ``metric`` and inclusive epoch-ms bounds filter before the
    per-key reduction; the bounds also become a ``date`` predicate, so only
    partitions the range touches are listed and read.
    """
    rows = read_store_rows(spark, store)
    if metric is not None:
        rows = rows.filter(F.col("metric") == metric)
    if start_ms is not None:
        rows = rows.filter(
            (F.col("timestamp") >= F.timestamp_millis(F.lit(start_ms)))
            & (F.col("date") >= F.date_from_unix_date(F.lit(start_ms // 86_400_000)))
        )
    if end_ms is not None:
        rows = rows.filter(
            (F.col("timestamp") <= F.timestamp_millis(F.lit(end_ms)))
            & (F.col("date") <= F.date_from_unix_date(F.lit(end_ms // 86_400_000)))
        )
    return latest_per_key(rows, KEY_COLUMNS, VALUE_COLUMNS, VERSION_COLUMNS)
