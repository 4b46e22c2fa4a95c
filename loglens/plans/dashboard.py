"""The result store's read path and backfills."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.times import epoch_seconds, utc_date
from loglens.operators import audit
from loglens.operators import metrics as m
from loglens.operators import series as s
from loglens.operators.tree import flag_malicious
from loglens.schemas import STORE_COLUMNS
from loglens.sources.dumps import read_result_dump
from loglens.sources.store import latest_per_key, read_results, stamp_after_stored, upsert_results
from loglens.sources.tables import read_table, scratch_dir

# Default dashboard range: 2026-03-14 00:00 to 2026-03-15 00:00 UTC, both inclusive.
SERIES_START = 1773446400000
SERIES_END = 1773532800000
# The dashboard's one-range read: 2026-03-14 00:00 to 12:00 UTC.
DASHBOARD_START = 1773446400000
DASHBOARD_END = 1773489600000


def store_state(writes: DataFrame) -> DataFrame:
    """The store as a write log leaves it: per (metric, path, timestamp) the latest write.

    Latest is the greatest written_at, ties broken by the greater write_id.
    """
    return latest_per_key(
        writes,
        ["metric", "path", "timestamp"],
        ["date", "value", "min", "max", "avg"],
        ["written_at", "write_id"],
    ).select(*STORE_COLUMNS)


def read_result_store(spark: SparkSession, folder: str) -> DataFrame:
    """One row per key of the metric store with its latest written values."""
    return store_state(read_table(spark, folder, "metric_writes"))


READ_RESULT_STORE_SQL = """
SELECT metric, path, date, "timestamp", value, min, max, avg FROM (
  SELECT *, row_number() OVER (PARTITION BY metric, path, "timestamp"
                               ORDER BY written_at DESC, write_id DESC) AS rn
  FROM metric_writes) WHERE rn = 1
"""


def _writes_in_range(spark: SparkSession, folder: str, start_ms: int, end_ms: int) -> DataFrame:
    writes = read_table(spark, folder, "metric_writes").filter(
        F.col("timestamp").between(F.timestamp_millis(F.lit(start_ms)), F.timestamp_millis(F.lit(end_ms)))
    )
    return store_state(writes)


def malicious_series(spark: SparkSession, folder: str, start_ms: int = SERIES_START, end_ms: int = SERIES_END) -> DataFrame:
    """The malicious-traffic series in the default range."""
    return s.malicious_series(_writes_in_range(spark, folder, start_ms, end_ms), start_ms, end_ms)


def popular_series(spark: SparkSession, folder: str, start_ms: int = SERIES_START, end_ms: int = SERIES_END) -> DataFrame:
    """One count series per section in the default range."""
    return s.popular_series(_writes_in_range(spark, folder, start_ms, end_ms), start_ms, end_ms)


def latency_series(spark: SparkSession, folder: str, start_ms: int = SERIES_START, end_ms: int = SERIES_END) -> DataFrame:
    """The min, max and avg latency series in the default range."""
    return s.latency_series(_writes_in_range(spark, folder, start_ms, end_ms), start_ms, end_ms)


_SERIES_STATE = """
WITH st AS (""" + READ_RESULT_STORE_SQL + """)
"""
MALICIOUS_SERIES_SQL = _SERIES_STATE + """
SELECT 'malicious' AS series, epoch_ms("timestamp") / 1000.0 AS x, value::DOUBLE AS y FROM st
WHERE metric = 'malicious' AND epoch_ms("timestamp") BETWEEN 1773446400000 AND 1773532800000
"""
POPULAR_SERIES_SQL = _SERIES_STATE + """
SELECT path AS series, epoch_ms("timestamp") / 1000.0 AS x, value::DOUBLE AS y FROM st
WHERE metric = 'popular' AND epoch_ms("timestamp") BETWEEN 1773446400000 AND 1773532800000
"""
LATENCY_SERIES_SQL = _SERIES_STATE + """
SELECT s.series, epoch_ms("timestamp") / 1000.0 AS x,
       CASE s.series WHEN 'min' THEN min::DOUBLE WHEN 'max' THEN max::DOUBLE ELSE avg END AS y
FROM st, (VALUES ('min'), ('max'), ('avg')) s(series)
WHERE metric = 'latency' AND epoch_ms("timestamp") BETWEEN 1773446400000 AND 1773532800000
"""


def collect_series(spark: SparkSession, folder: str) -> DataFrame:
    """The popular series of the default range, each as one x-ordered point list."""
    return s.collect_series(popular_series(spark, folder))


def dashboard_read(
    spark: SparkSession, folder: str, start_ms: int = DASHBOARD_START, end_ms: int = DASHBOARD_END
) -> DataFrame:
    """All three routes for one range, read from the date-partitioned store.

    The write log is applied to a store first; the range then prunes the
    store's date partitions, so only the days it touches are read.
    """
    store = scratch_dir(spark, "store")
    upsert_results(read_table(spark, folder, "metric_writes"), store, "history")
    routes = []
    for route, fn in (("malicious", s.malicious_series), ("popular", s.popular_series), ("latency", s.latency_series)):
        res = read_results(spark, store, route, start_ms, end_ms)
        routes.append(fn(res, start_ms, end_ms).withColumn("route", F.lit(route)))
    pts = routes[0].unionByName(routes[1]).unionByName(routes[2])
    return s.collect_series(pts, ["route", "series"]).select("route", "series", "points")


def _seeded_store(spark: SparkSession, folder: str) -> str:
    store = scratch_dir(spark, "store")
    upsert_results(read_table(spark, folder, "metric_writes"), store, "history")
    return store


def backfill(store: str, metric: str, recomputed: DataFrame, batch_id: str | None = None) -> None:
    """Upsert recomputed window results as a new version of their keys.

    Keys not recomputed keep their stored values; no key is deleted. Each
    run is a new batch whose rows carry a version above all stored ones, so running the
    same backfill again stores the same values once more and reads back
    unchanged.
    """
    rows = recomputed.withColumn("metric", F.lit(metric))
    if "date" not in rows.columns:
        rows = rows.withColumn("date", utc_date("timestamp"))
    upsert_results(stamp_after_stored(rows, store), store, batch_id or f"backfill-{metric}-{uuid.uuid4().hex}")


def backfill_popular_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute popular pages from the access history and upsert them."""
    store = _seeded_store(spark, folder)
    backfill(store, "popular", m.popular_pages(read_table(spark, folder, "access_records")))
    return read_results(spark, store, "popular").select("path", "date", "timestamp", "value")


def backfill_latency_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute latency statistics from the history and upsert them."""
    store = _seeded_store(spark, folder)
    backfill(
        store,
        "latency",
        m.latency_stats(read_table(spark, folder, "access_records"), read_table(spark, folder, "client_records")),
    )
    return read_results(spark, store, "latency").select("date", "timestamp", "min", "max", "avg")


def backfill_malicious_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rescore the access history with the supplied tree and upsert window counts."""
    store = _seeded_store(spark, folder)
    access = read_table(spark, folder, "access_records").filter(F.col("timestamp").isNotNull())
    counts = m.malicious_counts(flag_malicious(access, read_table(spark, folder, "tree_nodes")))
    backfill(store, "malicious", counts)
    return read_results(spark, store, "malicious").select("date", "timestamp", "value", "flagged")


def recomputed_results(access: DataFrame, client: DataFrame, tree_nodes: DataFrame) -> DataFrame:
    """All three window metrics of a log history, as the store holds them."""
    access = access.filter(F.col("timestamp").isNotNull())
    popular = m.popular_pages(access).withColumn("metric", F.lit("popular"))
    malicious = m.malicious_counts(flag_malicious(access, tree_nodes)).withColumn("metric", F.lit("malicious"))
    latency = m.latency_stats(access, client).withColumn("metric", F.lit("latency"))
    return popular.unionByName(malicious, True).unionByName(latency, True)


def audit_result_store(spark: SparkSession, folder: str) -> DataFrame:
    """Which windows of the store are missing, stale or without any request behind them."""
    history = recomputed_results(*[read_table(spark, folder, t) for t in ("access_records", "client_records", "tree_nodes")])
    return audit.audit_results(read_result_store(spark, folder).filter(F.col("metric").isin("popular", "latency", "malicious")), history)


def restore_results(lines: DataFrame, store: str) -> int:
    """Write the malicious results of a text dump back into the store; returns how many changed it.

    ``lines`` has ``line_id`` and ``text``. A dumped value replaces the stored one of
    its timestamp; of lines with the same timestamp the last counts. Only values that
    differ from the stored ones are written, so restoring a dump again writes nothing.
    """
    dumped = read_result_dump(lines, keep=["line_id"]).groupBy("timestamp").agg(F.max_by("value", "line_id").alias("value"))
    dumped = dumped.select(F.timestamp_millis("timestamp").alias("timestamp"), "value")
    stored = read_results(lines.sparkSession, store, "malicious").select("timestamp", F.col("value").alias("had"), F.lit(True).alias("known"))
    changed = dumped.join(stored, "timestamp", "left").filter(F.col("known").isNull() | ~F.col("value").eqNullSafe(F.col("had")))
    changed = changed.select("timestamp", "value").persist()
    n = changed.count()
    if n:
        backfill(store, "malicious", changed)
    changed.unpersist()
    return n


def restore_results_from_dump(spark: SparkSession, folder: str) -> DataFrame:
    """The malicious results after the text dump was restored into the store."""
    store = _seeded_store(spark, folder)
    restore_results(read_table(spark, folder, "store_dump"), store)
    return read_results(spark, store, "malicious").select(utc_date("timestamp").alias("date"), "timestamp", F.col("value").cast("int").alias("value"))


def dashboard_long_range(spark: SparkSession, folder: str, start_ms: int | None = None, end_ms: int | None = None, slice_seconds: int = 3600) -> DataFrame:
    """All series of the store over a long range (all of it by default), thinned to the extremes of each hour."""
    start, end = (-(1 << 52) if start_ms is None else start_ms), ((1 << 52) if end_ms is None else end_ms)
    state = _writes_in_range(spark, folder, start, end)
    # One scan of the store: each result becomes its route's points.
    value = lambda name, y: F.struct(name.alias("series"), y.cast("double").alias("y"))
    latency = F.array(*[value(F.lit(c), F.col(c)) for c in ("min", "max", "avg")])
    count = F.array(value(F.when(F.col("metric") == "popular", F.col("path")).otherwise("malicious"), F.col("value")))
    points = state.filter(F.col("metric").isin("malicious", "popular", "latency")).select(
        F.col("metric").alias("route"), epoch_seconds("timestamp").alias("x"), F.explode(F.when(F.col("metric") == "latency", latency).otherwise(count)).alias("p")
    )
    return s.thin_series(points.select("route", "p.series", "x", "p.y"), ["route", "series"], slice_seconds).select("route", "series", "x", "y")
