"""Dashboard read path: time-range series over the result store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.times import epoch_seconds


def _in_range(df: DataFrame, start_ms: int, end_ms: int) -> DataFrame:
    """Rows with start <= timestamp <= end (both inclusive); reversed gives none."""
    return df.filter(
        F.col("timestamp").between(F.timestamp_millis(F.lit(start_ms)), F.timestamp_millis(F.lit(end_ms)))
    )


def malicious_series(results: DataFrame, start_ms: int, end_ms: int) -> DataFrame:
    """The 'malicious' series: (series, x epoch seconds, y count)."""
    rows = _in_range(results.filter(F.col("metric") == "malicious"), start_ms, end_ms)
    return rows.select(
        F.lit("malicious").alias("series"),
        epoch_seconds("timestamp").alias("x"),
        F.col("value").cast("double").alias("y"),
    )


def popular_series(results: DataFrame, start_ms: int, end_ms: int) -> DataFrame:
    """One count series per site section."""
    rows = _in_range(results.filter(F.col("metric") == "popular"), start_ms, end_ms)
    return rows.select(
        F.col("path").alias("series"),
        epoch_seconds("timestamp").alias("x"),
        F.col("value").cast("double").alias("y"),
    )


def latency_series(results: DataFrame, start_ms: int, end_ms: int) -> DataFrame:
    """The 'min', 'max' and 'avg' latency series; a null value keeps its point."""
    rows = _in_range(results.filter(F.col("metric") == "latency"), start_ms, end_ms)
    wide = rows.select(
        epoch_seconds("timestamp").alias("x"),
        F.col("min").cast("double").alias("min"),
        F.col("max").cast("double").alias("max"),
        F.col("avg").cast("double").alias("avg"),
    )
    return wide.unpivot("x", ["min", "max", "avg"], "series", "y").select("series", "x", "y")


def collect_series(points: DataFrame, keys: list[str] = ["series"]) -> DataFrame:
    """Each series' points gathered into one list sorted by x."""
    return points.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(F.col("x"), F.col("y")))).alias("points")
    )


def thin_series(points: DataFrame, keys: list[str] = ["series"], slice_seconds: int = 3600) -> DataFrame:
    """The smallest and the largest point of each series and time slice, the earliest of equal ones; null values go.

    Slices are aligned to the epoch. A chart of the thinned series keeps every peak and dip.
    """
    low, high = F.min(F.struct("y", "x")), F.max(F.struct("y", (-F.col("x")).alias("x")))
    ends = points.filter("y IS NOT NULL").groupBy(*keys, F.floor(F.col("x") / slice_seconds).alias("_slice")).agg(low.alias("low"), high.alias("high"))
    highest = F.struct(F.col("high.y").alias("y"), (-F.col("high.x")).alias("x"))
    return ends.select(*keys, F.explode(F.array_distinct(F.array("low", highest))).alias("p")).select(*keys, "p.x", "p.y")
