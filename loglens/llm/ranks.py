"""Ranks of all rows of a large table, without bringing a group into one task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.common import materialise


def ranked(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """Add ``rank``, from 0 by ``order`` within each value of ``group``, and ``size``, the group's rows.

    Rows are sorted into ranges, so a group that holds most of them spreads over
    many tasks; only the number of rows of each group in each range is added up.
    ``group`` must not be null. Rows equal in all columns of ``order`` share a range.
    """
    in_order = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    # The id counts the rows of a partition in its low 33 bits.
    placed = materialise(in_order.withColumn("_at", F.monotonically_increasing_id()), "sorted").withColumn("_range", F.shiftright("_at", 33))
    whole = Window.partitionBy(group)
    before = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    runs = placed.groupBy(group, "_range").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    runs = runs.select(group, "_range", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_n").over(whole).alias("size"))
    return placed.join(runs, [group, "_range"]).withColumn("rank", F.col("_at") + F.col("_shift")).drop("_at", "_range", "_shift")
