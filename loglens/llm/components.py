"""Connected components of a graph held in a table of links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import materialise


def components(links: DataFrame) -> DataFrame:
    """Give every linked node the smallest node it can reach: ``node``, ``component``.

    ``links`` has columns ``a`` and ``b``. Each step points the larger
    neighbours of every node to its smallest one, then the smaller ones likewise,
    until every component is a star around its smallest node. The number of steps grows with the logarithm of
    the longest path. Every step is written to the shared folder.
    """
    star = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    star = materialise(star, "links")
    mark = None
    while True:
        both = star.unionByName(star.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        large = materialise(large, "links")
        lower = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(lower, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("l"))
        star = materialise(small.select("l.*").filter("a <> b").distinct(), "links")
        now = tuple(star.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if now == mark:
            return star.select(F.col("a").alias("node"), F.col("b").alias("component"))
        mark = now
