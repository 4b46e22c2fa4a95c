"""Training-data preparation: risk scores, noisy labels, features and the split."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.scores import risk_score
from loglens.functions.text import pack_prefix


def with_risk_score(df: DataFrame, ignore_case: bool = False) -> DataFrame:
    """Add ``risk_score`` (0 to 9) from method, status and agent."""
    return df.withColumn("risk_score", risk_score(ignore_case=ignore_case))


def uniform_draw(key_cols: list[str | Column], seed: int, low: int = 1, high: int = 10) -> Column:
    """A reproducible integer uniform on ``low..high`` from a seeded hash of a key.

    Unlike ``rand``, the draw does not depend on partitioning or row order,
    so reruns give the same labels however the data is split up.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in key_cols])
    return (F.pmod(h, F.lit(high - low + 1)) + F.lit(low)).cast("int")


def with_label(df: DataFrame, draw: str | Column, score: str = "risk_score") -> DataFrame:
    """Add ``malicious``: 1 when draw times risk score exceeds 10, else 0."""
    d = F.col(draw) if isinstance(draw, str) else draw
    return df.withColumn(
        "malicious", F.when(d * F.coalesce(F.col(score), F.lit(0)) > 10, 1).otherwise(0).cast("int")
    )


def request_features(df: DataFrame, width: int = 3) -> DataFrame:
    """Numeric model inputs: time and status copied, method and agent packed."""
    return df.select(
        F.col("timestamp").cast("bigint").alias("timestamp"),
        pack_prefix("method", width).alias("method"),
        F.col("httpCode").cast("int").alias("httpCode"),
        pack_prefix("userAgent", width).alias("userAgent"),
        F.col("malicious").cast("int").alias("malicious"),
    )


def split_train_test(df: DataFrame, test: float = 0.1, seed: int = 42) -> DataFrame:
    """Add ``split`` ('train' or 'test'), not stratified, about ``test`` in test.

    The side depends only on the row's values and the seed (a seeded hash of
    all columns), so identical rows land together and reruns agree for any
    partitioning.
    """
    buckets = 1_000_000
    h = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns]), F.lit(buckets))
    return df.withColumn("split", F.when(h < F.lit(int(round(test * buckets))), "test").otherwise("train"))
