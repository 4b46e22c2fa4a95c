"""Mixing sources to target weights by Poisson replication.

A document of a source whose target is ``r`` repetitions is taken k times with
the Poisson probability of k at mean ``r``. The draw is the inverse of that
distribution at numbers hashed from the seed and the document, so every run
and every retry takes the same copies.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import materialise

#: Larger means are drawn in equal parts and added up, which is Poisson again, so that e**-mean can't vanish.
LARGEST_DRAWN_MEAN = 16.0


def uniform(*columns: Column) -> Column:
    """A number in (0, 1) hashed from ``columns``."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 11) + 0.5) * F.lit(2.0**-53)


def poisson(u: Column, mean: Column) -> Column:
    """The smallest k whose cumulative Poisson probability at ``mean`` reaches ``u``."""
    terms = F.aggregate(
        F.sequence(F.lit(1), F.lit(80)),
        F.struct(F.lit(0).alias("k"), F.exp(-mean).alias("p"), F.exp(-mean).alias("sum")),
        lambda s, i: F.when(s["sum"] >= u, s).otherwise(
            F.struct(i.alias("k"), (s["p"] * mean / i).alias("p"), (s["sum"] + s["p"] * mean / i).alias("sum"))
        ),
        lambda s: s["k"],
    )
    return F.when(mean > 0, terms).otherwise(F.lit(0))


def repetitions(rate: Column, *seen: Column) -> Column:
    """A Poisson number of mean ``rate``, whatever its size, hashed from ``seen``."""
    parts = F.greatest(F.ceil(rate / LARGEST_DRAWN_MEAN), F.lit(1))
    return F.aggregate(F.sequence(F.lit(1).cast("long"), parts), F.lit(0), lambda total, part: total + poisson(uniform(*seen, part), rate / parts))


def source_rates(docs: DataFrame, weights: DataFrame | None = None, temperature: float = 2.0, size: float = 1.0) -> DataFrame:
    """Mean repetitions ``rate`` of each source's documents.

    ``weights`` gives ``source`` and ``weight``; sources it doesn't name get
    none. Without it a source weighs its characters to the power of
    1 / ``temperature``, which lifts small sources. The mixture holds ``size``
    times the characters of ``docs``.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.char_length("text"), F.lit(0)) + 1).alias("chars"))
    sizes = materialise(sizes, "source-sizes")
    if weights is None:
        weighed = sizes.withColumn("weight", F.col("chars") ** F.lit(1 / temperature))
    else:
        wanted = weights.select(F.col("source").alias("wanted"), "weight")
        weighed = sizes.join(wanted, F.col("source").eqNullSafe(F.col("wanted")), "left").drop("wanted").fillna(0.0, ["weight"])
    total = weighed.agg(F.sum("chars").alias("chars"), F.sum("weight").alias("weight")).first()
    share = F.col("weight") / F.lit(float(total["weight"] or 1))
    return weighed.select("source", (share * float(total["chars"] or 0) * size / F.col("chars")).alias("rate"))


def mix(docs: DataFrame, weights: DataFrame | None = None, temperature: float = 2.0, size: float = 1.0, seed: int = 17) -> DataFrame:
    """Repeat, drop and shuffle documents so that sources reach their target weights.

    Returns the columns of ``docs`` plus ``copy`` (from 0), in random order
    across and within the output files. A null source is a source of its own,
    null and empty texts count one character, equal rows draw the same number
    of copies, an empty table stays empty. The names ``copy`` and those that
    begin with ``_mix_`` are the operator's own.
    """
    rates = materialise(source_rates(docs, weights, temperature, size), "source-rates")
    rates = rates.select(F.col("source").alias("_mix_source"), F.col("rate").alias("_mix_rate"))
    seen = F.coalesce(F.col("doc_id"), F.xxhash64("text"))
    taken = (
        docs.join(rates, docs["source"].eqNullSafe(rates["_mix_source"]))
        .withColumn("_mix_times", repetitions(F.col("_mix_rate"), F.lit(seed), seen))
        .filter("_mix_times > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("_mix_times") - 1)))
        .withColumn("_mix_order", F.xxhash64(F.lit(seed + 1), seen, F.col("copy")))
    )
    # Hashed order: no pass to sample ranges, and even partitions whatever the sources' sizes.
    shuffled = taken.repartition(F.col("_mix_order")).sortWithinPartitions("_mix_order")
    return shuffled.select(*[F.col(f"`{c}`") for c in docs.columns if c != "copy"], "copy")
