"""Categorical naive Bayes for the malicious label, as counts and joins.

Every distinct non-null feature value is a category. The model is a table
``(feature, value, malicious, n, log_prob)`` with Laplace smoothing
``ln((n + 1) / (N_fc + K_f))`` plus one prior row per class. Fitting is one
unpivot and one aggregation; scoring joins each request with the value table
of each feature (broadcast when its checked size allows) and sums logs.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.text import pack_prefix

NB_FEATURES = ["method", "httpCode", "userAgent"]
BROADCAST_MAX_ROWS = 2_000_000


def nb_feature_columns(width: int = 4) -> dict:
    return {
        "method": pack_prefix("method", width),
        "httpCode": F.col("httpCode").cast("bigint"),
        "userAgent": pack_prefix("userAgent", width),
    }


def train_naive_bayes(labelled: DataFrame, width: int = 4) -> DataFrame:
    """Fit the model table from labelled requests (class column ``malicious``)."""
    feats = nb_feature_columns(width)
    wide = labelled.select(F.col("malicious").cast("int").alias("c"), *[feats[f].alias(f) for f in NB_FEATURES])
    stack = ", ".join(f"'{f}', `{f}`" for f in NB_FEATURES)
    long = wide.select("c", F.expr(f"stack({len(NB_FEATURES)}, {stack}) AS (feature, value)")).filter(
        F.col("value").isNotNull()
    )
    per_value = long.groupBy("feature", "value").agg(
        F.sum(F.when(F.col("c") == 0, 1).otherwise(0)).cast("bigint").alias("n0"),
        F.sum(F.when(F.col("c") == 1, 1).otherwise(0)).cast("bigint").alias("n1"),
    )
    per_feature = per_value.groupBy("feature").agg(
        F.count(F.lit(1)).alias("k"), F.sum("n0").alias("nf0"), F.sum("n1").alias("nf1")
    )
    rows = per_value.join(F.broadcast(per_feature), "feature").select(
        "feature",
        "value",
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("malicious"), F.col("n0").alias("n"), (F.col("nf0") + F.col("k")).alias("d")),
                F.struct(F.lit(1).alias("malicious"), F.col("n1").alias("n"), (F.col("nf1") + F.col("k")).alias("d")),
            )
        ).alias("e"),
    ).select(
        "feature",
        F.col("value").cast("bigint").alias("value"),
        F.col("e.malicious").cast("int").alias("malicious"),
        F.col("e.n").cast("bigint").alias("n"),
        F.log((F.col("e.n") + 1).cast("double") / F.col("e.d").cast("double")).alias("log_prob"),
    )
    # At most two class rows, so the total over them is a window of two rows.
    classes = wide.groupBy("c").agg(F.count(F.lit(1)).alias("n"))
    priors = classes.withColumn("total", F.sum("n").over(Window.partitionBy())).select(
        F.lit("prior").alias("feature"),
        F.lit(None).cast("bigint").alias("value"),
        F.col("c").cast("int").alias("malicious"),
        F.col("n").cast("bigint").alias("n"),
        F.log(F.col("n").cast("double") / F.col("total").cast("double")).alias("log_prob"),
    )
    return rows.unionByName(priors)


def _lookup(model: DataFrame) -> DataFrame:
    """One row per (feature, value) with both classes' log probabilities and counts."""
    return (
        model.filter(F.col("feature") != "prior")
        .groupBy("feature", "value")
        .agg(
            F.max(F.when(F.col("malicious") == 0, F.col("log_prob"))).alias("lp0"),
            F.max(F.when(F.col("malicious") == 1, F.col("log_prob"))).alias("lp1"),
            F.sum(F.when(F.col("malicious") == 0, F.col("n"))).alias("n0"),
            F.sum(F.when(F.col("malicious") == 1, F.col("n"))).alias("n1"),
        )
    )


def _model_summary(model: DataFrame, lookup: DataFrame) -> dict:
    """Priors, unseen-value log probabilities and value counts per feature.

    These are a few numbers per feature and class, read to the driver in one
    small aggregate and used as literals.
    """
    out = {("prior", 0): -math.inf, ("prior", 1): -math.inf}
    per_feature = lookup.groupBy("feature").agg(
        F.count(F.lit(1)).alias("k"), F.sum("n0").alias("s0"), F.sum("n1").alias("s1")
    )
    priors = model.filter(F.col("feature") == "prior").select(
        F.concat(F.lit("prior:"), F.col("malicious").cast("string")).alias("feature"),
        F.lit(0).cast("bigint").alias("k"),
        F.col("log_prob").alias("s0"),
        F.lit(None).cast("double").alias("s1"),
    )
    for r in per_feature.select("feature", "k", F.col("s0").cast("double"), F.col("s1").cast("double")).unionByName(priors).collect():
        if r["feature"].startswith("prior:"):
            out[("prior", int(r["feature"][6:]))] = r["s0"]
            continue
        out[(r["feature"], 0)] = math.log(1.0 / ((r["s0"] or 0) + r["k"]))
        out[(r["feature"], 1)] = math.log(1.0 / ((r["s1"] or 0) + r["k"]))
        out[(r["feature"], "k")] = r["k"]
    return out


def predict_naive_bayes(
    df: DataFrame, model: DataFrame, width: int = 4, out_col: str = "predicted", broadcast_max_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """``df`` plus the predicted class: 1 when the class-1 score is strictly larger.

    A value unseen in training uses ``ln(1 / (N_fc + K_f))``; a null feature
    adds nothing, so a row with no features gets the class with the larger
    prior. Each feature's value table is broadcast when its counted size is
    within ``broadcast_max_rows``, and shuffle-joined otherwise.
    """
    lookup = _lookup(model).persist()
    summary = _model_summary(model, lookup)
    feats = nb_feature_columns(width)
    staged = df.select("*", *[feats[f].alias("_nb_" + f) for f in NB_FEATURES])
    s0 = F.lit(summary[("prior", 0)])
    s1 = F.lit(summary[("prior", 1)])
    for f in NB_FEATURES:
        table = lookup.filter(F.col("feature") == f).select(
            F.col("value").alias(f"_v_{f}"), F.col("lp0").alias(f"_lp0_{f}"), F.col("lp1").alias(f"_lp1_{f}")
        )
        if summary.get((f, "k"), 0) <= broadcast_max_rows:
            table = F.broadcast(table)
        staged = staged.join(table, F.col("_nb_" + f) == F.col(f"_v_{f}"), "left")
        present = F.col("_nb_" + f).isNotNull()
        d0 = summary.get((f, 0), 0.0)
        d1 = summary.get((f, 1), 0.0)
        s0 = s0 + F.when(present, F.coalesce(F.col(f"_lp0_{f}"), F.lit(d0))).otherwise(0.0)
        s1 = s1 + F.when(present, F.coalesce(F.col(f"_lp1_{f}"), F.lit(d1))).otherwise(0.0)
    return staged.select(*df.columns, F.when(s1 > s0, 1).otherwise(0).cast("int").alias(out_col))
