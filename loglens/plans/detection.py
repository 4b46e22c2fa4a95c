"""Batch runs of labelling, training, scoring and evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from loglens.operators import labels as lab
from loglens.operators import learn
from loglens.operators import naive_bayes as nb
from loglens.operators import tree as tr
from loglens.schemas import ACCESS_COLUMNS, LABELLED
from loglens.sources.datasets import read_dataset, write_dataset
from loglens.sources.dumps import classify_dump_lines, read_topic_dump
from loglens.sources.tables import read_table, scratch_dir
from loglens.streaming import jobs

SEED = 42


def risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every access row with its rule-based risk score."""
    return lab.with_risk_score(read_table(spark, folder, "access_records"))


RISK_SCORES_SQL = """
SELECT *, (CASE WHEN method = 'delete' THEN 3 ELSE 0 END
         + CASE WHEN httpCode BETWEEN 400 AND 499 THEN 5 ELSE 0 END
         + CASE WHEN userAgent IS NOT DISTINCT FROM 'Java HTTP Client/v1.23.0' THEN 0 ELSE 1 END)::INTEGER AS risk_score
FROM access_records
"""


def label_lines(lines: DataFrame, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """Labelled records and quarantined lines from a topic dump.

    The label draw is a seeded hash of the line id, so each line gets its
    own draw and reruns reproduce the labels.
    """
    kinds = classify_dump_lines(lines)
    quarantine = kinds.filter(F.col("kind") == "malformed").select("line_id", "text")
    records = read_topic_dump(kinds.filter(F.col("kind") == "record").select("line_id", "text").withColumn(
        "_draw", lab.uniform_draw(["line_id"], seed)
    ).select("text", "_draw"), keep=["_draw"])
    labelled = lab.with_label(lab.with_risk_score(records), "_draw").select(
        *ACCESS_COLUMNS, "risk_score", "malicious"
    )
    return labelled, quarantine


def run_label_training_data(spark: SparkSession, source: str, output: str, quarantine: str, seed: int = SEED) -> None:
    """Offline job: label the dump at ``source`` (Parquet of line_id, text) into ``output``."""
    jobs.require_locations(source=source, output=output, quarantine=quarantine)
    labelled, bad = label_lines(spark.read.parquet(source), seed)
    write_dataset(labelled, output)
    bad.write.mode("errorifexists").parquet(quarantine)


def label_training_data(spark: SparkSession, folder: str) -> DataFrame:
    """Label the topic dump and read the saved labelled set back."""
    base = scratch_dir(spark, "labelled")
    src = folder.rstrip("/") + "/dump_lines.parquet"
    run_label_training_data(spark, src, f"{base}/labelled", f"{base}/quarantine")
    schema = StructType(LABELLED.fields[:-1] + [StructField("risk_score", IntegerType()), StructField("malicious", IntegerType())])
    return read_dataset(spark, f"{base}/labelled", schema)


def request_features(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric feature rows of the labelled requests (strings packed from 3 bytes)."""
    return lab.request_features(read_table(spark, folder, "labelled_requests"))


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled set with a reproducible 90/10 train/test split column."""
    return lab.split_train_test(read_table(spark, folder, "labelled_requests"), 0.1, SEED)


def score_requests_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Every access row with P(malicious) from the supplied tree."""
    return tr.score_tree(read_table(spark, folder, "access_records"), read_table(spark, folder, "tree_nodes"))


def flag_malicious(spark: SparkSession, folder: str) -> DataFrame:
    """Every access row flagged by the supplied tree at threshold 0.5."""
    return tr.flag_malicious(read_table(spark, folder, "access_records"), read_table(spark, folder, "tree_nodes"))


def evaluate_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Agreement of the supplied tree with the labels."""
    labelled = read_table(spark, folder, "labelled_requests")
    scored = tr.score_tree(labelled, read_table(spark, folder, "tree_nodes"))
    flagged = scored.withColumn("flag", tr.flag_from_probability("probability"))
    s = F.col("flag").isNotNull()
    agg = flagged.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("flag").alias("scored"),
        F.sum(F.when(F.col("flag") == 1, 1).otherwise(0)).cast("bigint").alias("predicted_positive"),
        F.avg(F.when(s, F.when(F.col("flag") == F.col("malicious"), 1.0).otherwise(0.0))).alias("accuracy"),
        F.avg(F.when(s, F.when(F.col("malicious") == 1, 1.0).otherwise(0.0))).alias("_pos"),
    )
    return agg.select(
        "rows", "scored", "predicted_positive", "accuracy",
        F.greatest("_pos", 1 - F.col("_pos")).alias("majority_accuracy"),
    )


def tree_leaf_rules(spark: SparkSession, folder: str) -> DataFrame:
    """One rule per leaf of the supplied tree."""
    return tr.tree_leaf_rules(read_table(spark, folder, "tree_nodes"))


def run_train_malicious_tree(
    spark: SparkSession, source: str, model_path: str, features: list[str] = tr.TREE_FEATURES, seed: int = SEED
) -> DataFrame:
    """Offline job: split, fit once, evaluate on hold-out rows, save the same model."""
    jobs.require_locations(source=source, model_path=model_path)
    labelled = spark.read.parquet(source) if not source.endswith(".json") else read_dataset(spark, source, LABELLED)
    split = lab.split_train_test(labelled, 0.1, seed).persist()
    train = split.filter(F.col("split") == "train")
    test = split.filter(F.col("split") == "test")
    model = learn.train_tree(train, features, seed=seed)
    learn.save_model(model, model_path)
    pred = learn.score_with_model(test, model, features, flag_col="predicted")
    rep = learn.accuracy_report(pred)
    counts = split.agg(
        F.sum(F.when(F.col("split") == "train", 1).otherwise(0)).cast("bigint").alias("train_rows")
    )
    train_rows = counts.first()["train_rows"] or 0
    result = rep.select(
        F.lit(train_rows).cast("bigint").alias("train_rows"),
        F.col("rows").alias("test_rows"),
        F.col("accuracy").alias("test_accuracy"),
        "majority_accuracy",
        F.lit(learn.leaf_count(model)).cast("bigint").alias("leaves"),
    )
    report = spark.createDataFrame(result.collect(), result.schema)  # one row
    split.unpersist()
    return report


def train_malicious_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the malicious-request tree and report hold-out accuracy."""
    model_path = scratch_dir(spark, "tree-model")
    return run_train_malicious_tree(spark, folder.rstrip("/") + "/labelled_requests.parquet", model_path)


def malicious_model_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Every labelled and live request with its probability, flag and leaf, from the tree as saved and loaded again."""
    path = scratch_dir(spark, "tree-model")
    run_train_malicious_tree(spark, folder.rstrip("/") + "/labelled_requests.parquet", path)
    known = lab.split_train_test(read_table(spark, folder, "labelled_requests"), 0.1, SEED).withColumnRenamed("malicious", "label")
    live = read_table(spark, folder, "access_records").withColumns({"split": F.lit("live"), "label": F.lit(None).cast("int")})
    requests = known.unionByName(live).select(*ACCESS_COLUMNS, "split", "label")
    scored = learn.score_with_model(requests, learn.load_model(path), flag_col="flag", leaf_col="leaf")
    return scored.select(*requests.columns, "leaf", "probability", "flag")


def run_retrain(spark: SparkSession, source: str, output: str, seed: int = SEED) -> DataFrame:
    """Offline job: label the topic dump at ``source``, train both models on it and compare them on one hold-out set.

    Under ``output`` it saves the labelled set (``labelled``, JSON records), lines that
    aren't records (``quarantine``), the evaluated tree (``model``) and the report. Requests
    without a time, method, status or agent are labelled and saved but not used.
    """
    output = (output or "").rstrip("/")
    run_label_training_data(spark, source, output and f"{output}/labelled", output and f"{output}/quarantine", seed)
    saved = read_dataset(spark, f"{output}/labelled", LABELLED)
    usable = saved.dropna(subset=tr.TREE_FEATURES)
    # The split is written once, so both models see the same rows whatever is recomputed.
    lab.split_train_test(usable, 0.1, seed).write.parquet(f"{output}/split")
    split = spark.read.parquet(f"{output}/split")
    train, test = (split.filter(F.col("split") == side).drop("split") for side in ("train", "test"))
    tree = learn.train_tree(train, seed=seed)
    learn.save_model(tree, f"{output}/model")
    predicted = {
        "tree": learn.score_with_model(test, tree, flag_col="predicted"),
        "naive_bayes": nb.predict_naive_bayes(test, nb.train_naive_bayes(train)),
    }
    records, used, trained = saved.count(), split.count(), train.count()
    report = [
        learn.accuracy_report(rows).select(
            F.lit(name).alias("model"), *[F.lit(n).cast("long").alias(c) for c, n in (("records", records), ("unusable", records - used), ("train_rows", trained))],
            F.col("rows").alias("test_rows"), F.coalesce("predicted_positive", F.lit(0)).cast("long").alias("predicted_positive"), "accuracy", "majority_accuracy",
        )
        for name, rows in predicted.items()
    ]
    report[0].unionByName(report[1]).coalesce(1).write.parquet(f"{output}/report")
    return spark.read.parquet(f"{output}/report")


def retrain_from_topic_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Retrain both models from the console dump of the access topic and report their accuracy."""
    return run_retrain(spark, folder.rstrip("/") + "/dump_lines.parquet", scratch_dir(spark, "retrained"))


def model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Save and reload a fitted tree; count rows whose prediction changes."""
    labelled = read_table(spark, folder, "labelled_requests")
    model = learn.train_tree(labelled)
    path = scratch_dir(spark, "tree-model")
    learn.save_model(model, path)
    loaded = learn.load_model(path)
    a = learn.score_with_model(labelled, model, prob_col="p_fit", flag_col="f_fit")
    b = learn.score_with_model(a, loaded, prob_col="p_load", flag_col="f_load")
    differs = ~F.col("p_fit").eqNullSafe(F.col("p_load")) | ~F.col("f_fit").eqNullSafe(F.col("f_load"))
    return b.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(differs, 1).otherwise(0)).cast("bigint").alias("differing"),
    ).select("rows", F.coalesce("differing", F.lit(0).cast("bigint")).alias("differing"))


def train_naive_bayes(spark: SparkSession, folder: str) -> DataFrame:
    """Categorical naive Bayes model table fitted on all labelled requests."""
    return nb.train_naive_bayes(read_table(spark, folder, "labelled_requests"))


def naive_bayes_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Every access row with the naive Bayes prediction."""
    model = nb.train_naive_bayes(read_table(spark, folder, "labelled_requests"))
    return nb.predict_naive_bayes(read_table(spark, folder, "access_records"), model)


def run_naive_bayes_holdout(spark: SparkSession, source: str, output: str | None = None, seed: int = SEED) -> DataFrame:
    """Offline job: split, fit on train rows, report hold-out accuracy (and save it to ``output``)."""
    jobs.require_locations(source=source)
    split = lab.split_train_test(spark.read.parquet(source), 0.1, seed)
    train = split.filter(F.col("split") == "train")
    test = split.filter(F.col("split") == "test")
    model = nb.train_naive_bayes(train)
    rep = learn.accuracy_report(nb.predict_naive_bayes(test, model))
    train_rows = train.count()
    out = rep.select(
        F.lit(train_rows).cast("bigint").alias("train_rows"),
        F.col("rows").alias("test_rows"),
        "predicted_positive",
        "accuracy",
        "majority_accuracy",
    )
    if output:
        out.write.mode("errorifexists").json(output)
    return out


def naive_bayes_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out evaluation of naive Bayes on the labelled set."""
    return run_naive_bayes_holdout(spark, folder.rstrip("/") + "/labelled_requests.parquet")


# Model table of categorical naive Bayes, in DuckDB terms.
TRAIN_NAIVE_BAYES_SQL = """
WITH f AS (
  SELECT malicious AS c,
         CASE WHEN method IS NULL THEN NULL WHEN method = '' THEN 0
              ELSE ('0x' || left(hex(encode(method)), 8))::BIGINT END AS method,
         httpCode::BIGINT AS httpCode,
         CASE WHEN userAgent IS NULL THEN NULL WHEN userAgent = '' THEN 0
              ELSE ('0x' || left(hex(encode(userAgent)), 8))::BIGINT END AS userAgent
  FROM labelled_requests),
long AS (
  SELECT c, 'method' AS feature, method AS value FROM f WHERE method IS NOT NULL
  UNION ALL SELECT c, 'httpCode', httpCode FROM f WHERE httpCode IS NOT NULL
  UNION ALL SELECT c, 'userAgent', userAgent FROM f WHERE userAgent IS NOT NULL),
pv AS (SELECT feature, value, count(*) FILTER (WHERE c = 0) AS n0, count(*) FILTER (WHERE c = 1) AS n1
       FROM long GROUP BY feature, value),
pf AS (SELECT feature, count(*) AS k, sum(n0) AS nf0, sum(n1) AS nf1 FROM pv GROUP BY feature)
SELECT feature, value, 0 AS malicious, n0 AS n, ln((n0 + 1) / (nf0 + k)) AS log_prob FROM pv JOIN pf USING (feature)
UNION ALL
SELECT feature, value, 1, n1, ln((n1 + 1) / (nf1 + k)) FROM pv JOIN pf USING (feature)
UNION ALL
SELECT 'prior', NULL, c, count(*), ln(count(*) / (SELECT count(*) FROM f)) FROM f GROUP BY c
"""
