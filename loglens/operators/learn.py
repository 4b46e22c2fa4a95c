"""Fitting, evaluating and handing over a learned decision tree (MLlib).

The fitted model is a pipeline of a vector assembler and an MLlib decision
tree over the request features; it is fitted once, evaluated, saved to a
folder and loaded by the scoring job, so the evaluated model is the one
that scores live traffic.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.tree import TREE_FEATURES, tree_feature_columns

FEATURE_PREFIX = "_x_"


def with_model_inputs(df: DataFrame, features: list[str] = TREE_FEATURES, width: int = 3) -> DataFrame:
    """Add float-rounded model inputs (strings packed from ``width`` bytes)."""
    cols = tree_feature_columns(width)
    return df.select("*", *[cols[f].cast("double").alias(FEATURE_PREFIX + f) for f in features])


def train_tree(
    labelled: DataFrame,
    features: list[str] = TREE_FEATURES,
    max_depth: int = 12,
    max_bins: int = 128,
    seed: int = 42,
) -> PipelineModel:
    """Fit a Gini decision tree for ``malicious`` on rows with all features present."""
    inputs = [FEATURE_PREFIX + f for f in features]
    data = with_model_inputs(labelled, features).dropna(subset=inputs)
    data = data.withColumn("_label", F.col("malicious").cast("double"))
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=inputs, outputCol="_features", handleInvalid="keep"),
            DecisionTreeClassifier(
                featuresCol="_features",
                labelCol="_label",
                impurity="gini",
                maxDepth=max_depth,
                maxBins=max_bins,
                seed=seed,
                predictionCol="_prediction",
                probabilityCol="_probability",
                rawPredictionCol="_raw",
            ),
        ]
    )
    return pipe.fit(data)


def leaf_count(model: PipelineModel) -> int:
    tree = model.stages[-1]
    return (tree.numNodes + 1) // 2


def score_with_model(
    df: DataFrame,
    model: PipelineModel,
    features: list[str] = TREE_FEATURES,
    threshold: float = 0.5,
    prob_col: str = "probability",
    flag_col: str = "malicious_pred",
    leaf_col: str | None = None,
) -> DataFrame:
    """``df`` plus P(malicious) and the flag, and with ``leaf_col`` the number of the leaf; a null feature gives nulls."""
    inputs = [FEATURE_PREFIX + f for f in features]
    staged = with_model_inputs(df, features)
    if leaf_col:
        model = model.copy()
        model.stages[-1].setLeafCol("_leaf")
    out = model.transform(staged)
    any_null = F.lit(False)
    for c in inputs:
        any_null = any_null | F.col(c).isNull()
    p = F.when(~any_null, vector_to_array(F.col("_probability")).getItem(1))
    return out.select(
        *df.columns,
        p.alias(prob_col),
        F.when(p.isNull(), F.lit(None).cast("int")).when(p > threshold, 1).otherwise(0).cast("int").alias(flag_col),
        *([F.when(~any_null, F.col("_leaf")).cast("long").alias(leaf_col)] if leaf_col else []),
    )


def save_model(model: PipelineModel, path: str) -> None:
    model.write().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def accuracy_report(pred: DataFrame, label: str = "malicious", predicted: str = "predicted") -> DataFrame:
    """One row: rows, predicted positives, accuracy and the majority-class accuracy."""
    agg = pred.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col(predicted) == 1, 1).otherwise(0)).cast("bigint").alias("predicted_positive"),
        F.avg(F.when(F.col(predicted) == F.col(label), 1.0).otherwise(0.0)).alias("accuracy"),
        F.avg(F.when(F.col(label) == 1, 1.0).otherwise(0.0)).alias("_pos"),
    )
    return agg.select(
        "rows",
        "predicted_positive",
        "accuracy",
        F.greatest(F.col("_pos"), 1 - F.col("_pos")).alias("majority_accuracy"),
    )
