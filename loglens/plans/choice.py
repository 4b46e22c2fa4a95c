"""Which malicious-request model goes live: candidates compared on ten folds, and the winner handed to the scoring job."""

import uuid
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import labels as lab
from loglens.operators import learn
from loglens.operators import tree as tr
from loglens.schemas import LABELLED_COLUMNS
from loglens.sources.tables import read_table, scratch_dir
from loglens.streaming.jobs import require_locations

FOLDS = 10
SEED = 42
#: Features that each fitted candidate learns from.
FITTED = {"retrained": tr.TREE_FEATURES, "timeless": [f for f in tr.TREE_FEATURES if f != "timestamp"]}
#: Candidates in the order that decides ties.
CANDIDATES = ["supplied", *FITTED]
#: Fits that share the cluster at a time.
PARALLEL_FITS = 4

REPORT = "candidate string, fold int, rows long, false_alarms long, missed long, chosen boolean"


def errors_by_fold(flagged: DataFrame) -> list[tuple]:
    """Fold, rows, false alarms and missed requests; a request without a ``flag`` counts as harmless."""
    flag = F.coalesce("flag", F.lit(0))
    wrong = lambda predicted, label: F.count(F.when((flag == predicted) & (F.col("malicious") == label), 1))
    return [tuple(r) for r in flagged.groupBy("fold").agg(F.count(F.lit(1)), wrong(1, 0), wrong(0, 1)).collect()]


def compare_candidates(labelled: DataFrame, nodes: DataFrame) -> DataFrame:
    """Errors of every candidate on every fold that has rows, and which candidate wins.

    The supplied tree is judged as it is; the others predict each fold after
    learning from the rest. Equal rows share a fold, so none is learnt and then
    judged. Rows without a label aren't used. Where the rest has no complete
    request, a fitted candidate flags nothing.
    """
    fold = lab.uniform_draw(LABELLED_COLUMNS, SEED, 1, FOLDS)
    rows = labelled.select(*LABELLED_COLUMNS, fold.alias("fold")).filter(F.col("malicious").isNotNull()).persist()
    try:
        supplied = tr.score_tree(rows, nodes).withColumn("flag", tr.flag_from_probability("probability"))
        found = [("supplied", *r) for r in errors_by_fold(supplied)]

        def judge(job: tuple[str, int]) -> list[tuple]:
            name, fold = job
            rest, judged = rows.filter(F.col("fold") != fold), rows.filter(F.col("fold") == fold)
            if rest.dropna(subset=FITTED[name]).isEmpty():
                flagged = judged.withColumn("flag", F.lit(0))
            else:
                flagged = learn.score_with_model(judged, learn.train_tree(rest, FITTED[name]), FITTED[name], flag_col="flag")
            return [(name, *r) for r in errors_by_fold(flagged)]

        jobs = [(name, r[1]) for name in FITTED for r in found]
        with ThreadPool(PARALLEL_FITS) as pool:
            for result in pool.map(inheritable_thread_target(rows.sparkSession)(judge), jobs, chunksize=1):
                found += result
    finally:
        rows.unpersist()
    errors = {name: sum(r[3] + r[4] for r in found if r[0] == name) for name in CANDIDATES}
    best = min(CANDIDATES, key=errors.get)
    return labelled.sparkSession.createDataFrame([(*r, r[0] == best) for r in found], REPORT)


def publish_model(labelled: DataFrame, nodes: DataFrame, name: str, output: str) -> None:
    """Make candidate ``name``, fitted on all labelled rows, the live model under ``output``.

    The model goes to a folder of its own. Only when that is complete, a line in
    ``output/live`` names it; until then the model before it stays live.
    """
    spark, path = labelled.sparkSession, f"{output}/{name}-{uuid.uuid4().hex[:12]}"
    if name == "supplied":
        nodes.write.parquet(path)
    else:
        learn.save_model(learn.train_tree(labelled.filter(F.col("malicious").isNotNull()), FITTED[name]), path)
    entry = spark.range(1).select(F.current_timestamp().alias("since"), F.lit(name).alias("candidate"), F.lit(path).alias("path"))
    entry.coalesce(1).write.mode("append").parquet(f"{output}/live")


def flag_with_live_model(requests: DataFrame, output: str) -> DataFrame:
    """``requests`` with ``probability`` and ``flag`` by the model that is live under ``output``."""
    spark = requests.sparkSession
    live = spark.read.parquet(f"{output}/live").orderBy(F.desc("since"), "path").first()
    if live["candidate"] == "supplied":
        return tr.score_tree(requests, spark.read.parquet(live["path"])).withColumn("flag", tr.flag_from_probability("probability"))
    return learn.score_with_model(requests, learn.load_model(live["path"]), FITTED[live["candidate"]], flag_col="flag")


def run_choose_model(labelled: DataFrame, nodes: DataFrame, output: str) -> DataFrame:
    """Offline job: compare the candidates, publish the winner under ``output`` and return the comparison."""
    require_locations(output=output)
    report = compare_candidates(labelled, nodes)
    winner = report.filter("chosen").first()
    if winner:
        publish_model(labelled, nodes, winner["candidate"], output)
    return report


def choose_malicious_model(spark: SparkSession, folder: str) -> DataFrame:
    """Errors of the supplied, the retrained and the timeless tree on ten folds of the labelled requests."""
    return run_choose_model(read_table(spark, folder, "labelled_requests"), read_table(spark, folder, "tree_nodes"), scratch_dir(spark, "live-model"))
