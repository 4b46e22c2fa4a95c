"""Labels, split, naive Bayes and the learned tree."""

import json

from pyspark.sql import functions as F

from loglens.operators import labels as lab
from loglens.operators import learn
from loglens.operators import naive_bayes as nb
from loglens.plans import detection
from loglens.sources.tables import read_table
from tests.helpers import assert_same_rows, duck, duck_rows, spark_rows


def test_naive_bayes_model_matches_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        got = spark_rows(detection.train_naive_bayes(spark, folder))
        want = duck_rows(duck(folder), detection.TRAIN_NAIVE_BAYES_SQL)
        assert_same_rows(got, want)


def test_naive_bayes_prediction_by_hand(spark, sf001):
    labelled = read_table(spark, sf001, "labelled_requests")
    model = nb.train_naive_bayes(labelled)
    rows = {(r.feature, r.value, r.malicious): r.log_prob for r in model.collect()}
    access = read_table(spark, sf001, "access_records").limit(200)
    pred = nb.predict_naive_bayes(access, model).collect()
    k = {f: len({v for (ff, v, c) in rows if ff == f}) for f in nb.NB_FEATURES}
    nfc = {(f, c): sum(r.n for r in model.collect() if r.feature == f and r.malicious == c) for f in nb.NB_FEATURES for c in (0, 1)}
    import math

    def pack(s, w=4):
        if s is None:
            return None
        b = s.encode("utf-8")[:w]
        return int.from_bytes(b, "big") if b else 0

    for r in pred:
        vals = {"method": pack(r.method), "httpCode": r.httpCode, "userAgent": pack(r.userAgent)}
        score = {}
        for c in (0, 1):
            s = rows[("prior", None, c)]
            for f, v in vals.items():
                if v is not None:
                    s += rows.get((f, v, c), math.log(1.0 / (nfc[(f, c)] + k[f])))
            score[c] = s
        assert r.predicted == (1 if score[1] > score[0] else 0)


def test_split_is_reproducible_and_near_ten_percent(spark, sf001):
    df = read_table(spark, sf001, "labelled_requests")
    a = lab.split_train_test(df, 0.1, 7)
    b = lab.split_train_test(df.repartition(5), 0.1, 7)
    assert a.exceptAll(b).count() == 0
    n = df.count()
    share = a.filter(F.col("split") == "test").count() / n
    assert abs(share - 0.1) <= 4 * (0.09 / n) ** 0.5


def test_labels_follow_the_rule(spark, sf001):
    labelled = detection.label_lines(read_table(spark, sf001, "dump_lines"))[0]
    assert labelled.filter((F.col("risk_score") <= 1) & (F.col("malicious") == 1)).count() == 0
    again = detection.label_lines(read_table(spark, sf001, "dump_lines").repartition(3))[0]
    assert labelled.exceptAll(again).count() == 0


def test_trained_tree_beats_majority_and_round_trips(spark, sf001, tmp_dir):
    labelled = read_table(spark, sf001, "labelled_requests")
    model = learn.train_tree(labelled)
    assert learn.leaf_count(model) >= 2
    acc = learn.accuracy_report(learn.score_with_model(labelled, model, flag_col="predicted")).first()
    assert acc["accuracy"] >= acc["majority_accuracy"]
    learn.save_model(model, tmp_dir + "/m")
    back = learn.load_model(tmp_dir + "/m")
    a = learn.score_with_model(labelled, model, prob_col="p1", flag_col="f1")
    b = learn.score_with_model(a, back, prob_col="p2", flag_col="f2")
    assert b.filter(~F.col("p1").eqNullSafe(F.col("p2"))).count() == 0


def test_leaves_hold_the_share_of_their_training_rows(spark, sf001):
    rows = detection.malicious_model_scoring(spark, sf001).toPandas()
    assert (rows["label"].isna() == (rows["split"] == "live")).all()
    incomplete = rows[["timestamp", "method", "httpCode", "userAgent"]].isna().any(axis=1)
    for c in ("leaf", "probability", "flag"):
        assert (rows[c].isna() == incomplete).all()
    scored = rows[~incomplete]
    assert (scored["flag"] == (scored["probability"] > 0.5)).all()
    share = scored[scored["split"] == "train"].groupby("leaf")["label"].mean()
    assert len(share) >= 2
    assert (scored["probability"] - scored["leaf"].map(share)).abs().max() < 1e-12
    assert (scored.groupby(["timestamp", "method", "httpCode", "userAgent"])["leaf"].nunique() == 1).all()


def test_retraining_compares_both_models_on_one_set(spark, tmp_dir):
    # Made-up dump: requests that fail are malicious whatever the draw, all others never are.
    record = lambda i, **more: json.dumps({"ip": "10.0.0.1", "user": f"u{i}", "timestamp": i, "method": "delete" if i % 5 == 0 else "GET", "path": "/", "httpVersion": "1.1",
                                           "httpCode": 404 if i % 5 == 0 else 200, "bytes": 1, "referer": "", "userAgent": "bot" if i % 5 == 0 else "Java HTTP Client/v1.23.0", **more})
    lines = [record(i) for i in range(2_000)] + [record(5, method=None), record(6, userAgent=7), "% end", "", "no record", record(7) + " and more", record(8) + record(9)]
    spark.createDataFrame(list(enumerate(lines)), "line_id long, text string").write.parquet(tmp_dir + "/dump")
    report = {r["model"]: r for r in detection.run_retrain(spark, tmp_dir + "/dump", tmp_dir + "/out").collect()}
    assert set(report) == {"tree", "naive_bayes"}
    for r in report.values():
        assert (r["records"], r["unusable"], r["train_rows"] + r["test_rows"]) == (2_002, 2, 2_000)
        assert r["accuracy"] > 0.9 and r["accuracy"] >= r["majority_accuracy"]
    assert sorted(r["text"] for r in spark.read.parquet(tmp_dir + "/out/quarantine").collect()) == sorted(lines[-3:])
    assert spark.read.json(tmp_dir + "/out/labelled").count() == 2_002
    assert learn.leaf_count(learn.load_model(tmp_dir + "/out/model")) >= 2
