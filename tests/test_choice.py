"""Which model goes live, on requests made up for the tests."""

from pyspark.sql import functions as F

from loglens.plans import choice
from loglens.schemas import LABELLED, TREE_NODE


def requests(spark, n, labels=True):
    """Requests that are malicious exactly when they delete."""
    rows = [("1.1.1.1", "u", 1000 * i, "delete" if i % 3 == 0 else "get", f"/{i // 2}", "1.1", 200, 1, "-", "agent", int(i % 3 == 0) if labels else None) for i in range(n)]
    return spark.createDataFrame(rows, LABELLED)


def constant_tree(spark, harmless, malicious):
    """A root without conditions whose leaf holds these counts."""
    return spark.createDataFrame([(0, None, None, None, None, None, harmless, malicious)], TREE_NODE)


def test_better_model_wins_and_goes_live(spark, tmp_dir):
    rows = requests(spark, 240)
    rows = rows.unionByName(rows.limit(7))
    report = choice.run_choose_model(rows, constant_tree(spark, 9, 1), f"{tmp_dir}/live").collect()
    errors = {c: (sum(r.rows for r in report if r.candidate == c), sum(r.false_alarms for r in report if r.candidate == c), sum(r.missed for r in report if r.candidate == c)) for c in choice.CANDIDATES}
    deletes = rows.filter("malicious = 1").count()
    assert errors == {"supplied": (247, 0, deletes), "retrained": (247, 0, 0), "timeless": (247, 0, 0)}
    assert {r.candidate for r in report if r.chosen} == {"retrained"}
    flagged = choice.flag_with_live_model(requests(spark, 30, labels=False), f"{tmp_dir}/live")
    assert flagged.filter((F.col("flag") == 1) != (F.col("method") == "delete")).count() == 0
    # A later winner takes over, and the model before it is still there.
    choice.publish_model(rows, constant_tree(spark, 1, 9), "supplied", f"{tmp_dir}/live")
    assert choice.flag_with_live_model(requests(spark, 30, labels=False), f"{tmp_dir}/live").filter("flag = 1").count() == 30
    assert spark.read.parquet(f"{tmp_dir}/live/live").count() == 2


def test_few_or_no_labels(spark, tmp_dir):
    tree = constant_tree(spark, 9, 1)
    assert choice.run_choose_model(requests(spark, 5, labels=False), tree, f"{tmp_dir}/none").count() == 0
    one = choice.compare_candidates(requests(spark, 1), tree).collect()
    assert sorted((r.candidate, r.rows, r.false_alarms, r.missed, r.chosen) for r in one) == [("retrained", 1, 0, 1, False), ("supplied", 1, 0, 1, True), ("timeless", 1, 0, 1, False)]
