"""Comparisons of logs and results: every status, and both directions of a lost line."""

import collections
import datetime
import random

from loglens.operators import series
from loglens.plans import dashboard
from loglens.schemas import ACCESS, TREE_NODE
from loglens.sources.store import read_results
from loglens.streaming import jobs

RESULT = "metric string, path string, timestamp timestamp, value long, min long, max long, avg double"


def at(second):
    return datetime.datetime(2026, 3, 14, 0, 0, second)


def test_a_restored_dump_replaces_values_once(spark, tmp_dir):
    stored = spark.createDataFrame([(at(s), v) for s, v in ((0, 1), (15, 2), (30, None))], "timestamp timestamp, value long")
    dashboard.backfill(tmp_dir, "malicious", stored)
    text = [
        " date       | timestamp                       | value", "------------+---------------------------------+-------",
        " 2026-03-14 | 2026-03-14 00:00:00.000000+0000 |     7 ", " 2000-01-01 | 2026-03-14 01:00:45.000000+0100 |     8", " 2026-03-14 | 2026-03-14 00:00:15.000000+0000 |  2",
        " 2026-03-14 | 2026-03-14 00:00:00.000000+0000 |     9", "---MORE---", "(4 rows)",
    ]
    lines = spark.createDataFrame([(i, t) for i, t in enumerate(text)], "line_id long, text string").repartition(3)
    expected = [(0, 9), (15, 2), (30, None), (45, 8)]
    for changed in (2, 0):
        assert dashboard.restore_results(lines, tmp_dir) == changed
        assert sorted((r["timestamp"].second, r["value"]) for r in read_results(spark, tmp_dir, "malicious").collect()) == expected


def test_thinned_series_keep_peaks_and_dips(spark):
    rng = random.Random(22)
    points = [(s, 600.0 * i - 3000, None if rng.random() < 0.1 else float(rng.randrange(4))) for s in ("a", None) for i in range(40)]
    expected = set()
    for key in {(s, x // 3600) for s, x, _ in points}:
        part = [(s, x, y) for s, x, y in points if (s, x // 3600) == key and y is not None]
        if part:
            expected |= {min(part, key=lambda p: (p[2], p[1])), min(part, key=lambda p: (-p[2], p[1]))}
    thin = series.thin_series(spark.createDataFrame(points, "series string, x double, y double"))
    assert sorted(map(tuple, thin.collect()), key=str) == sorted(expected, key=str)
    assert series.thin_series(thin).exceptAll(thin).isEmpty()


def test_incidents_end_after_the_gap(spark, tmp_dir):
    # A made-up tree that flags every status above 300.
    tree = [(0, None, 1, None, "true", None, 1, 1), (1, 0, 1, "httpCode", "lessOrEqual", 300.0, 1, 0), (2, 0, 2, None, "true", None, 0, 1)]
    row = lambda ip, t, path="/a", code=404: (ip, "u", t, "GET", path, "1.1", code, 1, "", "x")
    first = [row("a", 1), row("a", 300_001, "/b"), row("a", 1, "/b"), row("b", 5), row("a", 450_000, code=200), row(None, 7), row("b", None)]
    second = [row("a", 600_001, "/C"), row("a", 900_002), row("closing", 9_000_000)]
    for part, rows in enumerate((first, second)):
        spark.createDataFrame(rows, ACCESS).write.parquet(f"{tmp_dir}/src/part={part}")
        jobs.start_incidents(
            spark, tmp_dir + "/src", tmp_dir + "/out", tmp_dir + "/cp", spark.createDataFrame(tree, TREE_NODE), source_table=None, trigger={"availableNow": True}
        ).awaitTermination()
    found = [(r["ip"], r["f"], r["l"], r["requests"], r["sections"]) for r in spark.read.parquet(tmp_dir + "/out").selectExpr("*", "unix_millis(first_seen) f", "unix_millis(last_seen) l").collect()]
    assert sorted(found) == [("a", 1, 600_001, 4, ["C", "a", "b"]), ("a", 900_002, 900_002, 1, ["a"]), ("b", 5, 5, 1, ["a"])]
