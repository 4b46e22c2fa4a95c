"""Windowed metrics: hand vectors, skew-proof latency against brute force."""

from pyspark.sql import functions as F

from loglens.operators import metrics as m
from loglens.schemas import ACCESS, CLIENT
from loglens.sources.tables import read_table

END = 1591541100000


def access_rows(spark, rows):
    full = [(None, u, t, "GET", p, "1.1", 200, 1, "", "a") for u, t, p in rows]
    return spark.createDataFrame(full, ACCESS)


def client_rows(spark, rows):
    return spark.createDataFrame([(t, "c", "main", "INFO", u, "/") for u, t in rows], CLIENT)


def test_sample_pairs_give_min_max_avg(spark):
    a = access_rows(spark, [("u1", 1591541087579, "/a"), ("u2", 1591541088000, "/a"), ("u3", 1591541089000, "/a"), ("u4", 1591541089500, "/a")])
    c = client_rows(spark, [("u1", 1591541087582), ("u2", 1591541088002), ("u3", 1591541089002)])
    r = m.latency_stats(a, c).collect()
    assert len(r) == 1
    assert (r[0]["min"], r[0]["max"]) == (2, 3)
    assert abs(r[0]["avg"] - 7 / 3) < 1e-12
    assert int(r[0]["timestamp"].timestamp() * 1000) == END


def test_true_minimum_whatever_the_order(spark):
    for lats in ([5], [1, 2, 3], [1, 9, 4], [9, 1, 4]):
        a = access_rows(spark, [(f"u{i}", 1000 + i, "/") for i in range(len(lats))])
        c = client_rows(spark, [(f"u{i}", 1000 + i + d) for i, d in enumerate(lats)])
        r = m.latency_stats(a, c).first()
        assert (r["min"], r["max"]) == (min(lats), max(lats))


def test_duplicates_nulls_negative_and_next_window(spark):
    a = access_rows(spark, [("d", 1000, "/"), ("d", 1000, "/"), (None, 1000, "/"), ("n", 14_990, "/")])
    c = client_rows(spark, [("d", 1010), ("d", 1010), (None, 1005), ("n", 14_980)])
    pairs = m.request_latency(a, c)
    assert pairs.count() == 5
    r = m.latency_stats(a, c).first()
    assert (r["min"], r["max"]) == (-10, 10) and abs(r["avg"] - 30 / 5) < 1e-12
    # A client line in the next window still counts in the server's window.
    late = client_rows(spark, [("n", 15_500)])
    r2 = m.latency_stats(access_rows(spark, [("n", 14_990, "/")]), late).first()
    assert int(r2["timestamp"].timestamp() * 1000) == 15_000


def test_window_bounds_and_dates(spark):
    a = access_rows(spark, [("x", 0, "/a"), ("y", 14_999, "/a"), ("z", 15_000, "/a")])
    got = {(r["path"], int(r["timestamp"].timestamp() * 1000), r["value"]) for r in m.popular_pages(a).collect()}
    assert got == {("a", 15_000, 2), ("a", 30_000, 1)}
    # 23:59:50 is stored under the next date, the date of its window end.
    t = 1586822390000
    r = m.latency_stats(access_rows(spark, [("q", t, "/")]), client_rows(spark, [("q", t + 5)])).first()
    assert str(r["date"]) == "2020-04-14"


def brute_force(pairs):
    return pairs.filter(F.col("timestamp_server").isNotNull()).groupBy(
        F.window(F.timestamp_millis("timestamp_server"), "15 seconds").alias("w")
    ).agg(F.min("latency").alias("min"), F.max("latency").alias("max"), F.avg("latency").alias("avg")).select(
        F.col("w.end").alias("timestamp"), "min", "max", "avg"
    )


def test_summarised_latency_equals_pair_aggregation(spark, odd, sf001):
    for folder in (odd, sf001):
        a = read_table(spark, folder, "access_records")
        c = read_table(spark, folder, "client_records")
        want = brute_force(m.request_latency(a, c))
        got = m.latency_stats(a, c).select("timestamp", "min", "max", F.round("avg", 6).alias("avg"))
        want = want.select("timestamp", "min", "max", F.round("avg", 6).alias("avg"))
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_hot_request_id_does_not_multiply_rows(spark):
    # One request id on many rows of both sides: the summary join stays linear.
    a = access_rows(spark, [("-", 1000 + i, "/") for i in range(300)])
    c = client_rows(spark, [("-", 2000 + i) for i in range(300)])
    r = m.latency_stats(a, c).first()
    assert (r["min"], r["max"]) == (2000 - 1299 + 0, 2299 - 1000)


def test_malicious_counts_count_all_rows(spark):
    df = spark.createDataFrame([(1000, 1), (2000, 0), (3000, None)], "timestamp bigint, malicious int")
    r = m.malicious_counts(df).first()
    assert (r["value"], r["flagged"]) == (3, 1)
