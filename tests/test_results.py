"""Series, saved records, feature rows and variants of the metrics, against values worked out by hand."""

import datetime
import json

import pytest

from loglens.operators import labels, metrics, series
from loglens.operators.parse import parse_access, parse_client, relay_envelope
from loglens.operators.tree import flag_malicious
from loglens.plans import dashboard, detection
from loglens.schemas import ACCESS, CLIENT, ENVELOPE, LABELLED, METRIC_WRITE, TREE_NODE
from loglens.sources.datasets import read_dataset, write_dataset
from loglens.sources.dumps import read_result_dump
from loglens.sources.topics import encode_records

DAY = datetime.date(2026, 3, 14)
MIDNIGHT = datetime.datetime(2026, 3, 14)
START = 1773446400000


def write(i, metric, second, path=None, value=None, low=None, high=None, mean=None):
    end = MIDNIGHT + datetime.timedelta(seconds=second)
    return (i, metric, path, DAY, end, value, low, high, mean, MIDNIGHT + datetime.timedelta(minutes=i))


WRITES = [
    write(1, "malicious", 30, value=5), write(2, "malicious", 0, value=4), write(3, "malicious", 0, value=6), write(4, "malicious", -15, value=9),
    write(5, "popular", 15, "a", 1), write(6, "popular", 0, "a", 2), write(7, "popular", 0, "", 3), write(8, "latency", 15, low=None, high=7, mean=2.5),
]


def points(df):
    return sorted((r["series"], r["x"], r["y"]) for r in df.collect())


def test_series_of_a_range_with_both_ends(spark):
    state = dashboard.store_state(spark.createDataFrame(WRITES, METRIC_WRITE))
    x = START / 1000
    assert points(series.malicious_series(state, START, START + 30_000)) == [("malicious", x, 6.0), ("malicious", x + 30, 5.0)]
    assert points(series.popular_series(state, START, START)) == [("", x, 3.0), ("a", x, 2.0)]
    latency = {r["series"]: (r["x"], r["y"]) for r in series.latency_series(state, START, START + 15_000).collect()}
    assert latency == {"min": (x + 15, None), "max": (x + 15, 7.0), "avg": (x + 15, 2.5)}
    assert series.malicious_series(state, START + 1, START).count() == 0


def test_points_are_collected_in_order(spark, tmp_dir):
    spark.createDataFrame(WRITES, METRIC_WRITE).write.parquet(tmp_dir + "/metric_writes.parquet")
    found = {(r["route"], r["series"]): [tuple(p) for p in r["points"]] for r in dashboard.dashboard_read(spark, tmp_dir).collect()}
    x = START / 1000
    assert found == {
        ("malicious", "malicious"): [(x, 6.0), (x + 30, 5.0)], ("popular", "a"): [(x, 2.0), (x + 15, 1.0)], ("popular", ""): [(x, 3.0)],
        ("latency", "min"): [(x + 15, None)], ("latency", "max"): [(x + 15, 7.0)], ("latency", "avg"): [(x + 15, 2.5)],
    }


def test_result_dump_lines(spark):
    text = ["", " date | timestamp | value", "---+---+---", " 2026-03-11 | 2026-03-11 00:23:30.123456+0100 |    -34  ", " 2026-03-11 | 2026-03-11 00:23:30+0000 | 3", "2026-02-30 | 2026-03-11 00:23:30.000000+0000 | 3", "a | b | c | d", "(1 rows)"]
    assert [tuple(r) for r in read_result_dump(spark.createDataFrame([(t,) for t in text], "text string")).collect()] == [(datetime.date(2026, 3, 11), 1773185010123, -34)]


def request(**more):
    row = {"ip": "1", "user": "u", "timestamp": 1000, "method": "GET", "path": "/a", "httpVersion": "1.1", "httpCode": 200, "bytes": 1, "referer": "", "userAgent": "Mozilla"}
    return tuple({**row, **more}.values())


def test_saved_records_and_messages_keep_nulls(spark, tmp_dir):
    rows = [(*request(path='ü"\n\\'), 1), (*[None] * 10, 0), (*request(referer=None), 0)]
    df = spark.createDataFrame(rows, LABELLED)
    write_dataset(df, tmp_dir + "/set")
    assert sorted(map(tuple, read_dataset(spark, tmp_dir + "/set", LABELLED).collect()), key=str) == sorted(rows, key=str)
    assert [tuple(json.loads(r["value"]).items()) for r in encode_records(df).collect()] == [tuple(zip(LABELLED.names, r)) for r in rows]
    with open(tmp_dir + "/array.json", "w") as f:
        json.dump([dict(zip(LABELLED.names, r)) for r in rows], f)
    assert read_dataset(spark, tmp_dir + "/array.json", LABELLED, multi_line=True).count() == 3


def test_feature_rows(spark):
    df = spark.createDataFrame([(*request(method="POST", userAgent="é1"), 1), (*request(method="", userAgent=None, httpCode=None), 0)], LABELLED)
    assert [tuple(r) for r in labels.request_features(df).collect()] == [(1000, 0x504F53, 200, 0xC3A931, 1), (1000, 0, None, None, 0)]


def test_relayed_envelopes_change_their_field_names_only(spark):
    row = ("t", ["access", None], None, "m\r", "p", "h")
    relayed = relay_envelope(spark.createDataFrame([row], ENVELOPE))
    assert relayed.columns == ["timestamp", "tags", "version", "message", "path", "host"] and tuple(relayed.first()) == row


def test_positional_parsers_return_every_field(spark):
    lines = {"access": '10.0.0.8 - u1 [7/Jun/2020:14:44:49.293 +0000] "PUT /c?x=1 HTTP/1.1" 400 46 "-" "Curl/7.68 (a b)"', "client": "07.06.2020 14:44:49.296 com.C main INFO: user=u1 resource=/c?x=1"}
    df = spark.createDataFrame([("t", [tag], None, line, "p", "h") for tag, line in lines.items()], ENVELOPE)
    assert [tuple(r) for r in parse_access(df, "positional").collect()] == [("10.0.0.8", "u1", 1591541089293, "PUT", "/c?x=1", "HTTP/1.1", 400, 46, "-", "Curl/7.68 (a b)")]
    # A value is what stands between the first and the second '='.
    assert [tuple(r) for r in parse_client(df, "positional").collect()] == [(1591541089296, "com.C", "main", "INFO", "u1", "/c?x")]


def test_latency_by_window_start_and_by_section(spark):
    access = spark.createDataFrame([request(user=u, timestamp=t, path=p) for u, t, p in (("a", 1000, "/x"), ("a", 2000, "/y"), ("b", 14_000, "/x/1"), ("b", 15_000, "/x"))], ACCESS)
    client = spark.createDataFrame([(t, "c", "m", "I", u, "/") for u, t in (("a", 1005), ("a", None), ("b", 14_001))], CLIENT)
    start = metrics.latency_stats(access, client, label="start", server_minus_client=True, integer_avg=True).collect()
    # Server minus client: -5, 995, -1 and 999; means are cut towards zero.
    assert sorted((r["timestamp"].second, r["min"], r["max"], r["avg"]) for r in start) == [(0, -5, 995, 329), (15, 999, 999, 999)]
    by_section = metrics.latency_stats(access, client, by_section=True).collect()
    assert sorted((r["path"], r["timestamp"].second, r["min"], r["max"], r["avg"], r["pairs"]) for r in by_section) == [("x", 15, 1, 5, 3.0, 3), ("x", 30, -999, -999, -999.0, 1), ("y", 15, -995, -995, -995.0, 2)]


def test_flags_by_section_and_agreement_with_labels(spark, tmp_dir):
    # A made-up tree: statuses above 300 are malicious in 3 of 4 cases.
    tree = [(0, None, 1, None, "true", None, 9, 3), (1, 0, 1, "httpCode", "lessOrEqual", 300.0, 8, 0), (2, 0, 2, None, "true", None, 1, 3)]
    nodes = spark.createDataFrame(tree, TREE_NODE)
    rows = [request(httpCode=c, path=p) for c, p in ((200, "/a"), (404, "/a"), (404, "/b"), (None, "/b"))]
    counts = metrics.malicious_counts(flag_malicious(spark.createDataFrame(rows, ACCESS), nodes), by_section=True).collect()
    assert sorted((r["path"], r["value"], r["flagged"]) for r in counts) == [("a", 2, 1), ("b", 2, 1)]
    nodes.write.parquet(tmp_dir + "/tree_nodes.parquet")
    spark.createDataFrame([(*r, label) for r, label in zip(rows, (0, 1, 0, 1))], LABELLED).write.parquet(tmp_dir + "/labelled_requests.parquet")
    assert tuple(detection.evaluate_tree(spark, tmp_dir).first()) == (4, 3, 2, pytest.approx(2 / 3), pytest.approx(2 / 3))


def test_naive_bayes_on_held_out_rows(spark, tmp_dir):
    rows = [(*request(user=str(i), httpCode=404 if i % 3 == 0 else 200), int(i % 3 == 0)) for i in range(3_000)]
    spark.createDataFrame(rows, LABELLED).write.parquet(tmp_dir + "/labelled_requests.parquet")
    r = detection.naive_bayes_holdout(spark, tmp_dir).first()
    assert r["train_rows"] + r["test_rows"] == 3_000 and 200 < r["test_rows"] < 400
    assert r["accuracy"] == 1.0 and r["majority_accuracy"] == pytest.approx(1 - r["predicted_positive"] / r["test_rows"])
