"""The versioned result store: last write wins, replays change nothing, ranges prune."""

import datetime

import pytest
from pyspark.sql import functions as F

from loglens.plans import dashboard
from loglens.schemas import METRIC_WRITE
from loglens.sources import store as result_store
from loglens.sources.store import compact_results, read_results, upsert_results
from loglens.sources.tables import read_table
from tests.helpers import assert_same_rows, spark_rows


def test_batches_with_replay_equal_latest_per_key(spark, sf001, tmp_dir):
    writes = read_table(spark, sf001, "metric_writes")
    ids = sorted(r.write_id for r in writes.select("write_id").collect())
    cut = [ids[len(ids) * i // 3] for i in range(3)] + [ids[-1] + 1]
    store = tmp_dir + "/store"
    for i in [0, 1, 2, 1, 2]:
        upsert_results(writes.filter((F.col("write_id") >= cut[i]) & (F.col("write_id") < cut[i + 1])), store, f"b{i}")
    got = read_results(spark, store).select(*[F.col(c).cast("int") if c == "value" else F.col(c) for c in
                                               ["metric", "path", "date", "timestamp", "value", "min", "max", "avg"]])
    assert_same_rows(spark_rows(got), spark_rows(dashboard.read_result_store(spark, sf001)))


def test_range_read_prunes_date_partitions(spark, sf001, tmp_dir):
    store = tmp_dir + "/store"
    upsert_results(read_table(spark, sf001, "metric_writes"), store, "all")
    df = read_results(spark, store, "popular", dashboard.DASHBOARD_START, dashboard.DASHBOARD_END)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "date" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_backfill_twice_is_idempotent(spark, sf001):
    a = dashboard.backfill_popular_pages(spark, sf001)
    assert a.groupBy("path", "timestamp").count().filter("count > 1").count() == 0
    store = dashboard._seeded_store(spark, sf001)
    from loglens.operators import metrics as m

    recomputed = m.popular_pages(read_table(spark, sf001, "access_records"))
    dashboard.backfill(store, "popular", recomputed)
    once = spark_rows(read_results(spark, store, "popular").select("path", "date", "timestamp", "value"))
    dashboard.backfill(store, "popular", recomputed)
    twice = spark_rows(read_results(spark, store, "popular").select("path", "date", "timestamp", "value"))
    assert_same_rows(twice, once)
    assert_same_rows(once, spark_rows(a))


def at(second):
    return datetime.datetime(2026, 3, 14, 0, 0, second)


def writes(spark, *rows):
    """Counts as (write id, metric, path, day, window end, value, time of the write)."""
    return spark.createDataFrame([(i, m, p, datetime.date(2026, 3, d), t, v, None, None, None, w) for i, m, p, d, t, v, w in rows], METRIC_WRITE)


def values(spark, store):
    return sorted((r["metric"], r["path"] or "", r["timestamp"], r["value"]) for r in read_results(spark, store).collect())


def test_compaction_keeps_the_latest_write_of_each_key(spark, tmp_dir):
    upsert_results(writes(spark, (1, "popular", "a", 14, at(0), 1, at(1)), (2, "popular", None, 14, at(0), 5, at(1)), (3, "malicious", None, 15, at(0), 7, at(1))), tmp_dir, "a")
    upsert_results(writes(spark, (4, "popular", "a", 14, at(0), 2, at(2)), (5, "popular", None, 14, at(0), 6, at(0)), (6, "malicious", None, 14, at(0), 8, at(2))), tmp_dir, "b")
    before = values(spark, tmp_dir)
    report = lambda: sorted((r["metric"], r["date"].day, r["writes"], r["kept"], r["removed"]) for r in compact_results(spark, tmp_dir).collect())
    # The malicious key moved to another date, so its first partition loses everything.
    assert report() == [("malicious", 14, 1, 1, 0), ("malicious", 15, 1, 0, 1), ("popular", 14, 4, 2, 2)]
    assert values(spark, tmp_dir) == before == [("malicious", "", at(0), 8), ("popular", "", at(0), 5), ("popular", "a", at(0), 2)]
    assert report() == [("malicious", 14, 1, 1, 0), ("popular", 14, 2, 2, 0)]
    assert not upsert_results(writes(spark, (1, "popular", "a", 14, at(0), 1, at(9))), tmp_dir, "a")
    assert upsert_results(writes(spark, (7, "popular", "a", 14, at(0), 3, at(9))), tmp_dir, "c")
    assert values(spark, tmp_dir)[-1] == ("popular", "a", at(0), 3)


def test_a_stopped_compaction_changes_nothing(spark, tmp_dir, monkeypatch):
    upsert_results(writes(spark, (1, "popular", "a", 14, at(0), 1, at(1)), (2, "popular", "a", 14, at(0), 2, at(2))), tmp_dir, "a")
    before = values(spark, tmp_dir)

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(result_store, "create_file", stop)
    with pytest.raises(KeyboardInterrupt):
        compact_results(spark, tmp_dir)
    with pytest.raises(KeyboardInterrupt):
        upsert_results(writes(spark, (3, "popular", "a", 14, at(0), 3, at(3))), tmp_dir, "b")
    monkeypatch.undo()
    assert values(spark, tmp_dir) == before
    assert upsert_results(writes(spark, (3, "popular", "a", 14, at(0), 3, at(3))), tmp_dir, "b")
    assert [r["removed"] for r in compact_results(spark, tmp_dir).collect()] == [2]


def test_a_backfill_beats_a_write_from_the_future(spark, tmp_dir):
    upsert_results(writes(spark, (9, "popular", "a", 14, at(0), 1, datetime.datetime(2999, 1, 1))), tmp_dir, "a")
    for value in (4, 5):
        dashboard.backfill(tmp_dir, "popular", spark.createDataFrame([("a", at(0), value)], "path string, timestamp timestamp, value long"))
        assert values(spark, tmp_dir) == [("popular", "a", at(0), value)]


def test_an_empty_store(spark, tmp_dir):
    assert values(spark, tmp_dir) == [] and compact_results(spark, tmp_dir).count() == 0
