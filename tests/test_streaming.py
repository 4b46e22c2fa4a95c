"""Streaming jobs: late data by batch, restart from a checkpoint, stream equals batch."""

import collections
import os
import random
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

import loglens
from loglens.operators import metrics as m
from loglens.schemas import ACCESS, CLIENT, ENVELOPE, TREE_NODE
from loglens.sources.store import list_names, read_results
from loglens.sources.topics import decode_records, read_topic, write_topic
from loglens.streaming import __main__ as command
from loglens.streaming import jobs

ONCE = {"availableNow": True}


def rows_at(spark, times, path="/a"):
    return spark.createDataFrame([(None, f"u{t}", t, "GET", path, "1.1", 200, 1, "", "a") for t in times], ACCESS)


def popular_counts(spark, store):
    res = read_results(spark, store, "popular")
    return sorted((r["path"], int(r["timestamp"].timestamp() * 1000), r["value"]) for r in res.collect())


def test_late_rows_follow_the_watermark_of_the_previous_batch(spark, tmp_dir):
    src, store, cp = tmp_dir + "/src", tmp_dir + "/store", tmp_dir + "/cp"
    for i, times in enumerate([[1_000, 50_000], [2_000], [3_000, 16_000], [200_000]]):
        rows_at(spark, times).coalesce(1).write.parquet(f"{src}/part={i}")
    q = jobs.start_popular_pages(spark, src, store, cp, source_table=None, trigger=ONCE, max_files_per_trigger=1)
    q.awaitTermination()
    # Each batch filters late rows with the previous batch's watermark: 2,000
    # still counts; 3,000 meets a watermark of 20,000 past its window end of
    # 15,000 and is dropped; 16,000 counts because its window is still open.
    assert popular_counts(spark, store) == [("a", 15_000, 2), ("a", 30_000, 1), ("a", 60_000, 1)]
    dropped = sum(sum(o.get("numRowsDroppedByWatermark", 0) for o in p["stateOperators"]) for p in q.recentProgress)
    assert dropped == 1


def test_missing_location_is_a_clear_error(spark):
    with pytest.raises(ValueError, match="checkpoint"):
        jobs.start_popular_pages(spark, "/some/source", "/some/store", None)


def test_stream_equals_batch_with_closing_record(spark, sf001, tmp_dir):
    access = spark.read.parquet(sf001 + "/access_records.parquet")
    src = tmp_dir + "/src"
    access.write.parquet(f"{src}/part=0")
    top = access.agg(F.max("timestamp")).first()[0]
    rows_at(spark, [top + 86_400_000], "/close").write.parquet(f"{src}/part=1")
    jobs.start_popular_pages(
        spark, src, tmp_dir + "/store", tmp_dir + "/cp", source_table=None, trigger=ONCE, max_files_per_trigger=1
    ).awaitTermination()
    batch = m.popular_pages(access).collect()
    want = sorted((r["path"], int(r["timestamp"].timestamp() * 1000), r["value"]) for r in batch)
    assert popular_counts(spark, tmp_dir + "/store") == want


def test_file_sink_resumes_exactly_once(spark, sf001, tmp_dir):
    env = spark.read.parquet(sf001 + "/log_envelopes.parquet")
    halves = env.randomSplit([0.5, 0.5], seed=3)
    for i, part in enumerate(halves):
        part.write.parquet(f"{tmp_dir}/src/part={i}")
        jobs.start_copy(spark, tmp_dir + "/src", tmp_dir + "/sink", tmp_dir + "/cp", ENVELOPE, trigger=ONCE).awaitTermination()
    jobs.start_copy(spark, tmp_dir + "/src", tmp_dir + "/sink", tmp_dir + "/cp", ENVELOPE, trigger=ONCE).awaitTermination()
    out = spark.read.schema(ENVELOPE).parquet(tmp_dir + "/sink")
    assert out.exceptAll(env).count() == 0 and env.exceptAll(out).count() == 0


@pytest.mark.parametrize("parts", [1, 3])
def test_a_table_of_part_files_streams_whole(spark, tmp_dir, parts):
    rows_at(spark, [1_000, 2_000, 16_000, 200_000]).repartition(parts).write.parquet(tmp_dir + "/access_records.parquet")
    rows_at(spark, [1_000]).write.parquet(tmp_dir + "/other.parquet")
    jobs.start_popular_pages(spark, tmp_dir, tmp_dir + "/store", tmp_dir + "/cp", source_table="access_records", trigger=ONCE).awaitTermination()
    assert popular_counts(spark, tmp_dir + "/store") == [("a", 15_000, 2), ("a", 30_000, 1)]


def test_a_missing_table_is_an_error(spark, tmp_dir):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        jobs.start_popular_pages(spark, tmp_dir, tmp_dir + "/store", tmp_dir + "/cp", source_table="access_records", trigger=ONCE)


def test_batches_are_named_by_the_query_that_a_checkpoint_keeps(spark, tmp_dir):
    src, store, cp = tmp_dir + "/src", tmp_dir + "/store", tmp_dir + "/cp"
    names = []
    for part, times in enumerate([[1_000, 100_000], [200_000]]):
        rows_at(spark, times).write.parquet(f"{src}/part={part}")
        query = jobs.start_popular_pages(spark, src, store, cp, source_table=None, trigger=ONCE)
        query.awaitTermination()
        names.append(str(query.id))
        assert jobs.writer_token(spark, cp) == names[0] == str(query.id)
    batches = list_names(spark, store + "/commits/*")
    assert batches and all(str(b).startswith(names[0]) for b in batches)


def test_repeated_deliveries_pass_once_across_restarts(spark, tmp_dir):
    row = (None, "u", 1, "GET", "/a", "1.1", 200, 1, "", "a")
    other = [(*row[:i], None, *row[i + 1 :]) for i in range(1, 10)] + [(*row[:4], "/A", *row[5:]), (*row[:4], "/a ", *row[5:]), (*row[:8], None, "a")]
    nothing = (None,) * 10
    deliveries = [[row, row, nothing, *other[:5]], [row, *other], [nothing, *other, row]]
    for part, rows in enumerate(deliveries):
        spark.createDataFrame(rows, ACCESS).repartition(2).write.parquet(f"{tmp_dir}/src/part={part}")
        jobs.start_unrepeated(spark, tmp_dir + "/src", tmp_dir + "/out", tmp_dir + "/cp", source_table=None, trigger=ONCE).awaitTermination()
    got = [tuple(r) for r in decode_records(spark.read.text(tmp_dir + "/out"), ACCESS).collect()]
    assert collections.Counter(got) == collections.Counter({row, *other})


def test_pairs_after_a_restart_follow_the_join_and_lose_no_window(spark, tmp_dir):
    rng = random.Random(12)
    halves = [{}, {}]
    for half, start in ((0, 0), (1, 500_000)):
        # Some of the second half comes up to two minutes late, some is older than the join's watermark.
        times = lambda: start + rng.randrange(-150_000 * half, 600_000)
        halves[half] = {"access": [(f"u{rng.randrange(300)}", times()) for _ in range(400)], "client": [(f"u{rng.randrange(300)}", times()) for _ in range(300)]}
    watermark = min(max(t for _, t in halves[0][log]) for log in ("access", "client")) - 30_000
    rows = {log: halves[0][log] + [r for r in halves[1][log] if r[1] > watermark] for log in ("access", "client")}
    expected = collections.defaultdict(list)
    for a, t in rows["access"]:
        for c, u in rows["client"]:
            if a == c and abs(u - t) <= 60_000:
                expected[t // 15_000 * 15_000 + 15_000].append(u - t)
    for part in range(2):
        closing = [("closing", 9_000_000)] if part else []
        access = [(None, u, t, "GET", "/", "1.1", 200, 1, "", "a") for u, t in halves[part]["access"] + closing]
        client = [(t, "c", "main", "INFO", u, "/") for u, t in halves[part]["client"] + closing]
        spark.createDataFrame(access, ACCESS).write.parquet(f"{tmp_dir}/access/part={part}")
        spark.createDataFrame(client, CLIENT).write.parquet(f"{tmp_dir}/client/part={part}")
        for _ in range(2):  # a run without new rows changes nothing
            jobs.start_request_pairs(
                spark, tmp_dir + "/access", tmp_dir + "/client", tmp_dir + "/pairs", tmp_dir + "/cp1", access_table=None, client_table=None, trigger=ONCE
            ).awaitTermination()
            jobs.start_pair_latency(spark, tmp_dir + "/pairs", tmp_dir + "/store", tmp_dir + "/cp2", trigger=ONCE).awaitTermination()
    got = {int(r["timestamp"].timestamp() * 1000): (r["min"], r["max"], pytest.approx(r["avg"])) for r in read_results(spark, tmp_dir + "/store", "latency").collect()}
    assert got == {end: (min(x), max(x), sum(x) / len(x)) for end, x in expected.items()}
    assert any(end <= watermark for end in expected)


def line(user, second, path="/a", version="HTTP/1.1"):
    return f'10.0.0.1 - {user} [14/Mar/2026:00:00:{second:02}.000 +0000] "GET {path} {version}" 200 5 "" "a"'


def test_raw_lines_become_metrics(spark, tmp_dir):
    tree = spark.createDataFrame([(0, None, 1, None, "true", None, 1, 3)], TREE_NODE)
    access = [line("u1", 1), line("u2", 2), line("u2", 2), line("u3", 20, "/b/c"), line("u4", 3, version="HTTP/"), "broken"]
    client = ["14.03.2026 00:00:02.000 C main INFO: user=u1 resource=/a", "14.03.2026 00:00:05.000 C main INFO: user=u2 resource=/a", "14.03.2026 no"]
    # A day later every window is closed.
    closing = [line("closing", 1).replace("14/Mar", "15/Mar")], ["15.03.2026 00:00:01.000 C main INFO: user=closing resource=/"]
    for part, lines in enumerate([(access, client), closing]):
        rows = [("t", [tag], None, x, "p", "h") for tag, xs in zip(("access", "client"), lines) for x in xs]
        spark.createDataFrame(rows, ENVELOPE).write.parquet(f"{tmp_dir}/src/part={part}")
        jobs.run_system(spark, tmp_dir + "/src", tmp_dir + "/system", tmp_dir + "/store", tree, source_table=None)
    found = {(r["metric"], r["path"], r["timestamp"].second): (r["value"], r["flagged"], r["min"], r["max"], r["avg"]) for r in read_results(spark, tmp_dir + "/store").collect()}
    assert found == {
        ("popular", "a", 15): (3, None, None, None, None), ("popular", "b", 30): (1, None, None, None, None),
        ("malicious", None, 15): (3, 3, None, None, None), ("malicious", None, 30): (1, 1, None, None, None),
        ("latency", None, 15): (None, None, 1000, 3000, pytest.approx(7000 / 3)),
    }
    assert sorted(r["message"] for r in spark.read.parquet(tmp_dir + "/system/rejects").collect()) == sorted(["14.03.2026 no", "broken", line("u4", 3, version="HTTP/")])


class Recorder:
    """Stands in for a stream reader or writer and notes what it is told; no broker runs in the tests."""

    def __init__(self):
        self.told = {}

    def __getattr__(self, name):
        def tell(*args, **kwargs):
            if name == "option":
                self.told[args[0]] = args[1]
            elif args or kwargs:
                self.told[name] = args[0] if args else kwargs
            return self

        return tell

    def __getitem__(self, name):
        return self


def test_topics_of_a_broker(spark):
    reader = Recorder()
    source = type("Session", (), {"readStream": reader})
    read_topic(source, "b1:9092,b2:9092", "kafka", "access", {"kafka.security.protocol": "SSL", "startingOffsets": "latest"})
    assert reader.told["format"] == "kafka"
    assert {k: reader.told[k] for k in ("kafka.bootstrap.servers", "subscribe", "startingOffsets", "kafka.security.protocol")} == {
        "kafka.bootstrap.servers": "b1:9092,b2:9092", "subscribe": "access", "startingOffsets": "latest", "kafka.security.protocol": "SSL",
    }
    writer = Recorder()
    write_topic(type("Stream", (), {"writeStream": writer}), "b1:9092", "/cp", "kafka", "parsed", options={"kafka.acks": "all"})
    assert (writer.told["format"], writer.told["topic"], writer.told["kafka.acks"], writer.told["checkpointLocation"]) == ("kafka", "parsed", "all", "/cp")


def test_command_line_passes_brokers_and_console(monkeypatch):
    given = {}
    monkeypatch.setattr(jobs, "start_popular_pages", lambda *args, **kwargs: given.update(kwargs, args=args[1:]) or Recorder())
    command.main(["popular", "--source", "b:9092", "--source-format", "kafka", "--source-table", "access", "--option", "kafka.sasl.mechanism=PLAIN", "--checkpoint", "/cp", "--console"])
    assert given == {
        "args": ("b:9092", None, "/cp"), "console": True, "source_table": "access", "source_format": "kafka", "options": {"kafka.sasl.mechanism": "PLAIN"}, "trigger": None,
    }


def test_results_on_the_console(spark, tmp_dir):
    rows_at(spark, [1_000, 2_000, 200_000], "/seen").write.parquet(tmp_dir + "/access_records.parquet")
    # The console belongs to Spark's own process, so the command runs in one of its own.
    settings = {**os.environ, "PYSPARK_SUBMIT_ARGS": "--conf spark.ui.enabled=false --conf spark.sql.session.timeZone=UTC --conf spark.sql.shuffle.partitions=2 pyspark-shell"}
    job = [sys.executable, "-m", "loglens.streaming", "popular", "--source", tmp_dir, "--checkpoint", tmp_dir + "/cp", "--console", "--once"]
    out = subprocess.run(job, env=settings, cwd=os.path.dirname(os.path.dirname(loglens.__file__)), capture_output=True, text=True, timeout=300).stdout
    assert "|seen|1970-01-01 00:00:15|2" in out.replace(" ", "").replace("1970-01-01", "1970-01-01 ")
