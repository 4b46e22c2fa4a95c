"""Recorded requests as log lines, and their release at a chosen pace."""

import collections
import time

from pyspark.sql import functions as F

from loglens.operators.parse import parse_access, parse_client
from loglens.plans import replay
from loglens.schemas import ACCESS, ACCESS_COLUMNS, CLIENT, CLIENT_COLUMNS
from loglens.sources.logs import read_logs
from loglens.sources.tables import read_table

# Requests made up for the tests.
GOOD = ("10.0.0.1", "anna", 1_700_000_000_007, "get", "/a?b=[1]", "1.1", 200, None, None, "Agent 1 (x; y)")


def access(spark, *changes):
    rows = [{**dict(zip(ACCESS_COLUMNS, GOOD)), **c} for c in changes]
    return spark.createDataFrame([tuple(r.values()) for r in rows], ACCESS)


def test_lines_by_hand(spark):
    rows = access(spark, {}, {"timestamp": -1, "bytes": 5, "referer": "", "userAgent": ""})
    assert [r.message for r in replay.log_lines(rows, "access").collect()] == [
        '10.0.0.1 - anna [14/Nov/2023:22:13:20.007 +0000] "get /a?b=[1] HTTP/1.1" 200 - "-" "Agent 1 (x; y)"',
        '10.0.0.1 - anna [31/Dec/1969:23:59:59.999 +0000] "get /a?b=[1] HTTP/1.1" 200 5 "" ""',
    ]
    client = spark.createDataFrame([(1_700_000_000_007, "Shop.java", "main", "INFO", "anna", "/a")], CLIENT)
    assert replay.log_lines(client, "client").first().message == "14.11.2023 22:13:20.007 Shop.java main INFO: user=anna resource=/a"


def test_records_that_no_line_can_carry(spark):
    bad = [{"user": None}, {"userAgent": None}, {"timestamp": None}, {"httpCode": None}, {"ip": ""}, {"path": "/a b"}, {"referer": 'a"b'}, {"userAgent": "a\tb"}, {"method": "get\n"}]
    assert replay.log_lines(access(spark, *bad), "access").count() == 0


def test_parsing_gives_records_back(spark, sf001, odd):
    for folder in (sf001, odd):
        lines = replay.replay_recorded_traffic(spark, folder).withColumn("tags", F.array("log"))
        for log, columns, parse in (("access", ACCESS_COLUMNS, parse_access), ("client", CLIENT_COLUMNS, parse_client)):
            records = read_table(spark, folder, f"{log}_records").filter(replay.fits_a_line(log)).select(columns)
            if log == "access":
                records = records.fillna("-", ["referer"])
            got = collections.Counter(map(tuple, parse(lines.filter(F.col("log") == log)).select(columns).collect()))
            assert got == collections.Counter(map(tuple, records.collect())) and got


def test_release_in_steps(spark, tmp_dir):
    rows = access(spark, *[{"timestamp": 1_700_000_000_000 + 1000 * i, "path": f"/{i}"} for i in range(9)], {"ip": None})
    lines = replay.write_recording(rows, spark.createDataFrame([], CLIENT), f"{tmp_dir}/recording")
    assert spark.read.parquet(f"{tmp_dir}/recording/quarantine/access").count() == 1
    replay.write_logs(lines, f"{tmp_dir}/all")
    assert [r.message.split()[6] if r.message.split()[5] == '"get' else None for r in read_logs(spark, f"{tmp_dir}/all/log=access", "access").collect()] == [f"/{i}" for i in range(9)]
    query = replay.start_release(lines, f"{tmp_dir}/live", f"{tmp_dir}/checkpoint", speed=5, every_seconds=1)
    try:
        end = time.time() + 60
        while time.time() < end and (not query.lastProgress or query.lastProgress["batchId"] < 2):
            time.sleep(0.2)
    finally:
        query.stop()
    steps = spark.read.text(f"{tmp_dir}/live").groupBy("step").count().orderBy("step").collect()
    assert [tuple(r) for r in steps] == [(0, 5), (1, 4)]
    assert replay.start_release(lines.limit(0), f"{tmp_dir}/none", f"{tmp_dir}/c") is None
