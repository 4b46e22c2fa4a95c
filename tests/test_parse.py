"""Parsers: sample lines, bad lines, round trips and reject accounting."""

import json

from pyspark.sql import functions as F

from loglens.operators.parse import parse_access, parse_client, parse_rejects, route_by_tag
from loglens.schemas import ACCESS, ENVELOPE
from loglens.sources.dumps import classify_dump_lines, read_topic_dump
from loglens.sources.logs import read_logs
from loglens.sources.tables import read_table
from loglens.sources.topics import decode_records

ACCESS_LINE = '10.0.0.8 - u1 [7/Jun/2020:14:44:49.293 +0000] "PUT /catalog/12 HTTP/1.1" 400 4678 "" "Curl/7.68"'
CLIENT_LINE = "07.06.2020 14:44:49.296 com.example.client main INFO: user=u1 resource=/catalog/12"


def envelopes(spark, lines):
    rows = [("2020-06-07T14:44:50.000Z", [tag] if tag else None, "1", msg, "/var/log/x.log", "h") for tag, msg in lines]
    return spark.createDataFrame(rows, ENVELOPE)


def test_access_sample_both_dialects(spark):
    env = envelopes(spark, [("access", ACCESS_LINE), ("access", ACCESS_LINE + "\r")])
    combined = parse_access(env).collect()
    assert len(combined) == 2
    r = combined[0]
    assert (r.ip, r.user, r.timestamp, r.method, r.path, r.httpVersion, r.httpCode, r.bytes, r.referer, r.userAgent) == (
        "10.0.0.8", "u1", 1591541089293, "PUT", "/catalog/12", "1.1", 400, 4678, "", "Curl/7.68"
    )
    pos = parse_access(env, dialect="positional").collect()
    assert pos[0].httpVersion == "HTTP/1.1" and pos[0].referer == "" and pos[0].userAgent == "Curl/7.68"


def test_access_bad_lines(spark):
    bad = [
        "",
        ACCESS_LINE[:40],
        ACCESS_LINE.replace("7/Jun/2020", "31/Feb/2020"),
        ACCESS_LINE.replace(" 400 ", " abc "),
        ACCESS_LINE.replace('" 400', '"  400'),
    ]
    env = envelopes(spark, [("access", b) for b in bad])
    assert parse_access(env).count() == 0
    rej = parse_rejects(env).collect()
    assert len(rej) == len(bad) and all(r.tag == "access" and r.reason for r in rej)


def test_byte_dash_differs_by_dialect(spark):
    env = envelopes(spark, [("access", ACCESS_LINE.replace(" 4678 ", " - "))])
    rows = parse_access(env).collect()
    assert len(rows) == 1 and rows[0].bytes is None
    assert parse_access(env, dialect="positional").count() == 0


def test_millis_optional(spark):
    env = envelopes(spark, [("access", ACCESS_LINE.replace(":49.293", ":49"))])
    assert parse_access(env).first().timestamp == 1591541089000


def test_client_sample_and_bad(spark):
    env = envelopes(spark, [("client", CLIENT_LINE), ("client", CLIENT_LINE + "\r"), ("client", CLIENT_LINE.replace("user=u1 ", ""))])
    rows = parse_client(env).collect()
    assert len(rows) == 2
    assert (rows[0].timestamp, rows[0].javaFile, rows[0].thread, rows[0].logLevel, rows[0].user, rows[0].resource) == (
        1591541089296, "com.example.client", "main", "INFO", "u1", "/catalog/12"
    )
    assert rows[1].resource == "/catalog/12"
    pos = parse_client(env, dialect="positional").collect()
    assert len(pos) == 2 and sorted(r.resource for r in pos) == ["/catalog/12", "/catalog/12\r"]


def test_round_trip_of_rendered_access_rows(spark, sf001):
    # Render typed rows as combined-format lines, parse them back and expect the same records.
    access = read_table(spark, sf001, "access_records").filter(
        F.col("timestamp").isNotNull() & F.col("httpCode").isNotNull() & F.col("referer").isNotNull()
        & F.col("timestamp").between(1_000_000_000_000, 4_000_000_000_000)
        & ~F.col("path").contains(" ") & ~F.col("userAgent").contains('"') & (F.col("ip") != "")
        & (F.col("user") != "") & (F.col("method") != "") & (F.col("path") != "")
    )
    ts = F.date_format(F.timestamp_millis("timestamp"), "d/MMM/yyyy:HH:mm:ss.SSS")
    line = F.format_string(
        '%s - %s [%s +0000] "%s %s HTTP/%s" %d %s "%s" "%s"',
        "ip", "user", ts, "method", "path", "httpVersion", "httpCode",
        F.coalesce(F.col("bytes").cast("string"), F.lit("-")), "referer", "userAgent",
    )
    env = access.select(
        F.lit("t").alias("ingest_time"), F.array(F.lit("access")).alias("tags"), F.lit("1").alias("version"),
        line.alias("message"), F.lit("p").alias("path"), F.lit("h").alias("host"),
    )
    parsed = parse_access(env)
    assert parsed.exceptAll(access).count() == 0
    assert access.exceptAll(parsed).count() == 0


def test_every_envelope_is_accounted_for(spark, odd):
    env = read_table(spark, odd, "log_envelopes")
    rej = parse_rejects(env)
    for tag, parser in (("access", parse_access), ("client", parse_client)):
        carried = route_by_tag(env, tag).count()
        assert parser(env).count() + rej.filter(F.col("tag") == tag).count() == carried
    neither = env.filter(
        ~F.coalesce(F.array_contains("tags", "access"), F.lit(False)) & ~F.coalesce(F.array_contains("tags", "client"), F.lit(False))
    ).count()
    assert rej.filter(F.col("tag").isNull()).count() == neither


def test_line_holding_a_nul_character_still_parses(spark):
    env = envelopes(spark, [("access", ACCESS_LINE.replace("Curl/7.68", "Curl\u00007.68"))])
    rows = parse_access(env).collect()
    assert len(rows) == 1 and rows[0].userAgent == "Curl\u00007.68" and rows[0].httpCode == 400


def test_messages_keep_their_types(spark):
    whole = {"ip": "1", "user": "u", "timestamp": 5, "method": "GET", "path": '"ip":5', "httpVersion": "1.1", "httpCode": 200, "bytes": 1, "referer": "", "userAgent": "ü"}
    changed = [{}, {"ip": 5}, {"ip": True, "user": ["x"], "path": {"a": "b"}}, {"timestamp": "5"}, {"httpCode": "200"}, {"ip": None, "more": 1}]
    messages = [json.dumps({**whole, **c}, ensure_ascii=i % 2 == 0) for i, c in enumerate(changed)]
    kept = lambda k, v: v if v is None or type(v) is type(whole[k]) else None
    expected = [tuple(kept(k, {**whole, **c}[k]) for k in whole) for c in changed] + [(None,) * 10]
    assert [tuple(r) for r in decode_records(spark.createDataFrame([(x,) for x in [*messages, "no message"]], "value string").coalesce(1), ACCESS).collect()] == expected


def test_only_whole_objects_are_records(spark):
    good = ['{"ip":"a"}', ' {"ip":"a"} ', '{"ip":"a","x":[{}]}', "{}"]
    bad = ['{"ip":"a"} junk', '{"ip":"a"}{"ip":"b"}', '{"ip":"a"},{"ip":"b"}', '{"ip":"a"}] junk [{}', '{"ip":"a"},"end":0} junk {', "[{}]", '"a"', '{"ip":', "5"]
    lines = spark.createDataFrame([(x,) for x in [*good, *bad, "% {}", "  "]], "text string").coalesce(1)
    assert [r["kind"] for r in classify_dump_lines(lines).collect()] == ["record"] * len(good) + ["malformed"] * len(bad) + ["status", "blank"]


def test_status_of_a_dumped_record_may_be_digits(spark):
    rows = ['{"httpCode":200}', '{"httpCode":"404"}', '{"httpCode":"4x"}', '{"httpCode":2.5}', '{"ip":7,"httpCode":"1"}']
    found = read_topic_dump(spark.createDataFrame([(x,) for x in rows], "text string").coalesce(1)).select("ip", "httpCode").collect()
    assert [tuple(r) for r in found] == [(None, 200), (None, 404), (None, None), (None, None), (None, 1)]


def test_accepted_and_rejected_lines_add_up(spark, sf001, odd):
    for folder in (sf001, odd):
        envelopes = read_table(spark, folder, "log_envelopes")
        for dialect in ("combined", "positional"):
            rejected = {r["tag"]: r["count"] for r in parse_rejects(envelopes, dialect).groupBy("tag").count().collect()}
            for tag, parse in (("access", parse_access), ("client", parse_client)):
                assert parse(envelopes, dialect).count() + rejected.get(tag, 0) == route_by_tag(envelopes, tag).count()


def test_log_files_name_their_full_path(spark, tmp_dir):
    path = tmp_dir + "/my log+1 %41.txt"
    with open(path, "w", newline="") as f:
        f.write("one\r\n\ntwo")
    assert [tuple(r) for r in read_logs(spark, tmp_dir, "access").collect()] == [(x, ["access"], path) for x in ("one", "", "two")]
