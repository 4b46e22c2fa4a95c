"""Hand-computed vectors for the column functions."""

import pytest
from pyspark.sql import functions as F

from loglens.functions import access_time, client_time, dump_time, pack_prefix, risk_score, section


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text,ms",
    [
        ("7/Jun/2020:14:44:47.579 +0000", 1591541087579),
        ("3/Mar/2020:18:52:05 +0000", 1583261525000),
        ("17/Jun/2020:14:44:47.579 +0200", 1592397887579),
        ("31/Feb/2020:14:44:47.579 +0000", None),
    ],
)
def test_access_time(spark, text, ms):
    assert one(spark, access_time, text) == ms


def test_client_and_dump_time(spark):
    assert one(spark, client_time, "07.06.2020 14:44:49.296") == 1591541089296
    assert one(spark, lambda c: client_time(c, "Europe/Zurich"), "07.06.2020 14:44:49.296") == 1591541089296 - 7_200_000
    assert one(spark, dump_time, "2020-04-14 08:12:00.000000+0000") == 1586851920000


def test_times_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert one(spark, client_time, "07.06.2020 14:44:49.296") == 1591541089296
        assert one(spark, access_time, "7/Jun/2020:14:44:47.579 +0000") == 1591541087579
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize(
    "path,want",
    [
        ("/cart", "cart"), ("/cart/", "cart"), ("/cart/1", "cart"), ("/", "default"), ("//", "default"),
        ("cart", "default"), ("", "default"), (None, "default"), ("//x", ""), ("a/b", "b"),
        ("/cart?x=1", "cart?x=1"), ("/CART/17", "CART"),
    ],
)
def test_section(spark, path, want):
    assert one(spark, section, path) == want


@pytest.mark.parametrize(
    "text,w3,w4",
    [
        ("GET", 4670804, 4670804), ("POST", 5263187, 1347375956), ("PUT", 5264724, 5264724),
        ("DELETE", 4474188, 1145392197), ("Java HTTP", 4874614, 1247901281), ("Mozilla/5.0", 5074810, 1299151465),
        ("gugus", 6780263, 1735747445), ("ab", 24930, 24930), ("", 0, 0), (None, None, None),
    ],
)
def test_pack_prefix(spark, text, w3, w4):
    assert one(spark, lambda c: pack_prefix(c, 3), text) == w3
    assert one(spark, lambda c: pack_prefix(c, 4), text) == w4


def test_pack_prefix_counts_bytes(spark):
    # 'é' is two bytes in UTF-8, so three bytes cover 'é' and 'a'.
    assert one(spark, lambda c: pack_prefix(c, 3), "éab") == 0xC3A961


@pytest.mark.parametrize(
    "method,code,agent,score,score_ci",
    [
        ("GET", 200, "Java HTTP Client/v1.23.0", 0, 0),
        ("GET", 200, "other", 1, 1),
        ("GET", 404, "Java HTTP Client/v1.23.0", 5, 5),
        ("GET", 404, "other", 6, 6),
        ("GET", 500, "Java HTTP Client/v1.23.0", 0, 0),
        ("DELETE", 200, "Java HTTP Client/v1.23.0", 0, 3),
        ("delete", 403, "other", 9, 9),
        (None, None, None, 1, 1),
    ],
)
def test_risk_score(spark, method, code, agent, score, score_ci):
    df = spark.createDataFrame([(method, code, agent)], "method string, httpCode int, userAgent string")
    r = df.select(risk_score().alias("a"), risk_score(ignore_case=True).alias("b")).first()
    assert (r["a"], r["b"]) == (score, score_ci)


def test_a_final_carriage_return_is_text_and_fractions_have_three_digits(spark):
    from loglens.functions.text import java_split
    from loglens.functions.times import access_time

    row = spark.createDataFrame([('a "b"\r', "1/Jan/1970:00:00:01.5 +0000", "1/Jan/1970:00:00:01.500 +0000")], "s string, short string, full string")
    assert tuple(row.select(java_split("s", '"'), access_time("short"), access_time("full")).first()) == (["a ", "b", "\r"], None, 1500)
