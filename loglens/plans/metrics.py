"""Batch runs of the metric jobs over the access and client tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.text import section
from loglens.operators import metrics as m
from loglens.operators.tree import flag_malicious
from loglens.sources.tables import read_table


def path_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Every access row with its top-level site section."""
    access = read_table(spark, folder, "access_records")
    return access.withColumn("section", section("path"))


PATH_SECTIONS_SQL = """
SELECT *, coalesce(string_split(regexp_replace(path, '/+$', ''), '/')[2], 'default') AS section
FROM access_records
"""


def popular_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per site section and 15-second window (label: window end)."""
    return m.popular_pages(read_table(spark, folder, "access_records"))


# floor() keeps windows epoch-aligned for times before 1970 too.
POPULAR_PAGES_SQL = """
SELECT coalesce(string_split(regexp_replace(path, '/+$', ''), '/')[2], 'default') AS path,
       make_timestamp(((floor("timestamp" / 15000)::BIGINT) * 15000 + 15000) * 1000) AS "timestamp",
       count(*) AS value
FROM access_records
WHERE "timestamp" IS NOT NULL
GROUP BY ALL
"""


def request_latency_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every access/client pair of the same request id with its latency."""
    return m.request_latency(read_table(spark, folder, "access_records"), read_table(spark, folder, "client_records"))


REQUEST_LATENCY_PAIRS_SQL = """
SELECT a."user" AS "user", a."timestamp" AS timestamp_server, c."timestamp" - a."timestamp" AS latency
FROM access_records a JOIN client_records c ON a."user" = c."user"
"""


def latency_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Min, max and mean latency per 15-second window of server time."""
    return m.latency_stats(read_table(spark, folder, "access_records"), read_table(spark, folder, "client_records"))


LATENCY_METRICS_SQL = """
WITH p AS (
  SELECT a."timestamp" AS ts, c."timestamp" - a."timestamp" AS latency
  FROM access_records a JOIN client_records c ON a."user" = c."user"
  WHERE a."timestamp" IS NOT NULL
), w AS (SELECT (floor(ts / 15000)::BIGINT) * 15000 + 15000 AS e, latency FROM p)
SELECT CAST(make_timestamp(e * 1000) AS DATE) AS date, make_timestamp(e * 1000) AS "timestamp",
       min(latency) AS min, max(latency) AS max, avg(latency) AS avg
FROM w GROUP BY e
"""


def latency_metrics_window_start(spark: SparkSession, folder: str) -> DataFrame:
    """Prototype variant: window start label, server-minus-client sign, integer mean."""
    return m.latency_stats(
        read_table(spark, folder, "access_records"),
        read_table(spark, folder, "client_records"),
        label="start",
        server_minus_client=True,
        integer_avg=True,
    )


LATENCY_METRICS_WINDOW_START_SQL = """
WITH p AS (
  SELECT a."timestamp" AS ts, a."timestamp" - c."timestamp" AS d
  FROM access_records a JOIN client_records c ON a."user" = c."user"
  WHERE a."timestamp" IS NOT NULL
), w AS (SELECT (floor(ts / 15000)::BIGINT) * 15000 AS s, d FROM p)
SELECT CAST(make_timestamp(s * 1000) AS DATE) AS date, make_timestamp(s * 1000) AS "timestamp",
       min(d) AS min, max(d) AS max,
       CAST(trunc(CAST(sum(d) AS HUGEINT) / count(d)) AS BIGINT) AS avg
FROM w GROUP BY s
"""


def stream_latency_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Latency metrics with the join bounded to a 60-second gap (the live-stream rule)."""
    return m.stream_latency_stats(
        read_table(spark, folder, "access_records"), read_table(spark, folder, "client_records"), max_gap="60 seconds"
    )


STREAM_LATENCY_METRICS_SQL = """
WITH p AS (
  SELECT a."timestamp" AS ts, c."timestamp" - a."timestamp" AS latency
  FROM access_records a JOIN client_records c ON a."user" = c."user"
  WHERE a."timestamp" IS NOT NULL AND c."timestamp" BETWEEN a."timestamp" - 60000 AND a."timestamp" + 60000
), w AS (SELECT (floor(ts / 15000)::BIGINT) * 15000 + 15000 AS e, latency FROM p)
SELECT CAST(make_timestamp(e * 1000) AS DATE) AS date, make_timestamp(e * 1000) AS "timestamp",
       min(latency) AS min, max(latency) AS max, avg(latency) AS avg
FROM w GROUP BY e
"""


def latency_by_section(spark: SparkSession, folder: str) -> DataFrame:
    """Latency statistics and pair counts per site section and window."""
    return m.latency_stats(
        read_table(spark, folder, "access_records"), read_table(spark, folder, "client_records"), by_section=True
    )


LATENCY_BY_SECTION_SQL = """
WITH p AS (
  SELECT a."timestamp" AS ts, a.path AS path, c."timestamp" - a."timestamp" AS latency
  FROM access_records a JOIN client_records c ON a."user" = c."user"
  WHERE a."timestamp" IS NOT NULL
)
SELECT coalesce(string_split(regexp_replace(path, '/+$', ''), '/')[2], 'default') AS path,
       make_timestamp(((floor(ts / 15000)::BIGINT) * 15000 + 15000) * 1000) AS "timestamp",
       min(latency) AS min, max(latency) AS max, avg(latency) AS avg, count(*) AS pairs
FROM p GROUP BY ALL
"""


def malicious_access(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and tree-flagged requests per 15-second window."""
    access = read_table(spark, folder, "access_records")
    nodes = read_table(spark, folder, "tree_nodes")
    return m.malicious_counts(flag_malicious(access.filter(F.col("timestamp").isNotNull()), nodes))


def malicious_by_section(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and tree-flagged requests per site section and window."""
    access = read_table(spark, folder, "access_records")
    nodes = read_table(spark, folder, "tree_nodes")
    return m.malicious_counts(flag_malicious(access.filter(F.col("timestamp").isNotNull()), nodes), by_section=True)
