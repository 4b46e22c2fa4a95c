"""Batch runs of the ingest jobs: envelope routing, parsing, rejects, topics, dumps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import parse as p
from loglens.operators import audit
from loglens.schemas import ACCESS, LABELLED, RELAYED_ENVELOPE
from loglens.sources.datasets import read_dataset, write_dataset
from loglens.sources.dumps import read_result_dump, read_topic_dump
from loglens.sources.tables import read_table, scratch_dir
from loglens.sources.topics import decode_records
from loglens.streaming import jobs


def route_by_tag(spark: SparkSession, folder: str, tag: str = "access") -> DataFrame:
    """Envelopes carrying ``tag``, all six columns unchanged."""
    return p.route_by_tag(read_table(spark, folder, "log_envelopes"), tag)


ROUTE_BY_TAG_SQL = "SELECT * FROM log_envelopes WHERE list_contains(tags, 'access')"


def parse_access_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Combined-format access lines to typed access records."""
    return p.parse_access(read_table(spark, folder, "log_envelopes"))


# Combined-format access parsing in DuckDB terms.
PARSE_ACCESS_LINES_SQL = r"""
WITH m AS (
  SELECT regexp_extract(message,
    '^([^ ]+) ([^ ]+) ([^ ]+) \[([^\]]*)\] "([^ ]+) ([^ ]+) HTTP/([^"]+)" ([0-9]+) ([0-9]+|-) "([^"]*)" "([^"]*)"\r?$',
    ['ip', 'ident', 'user', 'ts', 'method', 'path', 'ver', 'code', 'bytes', 'ref', 'agent']) AS g,
    regexp_matches(message,
    '^([^ ]+) ([^ ]+) ([^ ]+) \[([^\]]*)\] "([^ ]+) ([^ ]+) HTTP/([^"]+)" ([0-9]+) ([0-9]+|-) "([^"]*)" "([^"]*)"\r?$') AS ok
  FROM log_envelopes WHERE list_contains(tags, 'access')
), t AS (
  SELECT g, epoch_ms(coalesce(try_strptime(g.ts, '%d/%b/%Y:%H:%M:%S.%g %z'),
                              try_strptime(g.ts, '%d/%b/%Y:%H:%M:%S %z'))) AS ms
  FROM m
  WHERE ok AND regexp_matches(g.ts, '^[0-9]{1,2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})? [+-][0-9]{4}$')
)
SELECT g.ip AS ip, g.user AS "user", ms AS "timestamp", g.method AS method, g.path AS path, g.ver AS httpVersion,
       TRY_CAST(g.code AS INTEGER) AS httpCode,
       CASE WHEN g.bytes = '-' THEN NULL ELSE TRY_CAST(g.bytes AS INTEGER) END AS bytes,
       g.ref AS referer, g.agent AS userAgent
FROM t
WHERE ms IS NOT NULL AND TRY_CAST(g.code AS INTEGER) IS NOT NULL
  AND (g.bytes = '-' OR TRY_CAST(g.bytes AS INTEGER) IS NOT NULL)
"""


def parse_access_lines_positional(spark: SparkSession, folder: str) -> DataFrame:
    """Access lines parsed by token position."""
    return p.parse_access(read_table(spark, folder, "log_envelopes"), dialect="positional")


def parse_client_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Client lines to typed client records (times in UTC)."""
    return p.parse_client(read_table(spark, folder, "log_envelopes"))


# Client-line parsing in DuckDB terms.
PARSE_CLIENT_LINES_SQL = r"""
WITH m AS (
  SELECT regexp_extract(message,
    '^([0-9]{2}\.[0-9]{2}\.[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}) ([^ ]+) ([^ ]+) ([^ ]+): user=([^ ]+) resource=([^ ]+?)\r?$',
    ['ts', 'cls', 'thread', 'level', 'user', 'res']) AS g,
    regexp_matches(message,
    '^([0-9]{2}\.[0-9]{2}\.[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}) ([^ ]+) ([^ ]+) ([^ ]+): user=([^ ]+) resource=([^ ]+?)\r?$') AS ok
  FROM log_envelopes WHERE list_contains(tags, 'client')
)
SELECT epoch_ms(try_strptime(g.ts, '%d.%m.%Y %H:%M:%S.%g')) AS "timestamp", g.cls AS javaFile, g.thread AS thread,
       g.level AS logLevel, g.user AS "user", g.res AS resource
FROM m WHERE ok AND try_strptime(g.ts, '%d.%m.%Y %H:%M:%S.%g') IS NOT NULL
"""


def parse_client_lines_positional(spark: SparkSession, folder: str) -> DataFrame:
    """Client lines parsed by token position."""
    return p.parse_client(read_table(spark, folder, "log_envelopes"), dialect="positional")


def parse_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Envelopes the combined-format parsers cannot read, once per tag."""
    return p.parse_rejects(read_table(spark, folder, "log_envelopes"))


def parse_rejects_positional(spark: SparkSession, folder: str) -> DataFrame:
    """Envelopes the positional parsers cannot read, once per tag, from the folder that the stream writes them to."""
    base = scratch_dir(spark, "rejects")
    jobs.start_rejects(spark, folder, f"{base}/rejects", f"{base}/checkpoint", dialect="positional", trigger={"availableNow": True}).awaitTermination()
    return spark.read.parquet(f"{base}/rejects")


def drop_repeated_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct access record once, from the topic that the stream publishes them to."""
    base = scratch_dir(spark, "unrepeated")
    jobs.start_unrepeated(spark, folder, f"{base}/topic", f"{base}/checkpoint", trigger={"availableNow": True}).awaitTermination()
    return decode_records(spark.read.text(f"{base}/topic"), ACCESS)


def lost_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Requests of the shop's own client that only one of the two logs knows."""
    return audit.lost_log_lines(read_table(spark, folder, "access_records"), read_table(spark, folder, "client_records"))


def disorder_allowance_losses(spark: SparkSession, folder: str) -> DataFrame:
    """How many access lines each disorder allowance of a live job would lose, given when the lines arrived."""
    parsed = p.with_parse(p.route_by_tag(read_table(spark, folder, "log_envelopes")), "access")
    arrived = F.unix_millis(F.try_to_timestamp(F.col("ingest_time")))
    accepted = F.when(F.col("reject_reason").isNull(), F.col("_f_timestamp"))
    return audit.allowance_losses(parsed.select(accepted.alias("timestamp"), arrived.alias("arrived")))


LOST_LOG_LINES_SQL = """
SELECT "user", 'client' AS missing_in, count(*) AS rows, min("timestamp") AS first_seen FROM access_records
WHERE "user" <> '-' AND "user" NOT IN (SELECT "user" FROM client_records WHERE "user" IS NOT NULL)
GROUP BY "user" HAVING bool_or(userAgent = 'Java HTTP Client/v1.23.0')
UNION ALL
SELECT "user", 'access', count(*), min("timestamp") FROM client_records
WHERE "user" <> '-' AND "user" NOT IN (SELECT "user" FROM access_records WHERE "user" IS NOT NULL)
GROUP BY "user"
"""


def relay_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Relay the envelope table as a stream to a JSON topic and read the topic back."""
    base = scratch_dir(spark, "relay")
    q = jobs.start_relay(
        spark, folder, f"{base}/topic", f"{base}/checkpoint", source_table="log_envelopes",
        trigger={"availableNow": True},
    )
    q.awaitTermination()
    return decode_records(spark.read.text(f"{base}/topic"), RELAYED_ENVELOPE)


RELAY_ENVELOPES_SQL = 'SELECT ingest_time AS "timestamp", tags, version, message, path, host FROM log_envelopes'


def publish_access_json(spark: SparkSession, folder: str) -> DataFrame:
    """Publish access records as JSON messages through an exactly-once file sink."""
    base = scratch_dir(spark, "publish")
    q = jobs.start_publish_access(
        spark, folder, f"{base}/topic", f"{base}/checkpoint", source_table="access_records",
        trigger={"availableNow": True},
    )
    q.awaitTermination()
    return spark.read.text(f"{base}/topic")


def ingest_mixed_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Route one envelope stream to both positional parsers and return what each output got.

    ``output`` is access, client or rejects, and ``record`` the message as published,
    or the rejected envelope with its reason as JSON.
    """
    base = scratch_dir(spark, "ingest")
    for query in jobs.start_ingest(
        spark, folder, f"{base}/access", f"{base}/client", f"{base}/rejects", f"{base}/checkpoint", trigger={"availableNow": True}
    ):
        query.awaitTermination()
    access, client = (spark.read.text(f"{base}/{log}").select(F.lit(log).alias("output"), F.col("value").alias("record")) for log in ("access", "client"))
    rejects = spark.read.parquet(f"{base}/rejects").select(F.lit("rejects").alias("output"), F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("record"))
    return access.unionByName(client).unionByName(rejects)


def read_topic_dump_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed access records from the console dump of the access topic."""
    return read_topic_dump(read_table(spark, folder, "dump_lines"))


def convert_result_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the malicious result table from its text dump."""
    return read_result_dump(read_table(spark, folder, "store_dump"))


def labelled_dataset_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the labelled set as JSON records and read it back with its schema."""
    path = scratch_dir(spark, "labelled") + "/data"
    write_dataset(read_table(spark, folder, "labelled_requests").select(*[f.name for f in LABELLED.fields]), path)
    return read_dataset(spark, path, LABELLED)

