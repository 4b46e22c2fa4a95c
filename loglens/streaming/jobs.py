"""Long-running jobs on Structured Streaming.

Every job takes its source, sink and checkpoint locations, fails at once
with a clear message when one is missing, keeps read positions and operator
state in its checkpoint, and writes each micro-batch exactly once: file
sinks commit through their log, and results reach the store as batches named
by the query and batch id, so a retried batch is skipped.

``source_format`` says what a source is: ``parquet`` is a folder of tables, of
which ``source_table`` picks one (or a folder of Parquet files, without it),
``json`` a folder of JSON messages, and ``kafka`` the topic ``source_table`` of
the brokers in ``source``. ``sink_format`` likewise takes ``files`` or ``kafka``
with a ``topic``. ``options`` go to Spark's reader, ``sink_options`` to its writer.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from loglens.functions.times import utc_date
from loglens.operators import metrics as m
from loglens.operators import parse as p
from loglens.operators.deliveries import drop_repeated_deliveries
from loglens.operators.learn import load_model, score_with_model
from loglens.operators.tree import flag_from_probability, flag_malicious, score_tree
from loglens.schemas import ACCESS, ACCESS_COLUMNS, CLIENT, CLIENT_COLUMNS, ENVELOPE
from loglens.sources.store import stamp_versions, upsert_results
from loglens.sources.tables import read_table_stream
from loglens.sources.topics import decode_records, encode_records, read_topic, write_topic

# Metric jobs checkpoint every two minutes by default.
DEFAULT_TRIGGER = {"processingTime": "120 seconds"}


def require_locations(**locations) -> None:
    """Stop with a clear error naming every missing location."""
    missing = [k for k, v in locations.items() if not v]
    if missing:
        raise ValueError("missing location(s): " + ", ".join(missing))


def read_records(
    spark: SparkSession,
    source: str,
    schema: StructType,
    source_format: str = "parquet",
    source_table: str | None = None,
    max_files_per_trigger: int | None = None,
    options: dict | None = None,
) -> DataFrame:
    """A record stream with a declared schema; missing JSON fields become null."""
    options = dict(options or {})
    if max_files_per_trigger:
        options["maxFilesPerTrigger"] = str(max_files_per_trigger)
    if source_format == "kafka":
        return decode_records(read_topic(spark, source, "kafka", source_table, options), schema)
    if source_format == "json":
        return decode_records(read_topic(spark, source, options=options), schema)
    if source_table:
        return read_table_stream(spark, source, source_table, schema, max_files_per_trigger)
    return spark.readStream.schema(schema).options(**options).parquet(source)


def writer_token(spark: SparkSession, checkpoint: str) -> str:
    """The query id that Spark keeps in the checkpoint.

    It survives restarts, and a new checkpoint at an old path has another one,
    so its batches aren't taken for replays of earlier ones.
    """
    metadata = spark.read.schema("id string").json(f"{checkpoint.rstrip('/')}/metadata")
    return metadata.first()["id"]


def write_console(result: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Print each batch of a result stream, with whole values."""
    writer = result.writeStream.format("console").option("truncate", False).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or DEFAULT_TRIGGER)).start()


def start_upsert(
    result: DataFrame, metric: str, store: str, checkpoint: str, trigger: dict | None = None, console: bool = False
) -> StreamingQuery:
    """Stream window results into the result store, one store batch per micro-batch, or print them."""
    if console:
        return write_console(result, checkpoint, trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        token = writer_token(batch.sparkSession, checkpoint)
        rows = batch.withColumn("metric", F.lit(metric))
        if "date" not in rows.columns:
            rows = rows.withColumn("date", utc_date("timestamp"))
        upsert_results(stamp_versions(rows, batch_id), store, f"{token}-{batch_id:012d}")

    return (
        result.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .foreachBatch(write_batch)
        .start()
    )


def start_popular_pages(
    spark: SparkSession,
    source: str,
    store: str,
    checkpoint: str,
    source_format: str = "parquet",
    source_table: str | None = "access_records",
    trigger: dict | None = None,
    delay: str = m.DELAY,
    max_files_per_trigger: int | None = None,
    options: dict | None = None,
    console: bool = False,
) -> StreamingQuery:
    """Popular pages: requests per section and 15-second window, upserted by (path, timestamp)."""
    require_locations(source=source, store=store or console, checkpoint=checkpoint)
    access = read_records(spark, source, ACCESS, source_format, source_table, max_files_per_trigger, options)
    return start_upsert(m.popular_pages(access, delay=delay), "popular", store, checkpoint, trigger, console)


def start_malicious_access(
    spark: SparkSession,
    source: str,
    store: str,
    checkpoint: str,
    tree_nodes: DataFrame | None = None,
    model_path: str | None = None,
    source_format: str = "parquet",
    source_table: str | None = "access_records",
    trigger: dict | None = None,
    delay: str = m.DELAY,
    max_files_per_trigger: int | None = None,
    options: dict | None = None,
    console: bool = False,
) -> StreamingQuery:
    """Score each request with a tree, count requests and flagged ones per window.

    The model is either a node table (compiled once into the plan when the
    query starts) or an MLlib model saved by the training job.
    """
    require_locations(source=source, store=store or console, checkpoint=checkpoint)
    if tree_nodes is None and not model_path:
        raise ValueError("missing model: give tree_nodes or model_path")
    access = read_records(spark, source, ACCESS, source_format, source_table, max_files_per_trigger, options)
    access = access.filter(F.col("timestamp").isNotNull())
    if tree_nodes is not None:
        scored = score_tree(access, tree_nodes)
        flagged = scored.select(*ACCESS_COLUMNS, flag_from_probability("probability").alias("malicious"))
    else:
        flagged = score_with_model(access, load_model(model_path), flag_col="malicious").drop("probability")
    return start_upsert(m.malicious_counts(flagged, delay=delay), "malicious", store, checkpoint, trigger, console)


def start_incidents(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    tree_nodes: DataFrame,
    gap: str = "5 minutes",
    source_format: str = "parquet",
    source_table: str | None = "access_records",
    trigger: dict | None = None,
    delay: str = m.DELAY,
    max_files_per_trigger: int | None = None,
    options: dict | None = None,
) -> StreamingQuery:
    """Write each address's runs of malicious requests to the folder ``sink`` once they have ended."""
    require_locations(source=source, sink=sink, checkpoint=checkpoint)
    access = read_records(spark, source, ACCESS, source_format, source_table, max_files_per_trigger, options)
    incidents = m.malicious_incidents(flag_malicious(access, tree_nodes), gap, delay)
    return incidents.writeStream.format("parquet").option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER)).start(sink)


def start_latency(
    spark: SparkSession,
    access_source: str,
    client_source: str,
    store: str,
    checkpoint: str,
    source_format: str = "parquet",
    access_table: str | None = "access_records",
    client_table: str | None = "client_records",
    max_gap: str | None = "60 seconds",
    trigger: dict | None = None,
    delay: str = m.DELAY,
    max_files_per_trigger: int | None = None,
    options: dict | None = None,
    console: bool = False,
) -> StreamingQuery:
    """Latency: join the two record streams, window on server time, upsert by timestamp."""
    require_locations(access_source=access_source, client_source=client_source, store=store or console, checkpoint=checkpoint)
    access = read_records(spark, access_source, ACCESS, source_format, access_table, max_files_per_trigger, options)
    client = read_records(spark, client_source, CLIENT, source_format, client_table, max_files_per_trigger, options)
    result = m.stream_latency_stats(access, client, delay=delay, max_gap=max_gap)
    return start_upsert(result, "latency", store, checkpoint, trigger, console)


def start_request_pairs(
    spark: SparkSession,
    access_source: str,
    client_source: str,
    pairs: str,
    checkpoint: str,
    source_format: str = "parquet",
    access_table: str | None = "access_records",
    client_table: str | None = "client_records",
    max_gap: str = "60 seconds",
    delay: str = m.DELAY,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    options: dict | None = None,
) -> StreamingQuery:
    """Join the two record streams and write each pair's server time and latency to the folder ``pairs``.

    A record that arrives behind the watermark pairs with nothing. See :func:`start_pair_latency`.
    """
    require_locations(access_source=access_source, client_source=client_source, pairs=pairs, checkpoint=checkpoint)
    access = read_records(spark, access_source, ACCESS, source_format, access_table, max_files_per_trigger, options)
    client = read_records(spark, client_source, CLIENT, source_format, client_table, max_files_per_trigger, options)
    joined = m.latency_pairs(access, client, delay, max_gap)
    return joined.writeStream.format("parquet").option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER)).start(pairs)


def start_pair_latency(
    spark: SparkSession,
    pairs: str,
    store: str,
    checkpoint: str,
    max_gap: str = "60 seconds",
    delay: str = m.DELAY,
    trigger: dict | None = None,
    console: bool = False,
) -> StreamingQuery:
    """Latency per window from the pairs of :func:`start_request_pairs`, none of which is dropped.

    In one query with the join, a window would share its watermark and so drop pairs
    whose client line came last. Here windows wait for two gaps more than the join does: a pair's
    server time lies at most one gap behind the join's watermark, and the latest pair
    at most one gap ahead of the slower input.
    """
    require_locations(pairs=pairs, store=store or console, checkpoint=checkpoint)
    read = spark.readStream.schema("server_time timestamp, latency long").parquet(pairs)
    waited = spark.sql(f"SELECT unix_micros(timestamp_micros(0) + INTERVAL {delay} + INTERVAL {max_gap} + INTERVAL {max_gap})").first()[0]
    result = m.pair_latency_stats(read.withWatermark("server_time", f"{waited} microseconds"))
    return start_upsert(result, "latency", store, checkpoint, trigger, console)


def start_relay(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    source_table: str | None = "log_envelopes",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Copy envelopes to a topic under plain field names, nulls kept, exactly once."""
    require_locations(source=source, sink=sink, checkpoint=checkpoint)
    env = read_records(spark, source, ENVELOPE, "parquet", source_table)
    return (
        encode_records(p.relay_envelope(env))
        .writeStream.format("text")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start(sink)
    )


def start_publish_access(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    source_table: str | None = "access_records",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Publish typed access records as keyless JSON messages, exactly once."""
    require_locations(source=source, sink=sink, checkpoint=checkpoint)
    access = read_records(spark, source, ACCESS, "parquet", source_table)
    return (
        encode_records(access, ACCESS_COLUMNS)
        .writeStream.format("text")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start(sink)
    )


def start_copy(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    schema: StructType = ENVELOPE,
    source_table: str | None = None,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Consume a record stream into a Parquet folder sink, resuming from the checkpoint."""
    require_locations(source=source, sink=sink, checkpoint=checkpoint)
    rows = read_records(spark, source, schema, "parquet", source_table, max_files_per_trigger)
    return (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start(sink)
    )


def start_unrepeated(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    source_format: str = "parquet",
    source_table: str | None = "access_records",
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    options: dict | None = None,
    sink_format: str = "files",
    topic: str | None = None,
    sink_options: dict | None = None,
) -> StreamingQuery:
    """Publish each distinct access record once, whatever the source delivers again, also after a restart."""
    require_locations(source=source, sink=sink, checkpoint=checkpoint)
    access = read_records(spark, source, ACCESS, source_format, source_table, max_files_per_trigger, options)
    messages = encode_records(drop_repeated_deliveries(access.select(*ACCESS_COLUMNS)))
    return write_topic(messages, sink, checkpoint, sink_format, topic, trigger or DEFAULT_TRIGGER, sink_options)


def start_parser(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    log: str = "access",
    dialect: str = "combined",
    tz: str = "UTC",
    source_format: str = "parquet",
    source_table: str | None = "log_envelopes",
    trigger: dict | None = None,
    options: dict | None = None,
    sink_format: str = "files",
    topic: str | None = None,
    sink_options: dict | None = None,
) -> StreamingQuery:
    """Parse the lines of one log from the envelope stream and publish the records as JSON messages."""
    require_locations(source=source, sink=sink, checkpoint=checkpoint)
    envelopes = read_records(spark, source, ENVELOPE, source_format, source_table, options=options)
    records = p.parse_access(envelopes, dialect) if log == "access" else p.parse_client(envelopes, dialect, tz)
    return write_topic(encode_records(records, ACCESS_COLUMNS if log == "access" else CLIENT_COLUMNS), sink, checkpoint, sink_format, topic, trigger or DEFAULT_TRIGGER, sink_options)


def start_rejects(
    spark: SparkSession,
    source: str,
    rejects: str,
    checkpoint: str,
    dialect: str = "combined",
    tz: str = "UTC",
    source_format: str = "parquet",
    source_table: str | None = "log_envelopes",
    trigger: dict | None = None,
    options: dict | None = None,
) -> StreamingQuery:
    """Quarantine every envelope that the parsers of a dialect can't read in the folder ``rejects``."""
    require_locations(source=source, rejects=rejects, checkpoint=checkpoint)
    envelopes = read_records(spark, source, ENVELOPE, source_format, source_table, options=options)
    rejected = p.parse_rejects(envelopes, dialect, tz)
    return rejected.writeStream.format("parquet").option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER)).start(rejects)


def start_ingest(
    spark: SparkSession, source: str, access_sink: str, client_sink: str, rejects: str, checkpoint: str, dialect: str = "positional", **common
) -> list[StreamingQuery]:
    """One raw envelope stream routed by tag to both parsers, plus rejects.

    Each output has a query and a checkpoint folder of its own, since Spark's file
    sink commits a batch exactly once for one output only. ``common`` goes to all three.
    """
    require_locations(source=source, access_sink=access_sink, client_sink=client_sink, rejects=rejects, checkpoint=checkpoint)
    root = checkpoint.rstrip("/")
    return [
        start_parser(spark, source, access_sink, f"{root}/access", "access", dialect, **common),
        start_parser(spark, source, client_sink, f"{root}/client", "client", dialect, **common),
        start_rejects(spark, source, rejects, f"{root}/rejects", dialect, **common),
    ]


def run_system(spark: SparkSession, source: str, root: str, store: str, tree_nodes: DataFrame, source_table: str | None = "log_envelopes") -> None:
    """Process all raw lines that are there: parse, publish, quarantine, and bring all three metrics into the store.

    Topics, rejects and checkpoints lie in folders under ``root``. Run again, it
    takes up what is new. Latency has no bound on the gap, so the join keeps its records.
    """
    root, once = root.rstrip("/"), {"availableNow": True}
    for query in start_ingest(spark, source, f"{root}/access", f"{root}/client", f"{root}/rejects", f"{root}/checkpoints", "combined", source_table=source_table, trigger=once):
        query.awaitTermination()
    topic = {"source_format": "json", "trigger": once}
    for query in (
        start_popular_pages(spark, f"{root}/access", store, f"{root}/checkpoints/popular", **topic),
        start_malicious_access(spark, f"{root}/access", store, f"{root}/checkpoints/malicious", tree_nodes, **topic),
        start_latency(spark, f"{root}/access", f"{root}/client", store, f"{root}/checkpoints/latency", max_gap=None, **topic),
    ):
        query.awaitTermination()
