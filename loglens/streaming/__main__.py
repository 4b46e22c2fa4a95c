"""Command line for the streaming jobs: ``python -m loglens.streaming <job> ...``."""

import argparse

from pyspark.sql import SparkSession

from loglens.streaming import jobs


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="loglens.streaming")
    ap.add_argument("job", choices=["popular", "malicious", "latency", "pairs", "pair-latency", "unrepeated", "parse", "rejects", "ingest", "relay", "publish"])
    ap.add_argument("--source", help="folder, or the brokers of a topic")
    ap.add_argument("--client-source")
    ap.add_argument("--source-format", default="parquet", choices=["parquet", "json", "kafka"])
    ap.add_argument("--source-table", help="table in the source folder, or topic")
    ap.add_argument("--client-table", help="the same for the client source")
    ap.add_argument("--store")
    ap.add_argument("--console", action="store_true", help="print results instead of storing them")
    ap.add_argument("--sink", help="folder, or the brokers of a topic")
    ap.add_argument("--client-sink")
    ap.add_argument("--sink-format", default="files", choices=["files", "kafka"])
    ap.add_argument("--topic", help="topic to publish to")
    ap.add_argument("--rejects")
    ap.add_argument("--checkpoint")
    ap.add_argument("--tree", help="Parquet node table of a decision tree")
    ap.add_argument("--model", help="folder of a saved MLlib tree model")
    ap.add_argument("--log", default="access", choices=["access", "client"])
    ap.add_argument("--dialect", default="combined", choices=["combined", "positional"])
    ap.add_argument("--max-gap", default="60 seconds")
    ap.add_argument("--option", action="append", default=[], metavar="KEY=VALUE", help="option of the source's reader, such as kafka.security.protocol=SSL")
    ap.add_argument("--sink-option", action="append", default=[], metavar="KEY=VALUE", help="the same for the sink's writer")
    ap.add_argument("--once", action="store_true", help="process what is available, then stop")
    a = ap.parse_args(argv)
    spark = SparkSession.builder.appName(f"loglens-{a.job}").getOrCreate()
    options, sink_options = (dict(x.split("=", 1) for x in given) for given in (a.option, a.sink_option))
    common = {"trigger": {"availableNow": True} if a.once else None}
    source = {"source_format": a.source_format, "options": options, **common}
    # Without a name, each job reads its own table.
    table = {"source_table": a.source_table} if a.source_table else {}
    tables = {k: v for k, v in (("access_table", a.source_table), ("client_table", a.client_table)) if v}
    sink = {"sink_format": a.sink_format, "topic": a.topic, "sink_options": sink_options}
    if a.job == "popular":
        started = jobs.start_popular_pages(spark, a.source, a.store, a.checkpoint, console=a.console, **table, **source)
    elif a.job == "malicious":
        nodes = spark.read.parquet(a.tree) if a.tree else None
        started = jobs.start_malicious_access(spark, a.source, a.store, a.checkpoint, nodes, a.model, console=a.console, **table, **source)
    elif a.job == "latency":
        started = jobs.start_latency(spark, a.source, a.client_source, a.store, a.checkpoint, max_gap=a.max_gap or None, console=a.console, **tables, **source)
    elif a.job == "pairs":
        started = jobs.start_request_pairs(spark, a.source, a.client_source, a.sink, a.checkpoint, max_gap=a.max_gap, **tables, **source)
    elif a.job == "pair-latency":
        started = jobs.start_pair_latency(spark, a.source, a.store, a.checkpoint, a.max_gap, console=a.console, **common)
    elif a.job == "unrepeated":
        started = jobs.start_unrepeated(spark, a.source, a.sink, a.checkpoint, **table, **source, **sink)
    elif a.job == "parse":
        started = jobs.start_parser(spark, a.source, a.sink, a.checkpoint, a.log, a.dialect, **table, **source, **sink)
    elif a.job == "rejects":
        started = jobs.start_rejects(spark, a.source, a.rejects, a.checkpoint, a.dialect, **table, **source)
    elif a.job == "ingest":
        started = jobs.start_ingest(spark, a.source, a.sink, a.client_sink, a.rejects, a.checkpoint, a.dialect, **table, **source)
    elif a.job == "relay":
        started = jobs.start_relay(spark, a.source, a.sink, a.checkpoint, **table, **common)
    else:
        started = jobs.start_publish_access(spark, a.source, a.sink, a.checkpoint, **table, **common)
    for query in started if isinstance(started, list) else [started]:
        query.awaitTermination()


if __name__ == "__main__":
    main()
