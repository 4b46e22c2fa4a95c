"""Sources and sinks: Parquet tables, log files, JSON topics, dumps, the result store."""

from loglens.sources.tables import read_table, read_table_stream, scratch_dir
from loglens.sources.topics import (
    decode_records,
    encode_records,
    read_topic,
    write_topic,
)
from loglens.sources.logs import read_logs
from loglens.sources.dumps import read_topic_dump, read_result_dump
from loglens.sources.datasets import read_dataset, write_dataset
from loglens.sources.store import read_results, upsert_results, latest_per_key

__all__ = [
    "read_table",
    "read_table_stream",
    "scratch_dir",
    "decode_records",
    "encode_records",
    "read_topic",
    "write_topic",
    "read_logs",
    "read_topic_dump",
    "read_result_dump",
    "read_dataset",
    "write_dataset",
    "read_results",
    "upsert_results",
    "latest_per_key",
]
