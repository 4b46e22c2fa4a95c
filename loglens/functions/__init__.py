"""Column expressions used inside the jobs: times, tokens, packing, scores.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from loglens.functions.times import (
    access_time,
    client_time,
    dump_time,
    epoch_seconds,
    event_time,
    utc_date,
)
from loglens.functions.text import (
    java_split,
    pack_prefix,
    section,
    strict_int,
)
from loglens.functions.scores import risk_score, TRUSTED_AGENT

__all__ = [
    "access_time",
    "client_time",
    "dump_time",
    "epoch_seconds",
    "event_time",
    "utc_date",
    "java_split",
    "pack_prefix",
    "section",
    "strict_int",
    "risk_score",
    "TRUSTED_AGENT",
]
