"""Declared schemas of every record the jobs read or write.

Schemas are always declared, never inferred: a JSON field that is missing
becomes null, unknown fields are ignored.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Raw log line as a shipper delivers it.
ENVELOPE = StructType(
    [
        StructField("ingest_time", StringType()),
        StructField("tags", ArrayType(StringType())),
        StructField("version", StringType()),
        StructField("message", StringType()),
        StructField("path", StringType()),
        StructField("host", StringType()),
    ]
)

# The same envelope under the plain field names of the relay topic.
RELAYED_ENVELOPE = StructType(
    [StructField("timestamp", StringType())] + ENVELOPE.fields[1:]
)

# Typed web-server access record; timestamp is the server event time, epoch ms.
ACCESS = StructType(
    [
        StructField("ip", StringType()),
        StructField("user", StringType()),
        StructField("timestamp", LongType()),
        StructField("method", StringType()),
        StructField("path", StringType()),
        StructField("httpVersion", StringType()),
        StructField("httpCode", IntegerType()),
        StructField("bytes", IntegerType()),
        StructField("referer", StringType()),
        StructField("userAgent", StringType()),
    ]
)
ACCESS_COLUMNS = [f.name for f in ACCESS.fields]

# Typed client record; timestamp is the client event time, epoch ms.
CLIENT = StructType(
    [
        StructField("timestamp", LongType()),
        StructField("javaFile", StringType()),
        StructField("thread", StringType()),
        StructField("logLevel", StringType()),
        StructField("user", StringType()),
        StructField("resource", StringType()),
    ]
)
CLIENT_COLUMNS = [f.name for f in CLIENT.fields]

# Access record with its training label.
LABELLED = StructType(ACCESS.fields + [StructField("malicious", IntegerType())])
LABELLED_COLUMNS = [f.name for f in LABELLED.fields]

# One write of a window result into the metric store.
METRIC_WRITE = StructType(
    [
        StructField("write_id", LongType()),
        StructField("metric", StringType()),
        StructField("path", StringType()),
        StructField("date", DateType()),
        StructField("timestamp", TimestampType()),
        StructField("value", IntegerType()),
        StructField("min", LongType()),
        StructField("max", LongType()),
        StructField("avg", DoubleType()),
        StructField("written_at", TimestampType()),
    ]
)
STORE_COLUMNS = ["metric", "path", "date", "timestamp", "value", "min", "max", "avg"]

# A decision tree as a node table (root has node_id 0 and no parent).
TREE_NODE = StructType(
    [
        StructField("node_id", LongType()),
        StructField("parent_id", LongType()),
        StructField("position", IntegerType()),
        StructField("field", StringType()),
        StructField("operator", StringType()),
        StructField("threshold", DoubleType()),
        StructField("count_0", LongType()),
        StructField("count_1", LongType()),
    ]
)

CONDITION = StructType(
    [
        StructField("field", StringType()),
        StructField("threshold", DoubleType()),
        StructField("le", BooleanType()),
    ]
)
CONDITIONS = ArrayType(CONDITION)

POINT = StructType([StructField("x", DoubleType()), StructField("y", DoubleType())])
POINTS = ArrayType(POINT)
