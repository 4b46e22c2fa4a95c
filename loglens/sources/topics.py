"""Topics of keyless JSON messages.

A topic is a stream of rows with one ``value`` column holding a JSON object.
On a cluster it is a Kafka topic; here and in tests it is a folder of JSON
lines, which the file sink writes exactly once per micro-batch.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, VariantType

VALUE_SCHEMA = StructType([StructField("value", StringType())])


def encode_records(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One JSON object per row in ``value``; null fields are written as JSON null."""
    cols = columns or df.columns
    return df.select(
        F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"}).alias(
            "value"
        )
    )


def parse_json(value: Column, schema: StructType, any_type: Collection[str] = ()) -> Column:
    """A JSON object as a struct, in which a value of the wrong type is null.

    Spark reads a number in a text field as its digits. Messages in which a text
    field may hold something else than text are rare; only those are parsed with the
    values' types. Fields in ``any_type`` take any value as text.
    """
    text = [f.name for f in schema.fields if isinstance(f.dataType, StringType) and f.name not in any_type]
    loose = F.from_json(value, schema, {"mode": "PERMISSIVE"})
    if not text:
        return loose
    typed = F.from_json(value, StructType([StructField(f.name, VariantType() if f.name in text else f.dataType) for f in schema.fields]), {"mode": "PERMISSIVE"})
    strict = F.struct(*[
        F.when(F.schema_of_variant(typed[f]) == "STRING", F.variant_get(typed[f], "$", "string")).alias(f) if f in text else typed[f].alias(f)
        for f in schema.fieldNames()
    ])
    return F.when(value.rlike(rf'"({"|".join(text)})"\s*:\s*[^"n\s]'), strict).otherwise(loose)


def decode_records(df: DataFrame, schema: StructType, value_col: str = "value") -> DataFrame:
    """Typed rows from JSON messages with a declared schema.

    Fields are read by name; a missing key or a value of the wrong JSON type
    gives null, unknown keys are ignored. A message that is not JSON gives a
    row of nulls, so no message is lost.
    """
    return df.select(parse_json(F.col(value_col), schema).alias("_r")).select(
        *[F.col("_r").getField(f.name).alias(f.name) for f in schema.fields]
    )


def read_topic(
    spark: SparkSession,
    source: str,
    fmt: str = "files",
    topic: str | None = None,
    options: dict | None = None,
) -> DataFrame:
    """Stream of JSON messages as a ``value`` column, resumable from a checkpoint.

    ``fmt="files"`` reads a folder of JSON-lines text files; ``fmt="kafka"``
    reads topic ``topic`` from the brokers in ``source``. In both cases read
    positions live in the checkpoint of the query that consumes the stream.
    """
    if fmt == "kafka":
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", source)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
        )
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.load().select(F.col("value").cast("string").alias("value"))
    reader = spark.readStream.format("text")
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(source)


def write_topic(
    df: DataFrame,
    sink: str,
    checkpoint: str,
    fmt: str = "files",
    topic: str | None = None,
    trigger: dict | None = None,
    options: dict | None = None,
):
    """Publish a streaming ``value`` column; returns the started query.

    The file sink commits each micro-batch once through its log, so a
    restart from ``checkpoint`` neither loses nor repeats a message. Kafka
    output is at-least-once.
    """
    if not sink or not checkpoint:
        raise ValueError("write_topic needs both a sink and a checkpoint location")
    writer = df.writeStream.option("checkpointLocation", checkpoint).trigger(
        **(trigger or {"availableNow": True})
    )
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if fmt == "kafka":
        return writer.format("kafka").option("kafka.bootstrap.servers", sink).option("topic", topic).start()
    return writer.format("text").outputMode("append").start(sink)
