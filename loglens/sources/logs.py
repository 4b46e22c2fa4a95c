"""Log files read as tagged envelopes, one per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_logs(spark: SparkSession, folder: str, tag: str, streaming: bool = False) -> DataFrame:
    """Lines of the text files in ``folder`` as envelopes (message, tags, path).

    A trailing carriage return belongs to the line terminator and is removed;
    an empty line gives an empty message. ``path`` is the full path of the
    source file, with its scheme unless that is the local file system's. As a stream, each new file is read once when it appears:
    logs must be rotated into new files, since a file is never re-read.
    """
    reader = spark.readStream if streaming else spark.read
    lines = reader.format("text").option("lineSep", "\n").load(folder)
    return lines.select(
        F.regexp_replace(F.col("value"), r"\r\z", "").alias("message"),
        F.array(F.lit(tag)).alias("tags"),
        F.regexp_replace(F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))), "^file:/+", "/").alias("path"),
    )
