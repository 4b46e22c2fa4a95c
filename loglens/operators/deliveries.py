"""Records that a topic with at-least-once delivery hands over more than once."""

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_repeated_deliveries(records: DataFrame) -> DataFrame:
    """Pass on each distinct record once, however late it is delivered again.

    Records are equal when all columns are, where null equals null. Rows of nulls
    only are failed parses and are left out. On a stream, the checkpoint keeps a
    digest of 32 bytes for every record ever seen: that state grows with the
    records, so give large streams the RocksDB state store.
    """
    some = functools.reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in records.columns])
    record = F.to_json(F.struct(*records.columns), {"ignoreNullFields": "false"})
    return records.filter(some).withColumn("_record", F.unhex(F.sha2(record, 256))).dropDuplicates(["_record"]).drop("_record")
