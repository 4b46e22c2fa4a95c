"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. New data is hashed,
reduced to one row per digest, anti-joined with the index by sort-merge (the
index side needs no shuffle) and appended in the same buckets.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.common import lower_ascii, materialise

BUCKETS = 64


class DigestIndex:
    """Digests of all texts seen so far, with the id of the document that stands for each and the load that brought it.

    ``path`` holds the index between sessions; ``table`` names it in the
    session's catalog. An index must keep its number of buckets: choose it so
    that a bucket of the full corpus fits an executor.
    """

    def __init__(self, spark: SparkSession, path: str, table: str, buckets: int = BUCKETS):
        self.spark, self.table = spark, table
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} (digest BINARY, keep_id BIGINT, load STRING) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )
        self.path, self.buckets = path, buckets

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def append(self, rows: DataFrame) -> None:
        """Add digests that the index doesn't hold yet."""
        (
            rows.select("digest", "keep_id", "load").repartition(self.buckets, "digest").write.mode("append").format("parquet")
            .bucketBy(self.buckets, "digest").sortBy("digest").option("path", self.path).saveAsTable(self.table)
        )

    def deduplicate(self, docs: DataFrame, load: str | None = None) -> DataFrame:
        """Decide for every row of ``docs`` whether it stays, and remember the new texts.

        Texts are equal when identical after lower-casing A-Z only; null counts
        as empty. Of equal texts the row with the largest ``doc_id`` stays, or
        none if the index held the text already. Returns ``doc_id``,
        ``keep_id`` (the document that stands for the text), ``group_size``
        (equal rows in ``docs``), ``kept`` and ``text_sha256``, one row for
        each row of ``docs``. Rows that repeat the kept ``doc_id`` all say
        ``kept``; a null id stays only if no equal text has an id. An empty
        table gives no rows; other columns aren't read.

        ``load`` names this delivery of documents. A job that fails before it has
        saved the result runs again with the same name and gets the same rows: what
        the index learnt from that load doesn't count as known. Without a name it does.
        """
        load = load or uuid.uuid4().hex
        text = lower_ascii(F.coalesce("text", F.lit("")))
        rows = materialise(docs.select("doc_id", F.unhex(F.sha2(text, 256)).alias("digest")), "digests")
        groups = rows.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        known = self.read().select("digest", F.col("keep_id").alias("known_id"), F.col("load").alias("known_load"))
        known_before = F.when(F.col("known_load") != load, True)
        groups = materialise(groups.join(known, "digest", "left").withColumn("known", known_before), "digest-groups")
        self.append(groups.filter("known_load IS NULL").withColumn("load", F.lit(load)))
        # Most texts stand alone: only groups and texts known before take part in the join.
        shared = groups.filter("group_size > 1 OR known")
        decided = rows.join(materialise(shared, "shared-digests"), "digest", "left")
        keep = F.when(F.col("known"), F.col("known_id")).when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
        return decided.select(
            "doc_id",
            keep.alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
            (F.col("known").isNull() & F.col("doc_id").eqNullSafe(keep)).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )

    def keep_new(self, docs: DataFrame, load: str | None = None) -> DataFrame:
        """The rows of ``docs`` that :meth:`deduplicate` keeps, with all their columns; ``load`` as there.

        Rows that repeat a kept document's id and text are reduced to one.
        """
        kept = self.deduplicate(docs, load).filter("kept").groupBy(F.col("doc_id").alias("_kept_id"), F.unhex("text_sha256").alias("_kept_digest")).agg(F.count("*").alias("_copies"))
        digest = F.unhex(F.sha2(lower_ascii(F.coalesce("text", F.lit(""))), 256))
        rows = docs.withColumn("_digest", digest)
        rows = rows.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept_id")) & (F.col("_digest") == F.col("_kept_digest")))
        repeated = rows.filter("_copies > 1").dropDuplicates(["_kept_id", "_kept_digest"])
        return rows.filter("_copies = 1").unionByName(repeated).select(*[F.col(f"`{c}`") for c in docs.columns])
