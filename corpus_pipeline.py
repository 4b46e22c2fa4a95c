"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)`` and works on all documents that the
one before it kept; all but the last return the columns of ``documents``. Every
stage's result is written to the shared scratch folder and read again, so a lost
executor costs one stage's tasks at most.
"""

from pyspark.sql import DataFrame, SparkSession

from loglens.llm import jaccard, mixing, packing, quality
from loglens.llm.common import materialise
from loglens.llm.queries import new_digest_index, tokenizer_file
from loglens.sources.tables import read_table


def drop_bad_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the quality rules reject."""
    return quality.keep_good(docs, read_table(spark, folder, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return new_digest_index(spark).keep_new(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of similar texts."""
    return jaccard.keep_one_of_similar(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and drop documents so that small sources get a larger share."""
    return mixing.mix(docs).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the pieces of all documents in training sequences."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality_rules", drop_bad_text),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, folder), name)
    return docs
