"""The operators applied to a folder of tables, with production parameters.

Each function takes ``(spark, folder)``. The tokenizer's folder comes from the
environment variable ``TOKENIZER_DIR``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import backoff, chat, digest_index, embeddings, jaccard, merkle, mixing, packing, quality, resampling, secrets, tokens, warc
from loglens.llm.common import lower_ascii
from loglens.sources.tables import read_table, scratch_dir


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and list the records read back from them."""
    path = scratch_dir(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), path)
    return warc.read_archives(spark, path, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document."""
    return tokens.count_tokens(read_table(spark, folder, "documents"), tokenizer_file())


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus with its small sources lifted, as large as before, in random order."""
    return mixing.mix(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in training sequences."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file())


def spans_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document, with counts and a digest of those that the fixed patterns find."""
    found = secrets.find_secrets(read_table(spark, folder, "documents"))
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", *[of(k).alias(f"n_{k}") for k in secrets.KINDS[:3]], F.sha2(spans_text(base), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans")
    )


def new_digest_index(spark: SparkSession) -> digest_index.DigestIndex:
    """An empty index in the shared scratch folder."""
    path = scratch_dir(spark, "digest-index")
    return digest_index.DigestIndex(spark, path, path.rpartition("/")[2].replace("-", "_"))


def deduplicated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stands for every text, decided with a new digest index."""
    return new_digest_index(spark).deduplicate(read_table(spark, folder, "documents"))


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Training texts of all conversations that no longer one begins with."""
    return chat.format_conversations(read_table(spark, folder, "conversations"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    return quality.judge(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def held_out() -> Column:
    """One document in seven, chosen by the checksum of its id, which the model doesn't learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % 7 == 2


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document, learnt from six sevenths of them."""
    return backoff.score_texts(read_table(spark, folder, "documents"), held_out())


def similar_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return jaccard.similar_documents(read_table(spark, folder, "documents"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every embedding belongs to."""
    return embeddings.near_vectors(read_table(spark, folder, "embeddings"))


MANIFEST_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def manifest_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """The proof of every document in a manifest of the corpus, checked after a fifth of the documents lost their capitals."""
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, lower_ascii(F.col("text"))).otherwise(F.col("text"))
    found = merkle.leaf_digest(*[altered if c == "text" else F.col(c) for c in MANIFEST_COLUMNS])
    proofs = merkle.manifest(read_table(spark, folder, "documents"), MANIFEST_COLUMNS, keep={"found": found})
    return proofs.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(merkle.proof_text(F.col("path")), 256).alias("proof_sha256"), merkle.folded(F.col("found"), F.col("path")).alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the benchmark's texts."""
    return resampling.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
