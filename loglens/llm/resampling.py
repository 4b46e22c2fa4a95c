"""Draws the documents that look most like a target, by importance resampling.

Runs of one or two words fall into hashed buckets. A bucket's gain says how much
more frequent its runs are in the target than in the corpus; a document's weight is
their mean. Adding Gumbel noise to the weights and taking the highest sums
draws without replacement in proportion to the exponents of the weights. The noise
hashes the document's id, so a repeated run draws the same documents.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import by_bytes, materialise, per_document
from loglens.llm.ranks import ranked

BUCKETS = 10_000
LENGTH = 2
BATCH_BYTES = 4 << 20
#: What stands between words: ASCII characters other than lower-case letters and digits.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def checksums(names: pa.Array, buckets: int) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, names.cast(pa.large_binary()).to_pylist()), np.int64, len(names)) % buckets


def features(texts: pa.Array, length: int, buckets: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1 to ``length`` words, the bucket of each and the text that it belongs to."""
    # Lower-cased before the cast: Arrow lower-cases the wrong bytes of a slice that was cast to another string type.
    lists = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")).cast(pa.large_string()), pattern=BETWEEN)
    words, owner = pc.list_flatten(lists), pc.list_parent_indices(lists)
    some = pc.not_equal(words, "")
    words, owner = words.filter(some).dictionary_encode(), owner.filter(some).to_numpy()
    index, names = words.indices.to_numpy().astype(np.int64), words.dictionary
    found = [(checksums(names, buckets)[index], owner)]
    run, runs = index, names
    for k in range(1, length):
        # Each run of k words followed by the word after it; only distinct ones are spelt out.
        whole = np.flatnonzero(owner[k:] == owner[:-k]) if len(owner) > k else np.empty(0, np.int64)
        pairs = pa.array(run[whole] * len(names) + index[whole + k]).dictionary_encode()
        first, last = np.divmod(pairs.dictionary.to_numpy(), len(names) or 1)
        runs = pc.binary_join_element_wise(runs.take(pa.array(first)), names.take(pa.array(last)), pa.scalar(" ", pa.large_string()))
        places = pairs.indices.to_numpy()
        found.append((checksums(runs, buckets)[places], owner[whole]))
        run = np.zeros(len(owner), np.int64)
        run[whole] = places
    return found


def bucket_counts(texts: DataFrame, length: int, buckets: int) -> np.ndarray:
    """How often each bucket occurs in all ``text``; ``buckets`` numbers reach the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in by_bytes(batches, "text", BATCH_BYTES):
            for found, _ in features(batch["text"], length, buckets):
                total += np.bincount(found, minlength=buckets)
        at = np.flatnonzero(total)
        yield pa.record_batch([pa.array(at), pa.array(total[at])], names=["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed frequency in the target and in the corpus, rounded down."""
    s, t = corpus.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t))))).astype(np.int64)


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, length: int = LENGTH, buckets: int = BUCKETS, seed: int = 7
) -> DataFrame:
    """Rank the documents to draw so that what is drawn resembles ``target``.

    Words are runs of ASCII letters (lower-cased), digits and characters beyond
    ASCII in the column ``text`` of both tables; a null text has none. Returns for
    every row ``doc_id``, ``n_features`` (runs of words), ``weight`` (the mean gain, rounded down; 0
    without words), ``score`` (weight plus noise) and ``rank``, from 1 for
    the ``percent`` per cent with the highest scores among the rows of ``min_words``
    words or more, else null. Ties go to the smaller id. A null id has no
    score and isn't drawn. Rows that repeat an id draw the same noise and count each. Other
    columns aren't read, an empty table gives no rows, and an empty target favours none.
    """
    gain = gains(bucket_counts(docs, length, buckets), bucket_counts(target, length, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text", BATCH_BYTES):
            n, total = np.zeros((2, len(batch)), np.int64)
            words = None
            for found, owner in features(batch["text"], length, buckets):
                offsets = np.searchsorted(owner, np.arange(len(batch) + 1))
                words = np.diff(offsets) if words is None else words
                n += np.diff(offsets)
                total += per_document(gain[found], offsets)
            yield pa.record_batch([batch["doc_id"], *map(pa.array, (n, words, total // np.maximum(n, 1)))], names=["doc_id", "n_features", "n_words", "weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    weighed = docs.select("doc_id", "text").mapInArrow(weigh, f"doc_id {kind}, n_features long, n_words long, weight long")
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / F.lit(4294967296.0))))
    scored = weighed.withColumn("score", F.col("weight") + noise)
    scored = scored.select("*", (F.col("score").isNotNull() & (F.col("n_words") >= min_words)).alias("long_enough"), (-F.col("score")).alias("order"))
    placed = ranked(materialise(scored, "scored"), "long_enough", "order", "doc_id")
    drawn = F.col("long_enough") & (F.col("rank") < F.floor(F.col("size") * percent / 100))
    return placed.select("doc_id", "n_features", "weight", "score", F.when(drawn, F.col("rank") + 1).alias("rank"))
