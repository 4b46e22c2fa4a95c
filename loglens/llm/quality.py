"""Quality rules: simple measures, then a likelihood ratio between good text and all text.

Every run of four bytes falls into one of 65,536 hashed features. Two
multinomials over these features, one of trusted documents and one of the whole
corpus, give each document a mean log-likelihood ratio; documents under a fixed
threshold go. Every language has its share of the corpus in both, however much
of it is trusted.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import by_bytes, per_document
from loglens.llm.words import AS_IS, IS_SPACE, Texts, find_words, mix, span_hashes, windows

FEATURES = 1 << 16
GRAM = 4
BATCH_BYTES = 4 << 20
#: Labelled documents used to learn the trusted multinomial.
SAMPLE = 20_000
#: Least mean log-likelihood ratio of a document that stays. Clean text lies near 0, junk far below.
LEAST_RATIO = -0.5
#: Counts of a language's whole text that its trusted counts start from, and further ones for each trusted count.
#: The first keep a language with little trusted text neutral. The second bound the ratio of a feature
#: that trusted text lacks, whatever its amount.
PRIOR = 1 << 14
PRIOR_SHARE = 0.02
LEAST_WORDS = 20
MOST_REPEATED = 30
REPEATED_WINDOW = 8
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Feature of each run of four bytes, and each document's range of runs."""
    data = texts.data.astype(np.uint32)
    n = max(0, len(data) - GRAM + 1)
    joined = np.zeros(n, np.uint32)
    for k in range(GRAM):
        joined |= data[k : k + n] << np.uint32(8 * k)
    hashed = joined * np.uint32(2654435761) >> np.uint32(16)
    inside = np.ones(n, bool)
    for k in range(1, GRAM):
        cross = texts.offsets[1:-1] - k
        inside[cross[(cross >= 0) & (cross < n)]] = False
    counts = np.concatenate(([0], np.cumsum(inside)))
    return hashed[inside], counts[np.minimum(texts.offsets, n)]


def feature_counts(docs: DataFrame) -> dict[str, np.ndarray]:
    """Counts of all features for each ``lang`` of ``docs``: one dense vector a language from each task, added up in a tree."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in by_bytes(batches, "text", BATCH_BYTES):
            found, offsets = features(Texts.of(batch["text"]))
            langs = batch["lang"].dictionary_encode()
            of = np.repeat(langs.indices.to_numpy(), np.diff(offsets))
            counts = np.bincount(of * FEATURES + found, minlength=len(langs.dictionary) * FEATURES).reshape(-1, FEATURES)
            total = add(total, dict(zip(langs.dictionary.to_pylist(), counts)))
        yield pa.record_batch([pa.array(total, pa.string()), pa.array([x.tobytes() for x in total.values()], pa.binary())], names=["lang", "counts"])

    def add(a: dict[str, np.ndarray], b: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        return a | {k: a[k] + v if k in a else v for k, v in b.items()}

    rows = docs.select("text", F.coalesce("lang", F.lit("")).alias("lang")).mapInArrow(count, "lang string, counts binary")
    vectors = rows.rdd.map(lambda r: {r[0]: np.frombuffer(r[1], np.int64)})
    return vectors.treeAggregate({}, add, add) if vectors.getNumPartitions() else {}


def log_ratios(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of each feature, trusted text against all of ``docs``.

    The trusted distribution of each language starts from that of all its text
    and has the language's share of the corpus. So a language with little
    trusted text, or none, stays near a ratio of 0 and isn't taken for junk.
    """
    every, good = feature_counts(docs), feature_counts(trusted)
    expected = np.ones(FEATURES)
    for lang, counts in every.items():
        known = good.get(lang, np.zeros(FEATURES))
        size = known.sum()
        prior = PRIOR + PRIOR_SHARE * size
        expected += (counts.sum() * known + prior * counts) / (size + prior)
    return np.log(expected / (sum(every.values()) + np.ones(FEATURES))).astype(np.float32)


MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measure(column: pa.Array, weights: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Base measures and log-likelihood ratio of whole texts. Texts under four bytes have ratio 0."""
    texts = Texts.of(column)
    found, offsets = features(texts)
    return base_measures(texts), per_document(weights[found], offsets) / np.maximum(np.diff(offsets), 1)


def base_failed(n_words, n_repeat_words):
    """Whether texts break the base rules, for arrays and for columns."""
    return (n_words < LEAST_WORDS) | (100 * n_repeat_words > MOST_REPEATED * n_words)


def with_ratio(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id``, base measures and ``log_ratio`` of every whole text."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text", BATCH_BYTES):
            base, ratio = measure(batch["text"], weights)
            yield pa.record_batch([batch["doc_id"], *[pa.array(x, pa.int64()) for x in base], pa.array(ratio, pa.float64())], names=["doc_id", *MEASURES, "log_ratio"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(measured, f"doc_id {kind}, {' long, '.join(MEASURES)} long, log_ratio double")


def base_measures(texts: Texts) -> list[np.ndarray]:
    """Words, characters in words, symbols, repeated lines, and words in runs of eight that occur again in the text."""
    data = texts.data
    words = find_words(texts)
    n_words = np.diff(words.offsets)
    chars = per_document(~IS_SPACE[data] & (data & 0xC0 != 0x80), texts.offsets)
    symbols = per_document(_SYMBOL[data], texts.offsets)

    edge = np.zeros(len(data) + 1, bool)
    edge[texts.offsets] = True
    edge[1:] |= data == ord("\n")
    starts = np.flatnonzero(edge)[:-1] if len(data) else np.empty(0, np.int64)
    ends = np.append(starts[1:], len(data)) if len(starts) else starts
    ends = ends - ((ends > starts) & (data[np.maximum(ends, 1) - 1] == ord("\n"))) if len(data) else ends
    with_word = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[with_word], ends[with_word]
    owner = np.searchsorted(texts.offsets, starts, "right") - 1
    keys = mix(span_hashes(data, starts, ends) + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, first = np.unique(keys, return_index=True)
    again = np.ones(len(keys), bool)
    again[first] = False
    dup_lines = np.bincount(owner[again], minlength=len(n_words))

    runs = windows(span_hashes(AS_IS[data], words.starts, words.ends), REPEATED_WINDOW)
    owner = np.repeat(np.arange(len(n_words)), n_words)[: len(runs)]
    whole = np.arange(len(runs)) + REPEATED_WINDOW <= words.offsets[1:][owner]
    at = np.flatnonzero(whole)
    _, place, times = np.unique(runs[at] + owner[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), return_inverse=True, return_counts=True)
    at = at[times[place] > 1]
    cover = np.zeros(words.offsets[-1] + 1, np.int64)
    np.add.at(cover, at, 1)
    np.add.at(cover, at + REPEATED_WINDOW, -1)
    repeated = per_document(np.cumsum(cover[:-1]) > 0, words.offsets)
    return [n_words, chars, symbols, dup_lines, repeated]


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> np.ndarray:
    """Log ratio of each feature, from trusted documents and the whole of ``docs``.

    ``labels`` holds ``doc_id``, ``quality`` and ``toxic``; up to ``sample``
    documents of quality 1 that aren't toxic, chosen by hash, are the trusted
    text. Counts of all text cover every document and are kept for each ``lang``,
    of which there may be some hundreds. Without any trusted document all ratios
    are 0 and pass.
    """
    good = (
        labels.filter("quality = 1 AND coalesce(toxic, 0) = 0 AND doc_id IS NOT NULL").select("doc_id").distinct()
        .orderBy(F.xxhash64("doc_id")).limit(sample)
    )
    # At most ``sample`` ids, so this side is always small.
    return log_ratios(docs, docs.select("doc_id", "text", "lang").join(F.broadcast(good), "doc_id", "left_semi"))


def judge(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, least: float = LEAST_RATIO) -> DataFrame:
    """Decide for every document whether it stays; :func:`learn` tells what from.

    Returns ``doc_id``, the base measures, ``base_failed`` (under 20 words, or
    over 30 % of them in repeated runs), ``log_ratio`` and ``kept`` (a ratio of ``least`` or more). A null text is
    empty and fails, repeated rows are judged alike, a null ``lang`` is a
    language of its own, other columns aren't read, an empty table gives no rows.
    """
    judged = with_ratio(docs, learn(docs, labels, sample)).withColumn("base_failed", base_failed(F.col("n_words"), F.col("n_repeat_words")))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("log_ratio") >= F.lit(least)))


def keep_good(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, least: float = LEAST_RATIO) -> DataFrame:
    """The rows of ``docs`` that :func:`judge` keeps, with all their columns, filtered where they are read."""
    weights = learn(docs, labels, sample)

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text", BATCH_BYTES):
            (n_words, *_, n_repeat_words), ratio = measure(batch["text"], weights)
            yield batch.filter(pa.array(~base_failed(n_words, n_repeat_words) & (ratio >= least)))

    return docs.mapInArrow(good, docs.schema)
