"""Packing documents into as few training sequences as possible, by bin completion.

Only the lengths of pieces matter for packing, and a sequence of 2,048 tokens
knows 2,048 lengths. So the search runs over counts of lengths, whose number
doesn't grow with the corpus: around the largest piece left it enumerates the
fillings that no other filling dominates, and prunes branches whose waste can't
beat the best packing so far. Spark then gives every piece the place that its
length and its rank among pieces of that length have in the packing.
"""

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.common import by_bytes, materialise
from loglens.llm.tokens import BATCH_BYTES, encoder_of

SEQUENCE = 2048
END_ID = 0
#: The search ends after so many fillings and keeps the best packing found; it tries up to BRANCHES at one place.
NODES = 4_000
BRANCHES = 16
#: Pieces are ranked in groups of about this size.
RANKED = 100_000

Filling = tuple[tuple[int, ...], int]


def cut_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` of every piece; see :func:`pack_documents`."""
    end = np.array([END_ID], "<u4")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(tokenizer)
        for batch in by_bytes(batches, "text", BATCH_BYTES):
            pieces, offsets = encoder.batch(batch["text"])
            rows = []
            for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
                number = pieces[a:b]
                sizes = encoder.length[number]
                source = np.arange(sizes.sum()) + np.repeat(encoder.begin[number] - (np.cumsum(sizes) - sizes), sizes)
                ids = np.concatenate([encoder.ids[source], end]).astype("<u4")
                first = (len(ids) - 1) % size + 1
                for k, start in enumerate([0, *range(first, len(ids), size)]):
                    part = ids[start : start + size] if k else ids[:first]
                    rows.append((i, k, start, len(part), zlib.crc32(part)))
            i, *columns = zip(*rows)
            yield pa.record_batch([batch["doc_id"].take(pa.array(i)), *[pa.array(x, pa.int64()) for x in columns]], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    cut_rows = docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece long, start long, length long, ids_crc32 long")
    return cut_rows.withColumn("piece", F.col("piece").cast("int"))


def complete(have: list[int], fits: list[int], used: dict[int, int], left: int) -> int:
    """Add to ``used`` the largest pieces that still fit, again and again; returns the room that stays empty."""
    top = left
    while left and top and (p := fits[min(left, top)]):
        if free := min(have[p] - used.get(p, 0), left // p):
            used[p] = used.get(p, 0) + free
            left -= free * p
        top = p - 1
    return left


def improve(have: list[int], fits: list[int], used: dict[int, int], left: int) -> int:
    """Swap pieces until no filling dominates this one by a larger piece in place of one, or one piece in place of two."""
    swapped = True
    while swapped and left:
        swapped = False
        parts = sorted(used, reverse=True)
        groups = [(p,) for p in parts] + [(p, q) for i, p in enumerate(parts) for q in parts[i:] if p != q or used[p] > 1]
        for group in groups:
            total = sum(group)
            q = fits[total + left]
            if q > total and have[q] > used.get(q, 0):
                for p in group:
                    used[p] -= 1
                    if not used[p]:
                        del used[p]
                used[q] = used.get(q, 0) + 1
                left = complete(have, fits, used, left + total - q)
                swapped = True
                break
    return left


def fillings(counts: np.ndarray, room: int, waste: int, branches: int = BRANCHES) -> list[tuple[int, ...]]:
    """Undominated ways to fill ``room`` that waste at most ``waste``, best fit first.

    Each starts from another one of the largest pieces that fit. A single piece
    that fills the room exactly dominates all others.
    """
    if room == 0 or not counts[1 : room + 1].any():
        return [()] if room <= waste else []
    if counts[room]:
        return [(room,)]
    have = counts[: room + 1].tolist()
    fits = np.maximum.accumulate(np.where(counts[: room + 1] > 0, np.arange(room + 1), 0)).tolist()
    found, first = {}, fits[room]
    while first and len(found) < branches:
        used = {first: 1}
        left = improve(have, fits, used, complete(have, fits, used, room - first))
        if left <= waste:
            found.setdefault(tuple(p for p in sorted(used, reverse=True) for _ in range(used[p])), left)
        branches -= left > waste
        first = fits[first - 1]
    return sorted(found, key=found.get)


def bound(counts: np.ndarray, size: int) -> int:
    """Sequences that the pieces need at least: by their tokens, and as no two over half the size share one."""
    lengths = np.arange(size + 1)
    return max(math.ceil(int(counts @ lengths) / size), int(counts[size // 2 + 1 :].sum()))


def complete_bins(counts: np.ndarray, size: int, nodes: int = NODES) -> list[Filling]:
    """Pack pieces, given as counts by length: lengths that share a sequence, and how often.

    Depth first, so that the first packing is the best-fit one.
    """
    counts = counts.astype(np.int64)
    lengths = np.arange(size + 1)
    lowest, best, best_size = bound(counts, size), [], None
    stack: list[tuple[np.ndarray, int, list, int, Filling | None]] = []
    path: list[Filling] = []

    def enter(state: np.ndarray, used: int, made: Filling | None) -> None:
        largest = int(np.flatnonzero(state)[-1]) if state.any() else 0
        options = []
        if largest:
            rest = state.copy()
            rest[largest] -= 1
            spare = size * (best_size - 1 - used) - int(state @ lengths) if best_size else size
            options = [(largest, *f) for f in fillings(rest, size - largest, spare)]
        stack.append((state, used, options[::-1], largest, made))
        if made:
            path.append(made)

    enter(counts, 0, None)
    while stack:
        state, used, options, largest, made = stack[-1]
        if not largest and (best_size is None or used < best_size):
            best, best_size = list(path), used
            if best_size <= lowest:
                break
        if not options or nodes <= 0 and best_size is not None or best_size is not None and used + bound(state, size) >= best_size:
            stack.pop()
            if made:
                path.pop()
            continue
        nodes -= 1
        parts = options.pop()
        uses = {p: parts.count(p) for p in parts}
        times = min(int(state[p]) // n for p, n in uses.items())
        child = state.copy()
        for p, n in uses.items():
            child[p] -= n * times
        enter(child, used + times, (parts, times))
    return best


def places(packing: list[Filling]) -> list[tuple[int, list[tuple[int, int, int, int]]]]:
    """For each length, runs of ranks with their place: first rank, end rank, first sequence, offset."""
    runs: dict[int, list] = {}
    ranks: dict[int, int] = {}
    sequence = 0
    for parts, times in packing:
        offset = 0
        for p in parts:
            rank = ranks.get(p, 0)
            runs.setdefault(p, []).append((rank, rank + times, sequence, offset))
            ranks[p] = rank + times
            offset += p
        sequence += times
    return sorted(runs.items())


def ranked(pieces: DataFrame) -> DataFrame:
    """Add ``rank`` from 0 among pieces of equal length, found without bringing a frequent length into one task."""
    groups = math.ceil(pieces.count() / RANKED) or 1
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = dealt.groupBy("length", "part").agg(F.count("*").alias("n"))
    offsets = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    return dealt.withColumn("rank", F.row_number().over(within) - 1).join(offsets, ["length", "part"]).withColumn("rank", F.col("rank") + F.col("before")).drop("part", "before")


def pack_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE, nodes: int = NODES) -> DataFrame:
    """Pack all documents into sequences of at most ``size`` tokens.

    A document is the ids of its whole text, then id 0; a null text is empty
    and so has one token. Documents longer than ``size`` are cut into pieces of
    that size, of which the first may be shorter. Returns ``doc_id``, ``piece``,
    ``start``, ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit
    numbers), ``sequence_id`` and ``offset``, gapless from 0 in each sequence.
    Repeated rows are packed each by itself, other columns aren't read, an
    empty table gives no rows.
    """
    spark = docs.sparkSession
    pieces = materialise(cut_documents(docs, tokenizer, size), "pieces")
    counts = np.zeros(size + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most ``size`` rows
        counts[row["length"]] = row["count"]
    runs = spark.createDataFrame(places(complete_bins(counts, size, nodes)), "length long, runs array<struct<first:long,end:long,sequence:long,offset:long>>")
    # One row for each length, at most ``size``.
    placed = ranked(pieces).join(F.broadcast(runs), "length")
    run = F.filter("runs", lambda r: (r["first"] <= F.col("rank")) & (F.col("rank") < r["end"]))[0]
    return placed.withColumn("run", run).select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("run.sequence") + F.col("rank") - F.col("run.first")).alias("sequence_id"), F.col("run.offset").alias("offset"),
    )
