"""Exact join of documents by the Jaccard similarity of their word n-grams.

Jaccard distance is a metric, and documents that share no n-gram lie at distance
1 from each other. Two documents within reach share one of their rarest n-grams,
so these tie documents to regions; most documents are in none. A region that
one task can't hold gets a pivot, its document with the fewest n-grams of its own.
Rings around the pivot, as wide as the reach, cut it up, and by the
triangle inequality a ring need only be joined with itself and the next. The
innermost ring lies within reach of the pivot, so its documents are linked with
the pivot and need no join among themselves, however many they are. Rings
that are still too large are joined in blocks. Every join is exact.
"""

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm import counts
from loglens.llm.common import materialise
from loglens.llm.components import components
from loglens.llm.words import LOWER, Texts, find_words, span_hashes, windows

WORDS = 5
SIMILARITY = 80
#: Documents that one side of a region's join brings into a task.
REGION = 1_000


def shingle_sets(column: pa.Array, n: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-gram hashes of each text, and each text's range. Fewer words make one n-gram; none make none."""
    texts = Texts.of(column)
    words = find_words(texts)
    hashes = span_hashes(LOWER[texts.data], words.starts, words.ends)
    grams = windows(hashes, n)
    sets = []
    for a, b in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
        sets.append(np.unique(grams[a : b - n + 1]) if b - a >= n else windows(hashes[a:b], b - a) if b > a else grams[:0])
    offsets = np.concatenate(([0], np.cumsum([len(s) for s in sets], dtype=np.int64)))
    return np.concatenate([grams[:0], *sets]), offsets


def rarest_shared(docs: DataFrame, similarity: int, n: int) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``digest`` of each set; ``shared`` n-grams and ``ties``, where others may be within reach.

    Order the n-grams of all sets by how many sets hold them. Sets of similarity
    t share an n-gram among the first ``size - ceil(t * size) + 1`` of each. N-grams
    that no other document has tie it to nothing.
    """
    size = counts.text_bytes(docs)
    blocked = counts.in_blocks(docs.select("doc_id", "text"), size)

    def keys(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(shingle_sets(block["text"], n)[0], return_counts=True)

    def tie(block: pa.Table, answer: pa.Table) -> pa.Table:
        every, offsets = shingle_sets(block["text"], n)
        found = counts.answers(answer)
        holders = found[np.searchsorted(np.unique(every), every)] if len(every) else found
        digests, shared, ties = [], [], []
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            own, held = every[a:b], holders[a:b]
            common = held > 1
            first = (b - a) - -(-similarity * (b - a) // 100) + 1 - (b - a - int(common.sum()))
            digests.append(hashlib.blake2b(own, digest_size=16).digest() if b > a else None)
            near = b > a and first > 0
            shared.append(own[common].tobytes() if near else None)
            ties.append(own[common][np.lexsort((own[common], held[common]))[:first]].view(np.int64) if near else None)
        return pa.table(
            [block["doc_id"], pa.array(np.diff(offsets)), pa.array(digests, pa.binary()), pa.array(shared, pa.binary()), pa.array(ties, pa.list_(pa.int64()))],
            names=["doc_id", "n_shingles", "digest", "shared", "ties"],
        )

    answered = counts.totals(blocked, keys, counts.shards(size))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return blocked.groupBy("block").cogroup(answered.groupBy("block")).applyInArrow(
        tie, f"doc_id {kind}, n_shingles long, digest binary, shared binary, ties array<long>"
    )


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections, as products of 0/1 matrices over slices of the n-grams."""
    every, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.cumsum(times > 1) - 1
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    keep = times[place] > 1
    owner, column = owner[keep], column[place[keep]]
    out = np.diag([float(len(s)) for s in sets]).astype(np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    width = 2048
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (low, low + width))
        held = np.zeros((len(sets), min(width, int(column[-1]) + 1 - low)), np.float32)
        held[owner[a:b], column[a:b] - low] = 1
        product = held @ held.T
        np.fill_diagonal(product, 0)
        out += product
    return out


def linked(ids: np.ndarray, sizes: np.ndarray, sets: list[np.ndarray], similarity: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what lies within reach: each document and the smallest id it reaches here."""
    common = overlaps(sets)
    near = 100 * common >= similarity * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(near, True)
    rank = np.argsort(np.argsort(ids, kind="stable"), kind="stable")
    reach = rank
    while True:
        further = np.where(near, reach[None, :], len(ids)).min(axis=1)
        further = further[np.argsort(rank)][further]  # follow the smallest one's own
        if (further == reach).all():
            break
        reach = further
    low = np.sort(ids)[reach]
    return ids[low != ids], low[low != ids]


def regions(documents: DataFrame, similarity: int, limit: int) -> tuple[DataFrame, DataFrame]:
    """Links ``a``, ``b`` of documents with their region's pivot, and the joins that the other documents are dealt into.

    ``documents`` has one row for each set; ``join`` is a pair of blocks of a region.
    """
    ties = materialise(documents.select("doc_id", F.explode("ties").alias("tie")), "ties")
    firsts = ties.groupBy("tie").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last").drop("last")
    near = components(ties.join(materialise(firsts, "tied"), "tie").select(F.col("doc_id").alias("a"), F.col("first").alias("b")))
    members = near.unionByName(near.select(F.col("component").alias("node"), "component").distinct())
    placed = materialise(members.withColumnRenamed("node", "doc_id").join(documents.drop("ties"), "doc_id"), "regions")
    own = F.col("n_shingles") - F.octet_length("shared") / 8
    large = placed.groupBy("component").agg(F.count("*").alias("n"), F.min_by("doc_id", F.struct(own, "doc_id")).alias("pivot")).filter(F.col("n") > limit)
    pivots = placed.join(large, "component").filter("doc_id = pivot").groupBy("component").agg(
        F.first("doc_id").alias("pivot"), F.first("shared").alias("pivot_shared"), F.first("n_shingles").alias("pivot_size")
    )

    def ring(batches):
        for batch in batches:
            rings = []
            for mine, size, pivot, pivot_size in zip(*(batch[c] for c in ("shared", "n_shingles", "pivot_shared", "pivot_size"))):
                if not pivot.is_valid:
                    rings.append(0)
                    continue
                common = len(np.intersect1d(np.frombuffer(mine.as_buffer(), np.uint64), np.frombuffer(pivot.as_buffer(), np.uint64), assume_unique=True))
                union = size.as_py() + pivot_size.as_py() - common
                rings.append(1 + (100 * (union - common) // (union * (100 - similarity)) if similarity < 100 else int(common < union)))
            names = ["component", "pivot", "doc_id", "n_shingles", "shared"]
            yield pa.record_batch([*[batch[c] for c in names], pa.array(rings, pa.int64())], names=[*names, "ring"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    ringed = placed.join(materialise(pivots, "pivots"), "component", "left").mapInArrow(
        ring, f"component {kind}, pivot {kind}, doc_id {kind}, n_shingles long, shared binary, ring long"
    )
    # Ring 0 is a region without a pivot, ring 1 lies within reach of one.
    ringed = materialise(ringed, "rings")
    blocks = ringed.groupBy("component", "ring").agg(F.ceil(F.count("*") / limit).alias("blocks"))
    around = blocks.alias("r").join(blocks.alias("s"), F.expr("r.component = s.component AND abs(r.ring - s.ring) <= 1 AND r.ring + s.ring <> 2")).groupBy("r.component", "r.ring").agg(
        F.first("r.blocks").alias("blocks"), F.collect_list(F.struct("s.ring", "s.blocks")).alias("partners")
    )
    dealt = ringed.join(materialise(around, "ring-blocks"), ["component", "ring"]).withColumn("own", F.struct("ring", F.pmod(F.xxhash64("doc_id"), "blocks").alias("block")))
    partner = F.flatten(F.transform("partners", lambda p: F.transform(F.sequence(F.lit(0), p["blocks"] - 1), lambda b: F.struct(p["ring"].alias("ring"), b.alias("block")))))
    dealt = dealt.withColumn("other", F.explode(partner))
    joins = dealt.select(F.struct("component", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y")).alias("join"), "doc_id", "n_shingles", "shared")
    return ringed.filter("ring = 1").select(F.col("doc_id").alias("a"), F.col("pivot").alias("b")), joins


def similar_documents(docs: DataFrame, similarity: int = SIMILARITY, n: int = WORDS, limit: int = REGION) -> DataFrame:
    """Find groups of documents linked by similar sets of word n-grams.

    Texts are lower-cased (A-Z) words; a text of fewer than ``n`` words is one
    n-gram, one without words has none and is linked with nothing. Documents
    link when their sets' Jaccard similarity is at least ``similarity`` per
    cent. Returns ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest id that links lead to, for every row. Rows with equal
    ids are one document to the links, rows without an id are linked with
    nothing, other columns aren't read, an empty table gives no rows.
    """
    sets = materialise(rarest_shared(docs, similarity, n), "shingle-sets")
    tied = sets.filter("ties IS NOT NULL AND doc_id IS NOT NULL")
    # Equal sets meet here, before any join: one document stands for all.
    alike = tied.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("shared").alias("shared"), F.first("ties").alias("ties"))
    alike = materialise(alike, "distinct-sets")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def join_region(rows: pa.Table) -> pa.Table:
        found = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows["shared"]]
        a, b = linked(rows["doc_id"].to_numpy(), rows["n_shingles"].to_numpy(), found, similarity)
        return pa.table({"a": a, "b": b})

    with_pivots, joins = regions(alike.drop("digest"), similarity, limit)
    groups = components(with_pivots.unionByName(joins.groupBy("join").applyInArrow(join_region, f"a {kind}, b {kind}")))
    named = alike.select("digest", "doc_id").join(groups, alike["doc_id"] == groups["node"], "left").select("digest", F.coalesce("component", "doc_id").alias("component"))
    result = sets.select("doc_id", "n_shingles", "digest").join(materialise(named, "set-components"), "digest", "left")
    return result.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))


def keep_one_of_similar(docs: DataFrame, similarity: int = SIMILARITY, n: int = WORDS) -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of its group of similar documents; rows without an id stay."""
    groups = similar_documents(docs, similarity, n)
    spare = materialise(groups.filter("component_id < doc_id").select("doc_id").distinct(), "near-copies")
    return docs.join(spare, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
