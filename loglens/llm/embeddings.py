"""Near-duplicate vectors by Euclidean hashing with p-stable projections.

Normalised vectors are projected on random directions with normally distributed
components, and the projections cut into steps: near vectors mostly fall into the same
steps. A table's key joins several projections, so that few others share it, and
several tables make up for near vectors that one of them separates. Vectors that
share a key are compared by their exact cosine.

How many projections and tables that takes follows from the number of vectors, the
similarity and the share of links to find; see :func:`plan`.
"""

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import materialise
from loglens.llm.components import components
from loglens.llm.words import mix

SIMILARITY = 0.93
#: Share of the links exactly at the similarity to find; closer ones are found more surely.
RECALL = 0.97
#: Width of a step, for vectors of length 1.
STEP = 2.0
#: Vectors that one side of a comparison brings into a task.
BLOCK = 1_000
#: Vectors that all comparisons of a task bring together.
TASK = 20_000
SEED = 29


def same_step(distance: float, width: float = STEP) -> float:
    """Probability that two points so far apart fall into one step of a random projection."""
    r = width / distance
    return math.erf(r / math.sqrt(2)) - 2 / (math.sqrt(2 * math.pi) * r) * (1 - math.exp(-r * r / 2))


def plan(vectors: int, similarity: float, recall: float) -> tuple[int, int]:
    """Projections in a key, and tables.

    A key has so many projections that a vector shares it with a quarter of an unrelated
    (orthogonal) vector on average, however many there are; ``recall`` then sets the tables.
    """
    projections = max(1, math.ceil(math.log(4 * max(vectors, 2)) / -math.log(same_step(math.sqrt(2)))))
    together = same_step(math.sqrt(2 - 2 * similarity)) ** projections if similarity < 1 else 1.0
    return projections, 1 if together == 1 else math.ceil(math.log(1 - recall) / math.log(1 - together))


def unit_vectors(column: pa.Array, kind: np.dtype) -> np.ndarray:
    """Vectors of equal size, given as bytes of ``kind``, scaled to length 1 in double precision."""
    rows = np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1).astype(np.float64)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def as_bytes(vectors: DataFrame, kind: np.dtype) -> DataFrame:
    """``vec_id``, ``label``, ``data`` (the vector's bytes) and ``digest`` of both, null for vectors that can't be compared."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, labels = batch["embedding"], batch["label"]
            starts = lists.offsets.to_numpy()
            flat = lists.values.to_numpy(zero_copy_only=False).astype(kind)  # null components become NaN
            flat = flat + kind.type(0)  # -0 becomes 0
            data, digests = [], []
            for i, (valid, label) in enumerate(zip(lists.is_valid().to_pylist(), labels.to_pylist())):
                own = flat[starts[i] : starts[i + 1]]
                use = valid and label is not None and own.any() and np.isfinite(own).all()
                data.append(own.tobytes() if use else None)
                digests.append(hashlib.blake2b(own.tobytes(), digest_size=16, salt=hashlib.md5(str(label).encode()).digest()).digest() if use else None)
            yield pa.record_batch([batch["vec_id"], labels, pa.array(data, pa.binary()), pa.array(digests, pa.binary())], names=["vec_id", "label", "data", "digest"])

    types = {n: vectors.schema[n].dataType.simpleString() for n in ("vec_id", "label")}
    return vectors.select("vec_id", "label", "embedding").mapInArrow(read, f"vec_id {types['vec_id']}, label {types['label']}, data binary, digest binary")


def with_keys(vectors: DataFrame, kind: np.dtype, projections: int, tables: int) -> DataFrame:
    """Add ``keys``: for each table, a hash of the label and of the steps that the vector's projections fall into."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(x) for x in batch["data"].to_pylist()], np.int64)
            salts = np.array([int.from_bytes(hashlib.md5(str(x).encode()).digest()[:8], "little") for x in batch["label"].to_pylist()], np.uint64)
            keys = np.empty((len(batch), tables), np.uint64)
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                units = unit_vectors(batch["data"].take(pa.array(rows)), kind)
                random = np.random.default_rng([SEED, int(size)])
                directions = random.normal(size=(units.shape[1], tables * projections))
                steps = np.floor((units @ directions + random.uniform(0, STEP, tables * projections)) / STEP).astype(np.int64)
                key = mix(salts[rows] + np.uint64(size))[:, None] + np.arange(tables, dtype=np.uint64)
                for step in np.moveaxis(steps.reshape(len(rows), tables, projections), 2, 0):
                    key = mix(key + step.astype(np.uint64))
                keys[rows] = key
            offsets = np.arange(0, keys.size + 1, tables, dtype=np.int32)
            yield pa.record_batch([*batch.columns, pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.view(np.int64).reshape(-1)))], names=[*batch.schema.names, "keys"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema.fields)
    return vectors.mapInArrow(hashed, f"{fields}, keys array<long>")


def reached(near: np.ndarray) -> np.ndarray:
    """The first vector that links in ``near``, a symmetric matrix with a true diagonal, lead to from each."""
    low = np.arange(len(near))
    while True:
        further = np.where(near, low[None, :], len(near)).min(axis=1)
        further = further[further]
        if (further == low).all():
            return low
        low = further


def compare_some(rows: pa.Table, units: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """For the vectors of one comparison, the links that count here and the first vector that each is connected with."""
    own = rows["own"].to_numpy()
    near = units @ units.T >= similarity
    counted = near.copy()
    if rows["x"][0].as_py() != rows["y"][0].as_py():
        counted &= own[:, None] != own[None, :]  # pairs inside a block have a comparison of their own
    np.fill_diagonal(counted, False)
    np.fill_diagonal(near, True)
    if counted.any():
        keys = rows["keys"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
        for earlier in range(rows["number"][0].as_py()):
            counted &= keys[:, earlier, None] != keys[None, :, earlier]
    return counted @ rows["copies"].to_numpy(), reached(near)


def compare_many(rows: pa.Table, kind: np.dtype, similarity: float) -> pa.Table:
    """Make all comparisons in ``rows``, told apart by ``number``, ``key``, ``x`` and ``y``."""
    by = ["number", "key", "x", "y"]
    rows = rows.sort_by([(c, "ascending") for c in by]).combine_chunks()
    names = np.stack([rows[c].to_numpy() for c in by])
    starts = np.flatnonzero(np.concatenate(([True], (names[:, 1:] != names[:, :-1]).any(axis=0))))
    sizes = np.diff(starts, append=len(rows))
    links, low = np.zeros(len(rows), np.int64), np.arange(len(rows))
    units = unit_vectors(rows["data"].combine_chunks(), kind)
    # Most keys are shared by two vectors that aren't near: those are compared at once.
    a = starts[sizes == 2]
    apart = np.einsum("ij,ij->i", units[a], units[a + 1]) < similarity - 1e-9
    done = set(a[apart].tolist())
    for start, size in zip(starts.tolist(), sizes.tolist()):
        if size > 1 and start not in done:
            links[start : start + size], first = compare_some(rows.slice(start, size), units[start : start + size], similarity)
            low[start : start + size] = start + first
    some = np.flatnonzero((links > 0) | (low != np.arange(len(low))))
    return pa.table({"digest": rows["digest"].take(pa.array(some)), "links": pa.array(links[some]), "first": rows["digest"].take(pa.array(low[some]))})


def compare(vectors: DataFrame, kind: np.dtype, similarity: float, block: int) -> DataFrame:
    """Compare vectors that share a key: ``digest``, ``links`` and ``first``, the digest of a vector that it's connected with.

    A pair that shares keys of several tables counts in the first of them. Vectors
    of a key shared by more than ``block`` are dealt into blocks, and each pair of
    blocks is one comparison. A task makes comparisons of about ``TASK`` vectors.
    """
    shared = vectors.select("digest", F.octet_length("data").alias("size"), F.posexplode("keys").alias("number", "key"))
    crowded = shared.groupBy("number", "key", "size").agg(F.count("*").alias("n")).filter("n > 1")
    members = shared.join(materialise(crowded, "shared-keys"), ["number", "key", "size"])
    blocks = F.ceil(F.col("n") / block)
    members = members.withColumn("own", F.pmod(F.xxhash64("digest"), blocks)).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    members = materialise(members.select("number", "key", "size", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "own", "digest"), "shared-by")
    tasks = math.ceil(members.count() / TASK) or 1
    found = members.withColumn("task", F.pmod(F.xxhash64("key", "x", "y"), F.lit(tasks))).join(vectors.select("digest", "data", "copies", "keys"), "digest")
    return found.groupBy("size", "task").applyInArrow(lambda rows: compare_many(rows, kind, similarity), "digest binary, links long, first binary")


def near_vectors(vectors: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL, block: int = BLOCK) -> DataFrame:
    """Link vectors of equal ``label`` whose cosine is at least ``similarity``.

    Returns for every row ``vec_id``, ``n_links`` (other rows linked with it directly),
    ``component_id`` (the smallest id that links lead to) and ``kept``, whether
    that is its own. No link is below ``similarity``; of those just at it, ``recall``
    is the expected share found, and equal vectors are always linked. Vectors
    that are null, empty or zero or have a component that is null or not finite, vectors
    without a label and vectors of another size are linked with nothing. Repeated rows
    link with each other; a null id is never the smallest unless no other is there.
    Other columns aren't read, and an empty table gives no rows.
    """
    kind = np.dtype(np.float32 if vectors.schema["embedding"].dataType.elementType.simpleString() == "float" else np.float64)
    rows = materialise(as_bytes(vectors, kind), "vectors")
    # Equal vectors meet here: one stands for all, with their number.
    distinct = rows.filter("digest IS NOT NULL").groupBy("digest").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("data").alias("data")
    )
    distinct = materialise(distinct, "distinct-vectors")
    largest = distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    keyed = materialise(with_keys(distinct, kind, *plan(largest, similarity, recall)), "vector-keys")
    compared = materialise(compare(keyed, kind, similarity, block), "compared-vectors")
    links = compared.groupBy("digest").agg(F.sum("links").alias("links"))
    # Nodes are ordered by id, so the smallest of a component has its smallest id.
    node = distinct.select("digest", F.struct(F.col("first_id").isNull().alias("none"), F.col("first_id").alias("id"), "digest").alias("node"))
    ends = compared.filter("digest <> first").select("digest", "first").distinct()
    ends = ends.join(node.withColumnRenamed("node", "a"), "digest").join(node.select(F.col("digest").alias("first"), F.col("node").alias("b")), "first")
    groups = components(ends.select("a", "b")).select(F.col("node.digest").alias("digest"), F.col("component.id").alias("component"))
    about = distinct.select("digest", "first_id", "copies").join(links, "digest", "left").join(groups, "digest", "left")
    about = about.select("digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "first_id").alias("component"))
    result = rows.select("vec_id", "digest").join(materialise(about, "vector-groups"), "digest", "left")
    component = F.when(F.col("digest").isNull(), F.col("vec_id")).otherwise(F.col("component"))
    return result.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))
