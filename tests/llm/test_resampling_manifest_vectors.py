"""Importance resampling, Merkle manifests and near vectors against plain versions. All input is made up here."""

import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from loglens.llm import embeddings, merkle, resampling

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, rank string"


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    words = ["Alpha", "beta", "GAMMA", "délta", "日本", "x9", "_", "--", "the", "of"]
    texts = [None, "", " .,; ", "one", "One one ONE", "a\x00b", "ß" * 5, " ".join(rng.choice(words) for _ in range(30_000))]
    texts += [" ".join(rng.choice(words) for _ in range(rng.randrange(60))) for _ in range(700)]
    # One source holds most rows, one has a single row, and some have none of the others' letters.
    source = lambda i: None if i % 11 == 0 else "ünï" if i == 5 else "" if i % 13 == 0 else "Zed" if i % 7 == 0 else "big"
    return [(i * 3 - 500, t, "en" if i % 4 else None, source(i), len(t) if t else None, "clash", "clash") for i, t in enumerate(texts)]


def test_resampling_equals_a_plain_count(spark, rows):
    target = ["Alpha beta the of x9", None, "délta délta 日本", "unseen words here"]

    def runs(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))
        return len(words), [zlib.crc32(x.encode()) % 10_000 for x in [*words, *map(" ".join, zip(words, words[1:]))]]

    s = collections.Counter(b for r in rows for b in runs(r[1])[1])
    t = collections.Counter(b for text in target for b in runs(text)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    expected, long_enough = {}, []
    for r in rows:
        n, found = runs(r[1])
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{r[0]}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected[r[0]] = [len(found), weight, score, None]
        if n >= 20:
            long_enough.append((-score, r[0]))
    for rank, (_, i) in enumerate(sorted(long_enough)[: 25 * len(long_enough) // 100]):
        expected[i][3] = rank + 1
    found = resampling.resample(spark.createDataFrame(rows, SCHEMA).repartition(5), spark.createDataFrame([(x,) for x in target], "text string")).collect()
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in found} == expected


def test_longer_runs_of_words(spark):
    import pyarrow as pa

    found = resampling.features(pa.array(["a b c a b", None, "a b c"]), 3, 10_000)
    spelt = [["a", "b", "c", "a", "b", "a", "b", "c"], ["a b", "b c", "c a", "a b", "a b", "b c"], ["a b c", "b c a", "c a b", "a b c"]]
    assert [b.tolist() for b, _ in found] == [[zlib.crc32(x.encode()) % 10_000 for x in run] for run in spelt]
    assert [o.tolist() for _, o in found] == [[0] * 5 + [2] * 3, [0] * 4 + [2] * 2, [0] * 3 + [2]]


def test_part_of_a_batch(spark):
    import pyarrow as pa

    texts = ["Some Words first", "Then A b", "", "É x9 THE the"]
    part, whole = (resampling.features(x, 2, 10_000) for x in (pa.array(texts).slice(1), pa.array(texts[1:])))
    assert [[x.tolist() for x in run] for run in part] == [[x.tolist() for x in run] for run in whole]
    assert part[0][0].tolist() == [zlib.crc32(x.encode()) % 10_000 for x in ["then", "a", "b", "É", "x9", "the", "the"]]
    # Together these texts are longer than what is counted at once.
    sizes = [resampling.BATCH_BYTES // 8 + i for i in range(6)]
    docs = spark.createDataFrame([(i, "Ab " * n) for i, n in enumerate(sizes)], "doc_id long, text string").coalesce(1)
    found = resampling.resample(docs, spark.createDataFrame([("AB ab",)], "text string")).collect()
    # All features lie in two buckets, those of "ab" and "ab ab".
    s, t = (sum(sizes), sum(sizes) - len(sizes)), (2, 1)
    gain = [math.floor(1000 * math.log((b + 1) * (sum(s) + 10_000) / ((a + 1) * (sum(t) + 10_000)))) for a, b in zip(s, t)]
    assert {r.doc_id: (r.n_features, r.weight) for r in found} == {i: (2 * n - 1, (gain[0] * n + gain[1] * (n - 1)) // (2 * n - 1)) for i, n in enumerate(sizes)}


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """Root, and for each node its siblings before and after it, level by level."""
    path, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 16] for i in range(0, len(nodes), 16)]
        for leaf, k in enumerate(at):
            path[leaf].append(("".join(runs[k // 16][: k % 16]), "".join(runs[k // 16][k % 16 + 1 :])))
        nodes, at = [sha(*run) for run in runs], [k // 16 for k in at]
    return nodes[0], path


@pytest.mark.parametrize("digits", [1, 2, 3])
def test_manifest_equals_a_plain_tree(spark, rows, digits, monkeypatch):
    monkeypatch.setattr(merkle, "DIGITS", digits)
    monkeypatch.setattr(merkle, "BLOCK", 16**digits)
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = collections.defaultdict(list)
    for i, text, lang, source, n, *_ in rows:
        groups[source].append((i, sha(*map(field, (i, source, lang, n, text)))))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([leaf for _, leaf in sorted(groups[s])]) for s in order}
    root, tops = plain_tree([trees[s][0] for s in order])
    expected = {i: (leaf, trees[s][0], root, path + top) for s, top in zip(order, tops) for (i, leaf), path in zip(sorted(groups[s]), trees[s][1])}
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    proofs = merkle.manifest(docs, columns, keep={"path_": F.col("rank"), "false": F.lit("0" * 64)})
    found = proofs.withColumn("again", merkle.folded(F.col("leaf"), F.col("path"))).withColumn("other", merkle.folded(F.col("false"), F.col("path"))).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.leaf, r.subroot, r.root, [tuple(x) for x in r.path]) == expected[r.doc_id]
        assert r.again == r.root != r.other and r.path_ == "clash"


def test_one_document_is_its_own_root(spark):
    row = merkle.manifest(spark.createDataFrame([(None, None)], "doc_id long, source string"), ["doc_id"]).first()
    assert (row.leaf, row.subroot, row.root, row.path) == (sha("-"), sha("-"), sha("-"), [])


@pytest.mark.parametrize("block", [embeddings.BLOCK, 7])
def test_near_vectors_equal_all_pairs(spark, block):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 24))
    vectors = [c + rng.normal(size=24) * noise for c in centres for noise in (0, 0.03, 0.1, 0.15, 0.2)] + [centres[0] + rng.normal(size=24) * 0.05 for _ in range(40)]
    rows = [(i, v.astype(np.float32).tolist(), i % 3 if i < 200 else 1) for i, v in enumerate(vectors)]
    rows += [(300 + i, (np.float32(2) * np.float32(rows[i][1])).tolist(), rows[i][2]) for i in range(10)] + [(400 + i, *rows[i][1:]) for i in range(10)]
    bad = [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] + [1.0] * 23, [float("inf")] + [1.0] * 23, [1.0, 2.0]]
    rows += [(500 + i, v, 1) for i, v in enumerate(bad)] + [(600, rows[0][1], None), (601, rows[0][1], None)]
    ids = [r[0] for r in rows]
    links = {i: set() for i in ids}
    good = [(i, np.array(v, float) / np.linalg.norm(np.array(v, float)), label) for i, v, label in rows if i < 500]
    for i, v, label in good:
        links[i] = {j for j, w, other in good if j != i and label == other and v @ w >= 0.93}
    low = {i: i for i in ids}
    for _ in ids:
        for i in ids:
            low[i] = min([low[i], *(low[j] for j in links[i])])
    frame = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<float>, label int, digest string").repartition(4)
    found = {r.vec_id: r for r in embeddings.near_vectors(frame, recall=0.9999, block=block).collect()}
    assert {i: (r.n_links, r.component_id, r.kept) for i, r in found.items()} == {i: (len(links[i]), low[i], low[i] == i) for i in ids}


def test_planned_recall_is_reached(spark):
    # Pairs exactly at the similarity, the hardest to find.
    rng = np.random.default_rng(6)
    rows = []
    for i in range(1_500):
        a, b = np.linalg.qr(rng.normal(size=(32, 2)))[0].T
        rows += [(2 * i, a.tolist(), 0), (2 * i + 1, (0.9301 * a + math.sqrt(1 - 0.9301**2) * b).tolist(), 0)]
    found = embeddings.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert found.filter("n_links > 0").count() >= 0.95 * len(rows)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert resampling.resample(none, none).count() == merkle.manifest(none, ["text"]).count() == embeddings.near_vectors(vectors).count() == 0
