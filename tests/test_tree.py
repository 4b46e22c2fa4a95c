"""Tree scoring from a node table, against a hand-written CASE and by its laws."""

from pyspark.sql import functions as F

from loglens.operators.tree import flag_malicious, score_tree, tree_leaf_rules
from loglens.schemas import ACCESS, TREE_NODE
from loglens.sources.tables import read_table

# A small tree in node-table form: status first, then agent and method, then time.
SMALL_TREE = [
    (0, None, 1, None, "true", None, 110, 34),
    (1, 0, 1, "httpCode", "lessOrEqual", 300.5, 100, 0),
    (2, 0, 2, None, "true", None, 10, 34),
    (3, 2, 1, "userAgent", "lessOrEqual", 4974712.0, 7, 13),
    (4, 2, 2, None, "true", None, 3, 21),
    (5, 3, 1, "method", "lessOrEqual", 4572496.0, 5, 5),
    (6, 3, 2, None, "true", None, 2, 8),
    (7, 4, 1, "timestamp", "lessOrEqual", 1586625620000.0, 3, 1),
    (8, 4, 2, None, "true", None, 0, 20),
]


def req(ts, method, code, agent):
    return (None, "u", ts, method, "/", "1.1", code, 1, "", agent)


def test_small_tree_matches_hand_written_case(spark):
    nodes = spark.createDataFrame(SMALL_TREE, TREE_NODE)
    rows = [
        req(1586625607000, "GET", 200, "Mozilla/5.0"),
        req(1586625607000, "DELETE", 404, "Curl/7.68"),
        req(1586625607000, "GET", 404, "Curl/7.68"),
        req(1586625607000, "GET", 403, "Mozilla/5.0"),
        req(1586620000000, "GET", 403, "Mozilla/5.0"),
        req(None, "GET", 403, "Mozilla/5.0"),
        req(None, "GET", 200, "Mozilla/5.0"),
        req(1586625607000, None, 404, "Curl/7.68"),
        req(None, None, None, None),
    ]
    df = spark.createDataFrame(rows, ACCESS)
    got = [r["probability"] for r in score_tree(df, nodes).collect()]
    # The smoke record's time rounds up to 1586625642496 as a 32-bit float, so it scores 1.0.
    assert got == [0.0, 0.5, 0.8, 1.0, 0.25, None, 0.0, None, None]
    flags = [r["malicious"] for r in flag_malicious(df, nodes).collect()]
    assert flags == [0, 0, 1, 1, 0, None, 0, None, None]


def test_leaf_rules_laws(spark, sf001):
    nodes = read_table(spark, sf001, "tree_nodes")
    rules = tree_leaf_rules(nodes)
    root = nodes.filter(F.col("parent_id").isNull()).first()
    leaves = rules.join(nodes.select(F.col("node_id").alias("leaf_id"), "count_0", "count_1"), "leaf_id")
    sums = leaves.agg(F.sum("count_0"), F.sum("count_1")).first()
    assert (sums[0], sums[1]) == (root["count_0"], root["count_1"])
    # A request with no null feature satisfies exactly the conditions of the leaf it is scored by.
    access = read_table(spark, sf001, "access_records").dropna(subset=["timestamp", "method", "httpCode", "userAgent"])
    sample = access.limit(300)
    scored = score_tree(sample, nodes).withColumn("rid", F.monotonically_increasing_id()).persist()
    feats = {
        "timestamp": F.col("timestamp").cast("float").cast("double"),
        "httpCode": F.col("httpCode").cast("float").cast("double"),
        "method": F.conv(F.hex(F.substring(F.encode("method", "UTF-8"), 1, 3)), 16, 10).cast("bigint").cast("float").cast("double"),
        "userAgent": F.conv(F.hex(F.substring(F.encode("userAgent", "UTF-8"), 1, 3)), 16, 10).cast("bigint").cast("float").cast("double"),
    }
    cond = rules.select("leaf_id", "probability", F.explode("conditions").alias("c"))
    rows = scored.select("rid", F.col("probability").alias("p"), *[v.alias("f_" + k) for k, v in feats.items()])
    value = F.coalesce(*[F.when(F.col("c.field") == k, F.col("f_" + k)) for k in feats])
    ok = F.when(F.col("c.le"), value <= F.col("c.threshold")).otherwise(value > F.col("c.threshold"))
    joined = rows.join(F.broadcast(cond), how="inner", on=F.lit(True)).withColumn("ok", ok)
    per_leaf = joined.groupBy("rid", "leaf_id", "p", "probability").agg(F.min(F.col("ok").cast("int")).alias("all_ok"))
    hits = per_leaf.filter(F.col("all_ok") == 1)
    assert hits.groupBy("rid").count().filter(F.col("count") != 1).count() == 0
    assert hits.filter(~F.col("p").eqNullSafe(F.col("probability"))).count() == 0


def chain(length):
    """A tree that tests one status after the other, down to ``length`` tests in a row."""
    nodes = [(0, None, 1, None, "true", None, 1, 1)]
    for i in range(length):
        parent = 2 * i
        nodes += [(2 * i + 1, parent, 1, "httpCode", "lessOrEqual", float(i), i, 1), (2 * i + 2, parent, 2, None, "true", None, 1, 0)]
    return nodes


def test_a_chain_of_many_tests(spark):
    nodes = spark.createDataFrame(chain(1200), TREE_NODE)
    df = spark.createDataFrame([req(1, "GET", i % 1300, "a") for i in range(2_600)], ACCESS)
    for r in score_tree(df, nodes).select("httpCode", "probability").collect():
        assert r["probability"] == (1 / (r["httpCode"] + 1) if r["httpCode"] < 1200 else 0.0)


def plain_walk(nodes, features):
    """The probability by following the node table, child by child."""
    at = nodes[0]
    while True:
        kids = sorted((n for n in nodes.values() if n["parent_id"] == at["node_id"]), key=lambda n: n["position"])
        if not kids:
            return at["count_1"] / (at["count_0"] + at["count_1"])
        for kid in kids:
            value = features.get(kid["field"])
            if kid["operator"] == "lessOrEqual" and value is None:
                return None
            if kid["operator"] == "true" or value <= kid["threshold"]:
                at = kid
                break


def test_scores_equal_a_plain_walk(spark, odd):
    import numpy as np

    table = read_table(spark, odd, "tree_nodes")
    nodes = {r["node_id"]: r for r in table.collect()}
    pack = lambda s: None if s is None else int.from_bytes(s.encode()[:3], "big")
    rows = score_tree(read_table(spark, odd, "access_records"), table).select("timestamp", "method", "httpCode", "userAgent", "probability").distinct().limit(3_000).collect()
    for r in rows:
        features = {"timestamp": r["timestamp"], "method": pack(r["method"]), "httpCode": r["httpCode"], "userAgent": pack(r["userAgent"])}
        assert r["probability"] == plain_walk(nodes, {k: None if v is None else float(np.float32(v)) for k, v in features.items()})
