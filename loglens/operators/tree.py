"""Decision-tree scoring from a node table.

A tree is a table with one row per node (``node_id``, ``parent_id``,
``position`` among siblings, ``field``, ``operator`` and ``threshold`` of the
node's predicate, and class counts). Scoring turns it into a few flat arrays that
go along with the plan, and every request walks through them from the root to its
leaf, inside the JVM and without a join. The arrays take about 20 bytes a node,
and a request as many steps as the longest path has tests.

Semantics: from the root, children are tried in position order and the
first child whose predicate holds is entered ('true' always holds,
'lessOrEqual' holds when the feature is at most the threshold). A predicate
on a null feature gives a null probability, with no fall-through. At a leaf
the probability is count_1 / (count_0 + count_1). Features are rounded to
32-bit floats before comparing, since the model declares float inputs.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.text import pack_prefix

TREE_FEATURES = ["timestamp", "method", "httpCode", "userAgent"]


def tree_feature_columns(width: int = 3, as_float: bool = True) -> dict[str, Column]:
    """Model inputs from access columns: strings packed from ``width`` bytes."""
    raw = {
        "timestamp": F.col("timestamp"),
        "method": pack_prefix("method", width),
        "httpCode": F.col("httpCode"),
        "userAgent": pack_prefix("userAgent", width),
    }
    if as_float:
        return {k: v.cast("float") for k, v in raw.items()}
    return raw


#: Where a walk ends: without a probability, or (from here downwards) at a leaf.
NOWHERE, LEAF = -1, -2


def flatten_tree(rows: list, fields: list[str]) -> tuple[dict[str, list], int, int]:
    """The tests of a tree as arrays, the place of the first one, and the number of tests on the longest path.

    Test ``i`` compares the value of ``field[i]`` with ``threshold[i]`` and leads to
    the test ``yes[i]`` or ``no[i]``, to leaf ``n`` (``LEAF - n``) or to ``NOWHERE``.
    Node 0 is the root; nodes that it doesn't reach are ignored.
    """
    children: dict = {}
    for r in rows:
        if r["parent_id"] is not None:
            children.setdefault(r["parent_id"], []).append(r)
    root = next((r for r in rows if r["node_id"] == 0), None)
    if root is None:
        raise ValueError("a tree needs a root, node 0")
    out: dict[str, list] = {"field": [], "threshold": [], "yes": [], "no": [], "leaf": []}
    waiting, entered, start = [(root, None)], set(), NOWHERE
    # Nodes are entered before their children, so every test leads to later ones.
    for node, test in waiting:
        if node["node_id"] in entered:
            raise ValueError("the parent links of the tree form a cycle")
        entered.add(node["node_id"])
        kids = sorted(children.get(node["node_id"], []), key=lambda k: (k["position"] is None, k["position"]))
        place = len(out["field"])
        if not kids:
            total = (node["count_0"] or 0) + (node["count_1"] or 0)
            place = LEAF - len(out["leaf"]) if total else NOWHERE
            if total:
                out["leaf"].append((node["count_1"] or 0) / total)
        for k in kids:
            always = k["operator"] == "true"
            if not always and (k["operator"] is None or k["operator"] == "lessOrEqual" and (k["field"] is None or k["threshold"] is None)):
                # The test can't be made, so neither it nor what follows it can be chosen.
                if k is kids[0]:
                    place = NOWHERE
                break
            if not always and k["operator"] != "lessOrEqual":
                raise ValueError(f"unsupported tree predicate {k['operator']!r}")
            if not always and k["field"] not in fields:
                raise ValueError(f"unknown tree feature {k['field']!r}")
            if k is not kids[0]:
                out["no"][-1] = len(out["field"])
            waiting.append((k, len(out["field"])))
            # A test that always holds compares the constant after the features.
            out["field"].append(len(fields) if always else fields.index(k["field"]))
            out["threshold"].append(0.0 if always else k["threshold"])
            out["yes"].append(NOWHERE)
            out["no"].append(NOWHERE)
            if always:
                break
        if test is None:
            start = place
        else:
            out["yes"][test] = place
    # A test that always holds costs no step: what leads to it leads on to where it does.
    longest, onward = [0] * (len(out["field"]) + 1), list(range(len(out["field"])))
    follow = lambda place: onward[place] if place >= 0 else place
    for i in reversed(range(len(out["field"]))):
        out["yes"][i], out["no"][i] = follow(out["yes"][i]), follow(out["no"][i])
        if out["field"][i] == len(fields):
            onward[i] = out["yes"][i]
        longest[i] = 1 + max(longest[max(out[way][i], -1)] for way in ("yes", "no"))
    start = follow(start)
    return out, start, longest[max(start, -1)]


def walk_tree(rows: list, features: list[str], values: Column) -> Column:
    """The probability of class 1, for the array ``values`` of the features' values and a zero."""
    tree, start, longest = flatten_tree(rows, features)
    kinds = {"threshold": "double", "leaf": "double"}
    # Texts that the optimizer reads once into literals.
    table = {k: F.from_json(F.lit(json.dumps(v)), f"array<{kinds.get(k, 'int')}>") for k, v in tree.items()}

    def step(at: Column, _: Column) -> Column:
        value = values[table["field"][at]]
        chosen = F.when(value.isNull(), NOWHERE).when(value <= table["threshold"][at], table["yes"][at]).otherwise(table["no"][at])
        return F.when(at < 0, at).otherwise(chosen)

    end = F.aggregate(F.array_repeat(F.lit(0), longest), F.lit(start), step)
    return F.when(end <= LEAF, table["leaf"][LEAF - end])


def score_tree(df: DataFrame, nodes: DataFrame, width: int = 3) -> DataFrame:
    """``df`` plus ``probability``, P(malicious) from the tree in ``nodes``."""
    features = tree_feature_columns(width)
    values = F.array(*features.values(), F.lit(0).cast("float"))
    staged = df.select("*", values.alias("_features"))
    rows = nodes.select("node_id", "parent_id", "position", "field", "operator", "threshold", "count_0", "count_1").collect()
    return staged.select(*df.columns, walk_tree(rows, list(features), F.col("_features")).alias("probability"))


def flag_from_probability(probability: str | Column = "probability", threshold: float = 0.5) -> Column:
    """1 when the probability is strictly above ``threshold``, 0 otherwise, null if null."""
    p = F.col(probability) if isinstance(probability, str) else probability
    return F.when(p.isNull(), F.lit(None).cast("int")).when(p > F.lit(threshold), 1).otherwise(0).cast("int")


def flag_malicious(df: DataFrame, nodes: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``df`` plus ``malicious``: the tree's flag for each request."""
    scored = score_tree(df, nodes)
    return scored.select(*df.columns, flag_from_probability("probability", threshold).alias("malicious"))


def tree_leaf_rules(nodes: DataFrame, checkpoint: bool = True, max_rounds: int = 64) -> DataFrame:
    """One rule per leaf: the conditions on its path from the root.

    Entering a 'lessOrEqual' child adds (field, threshold, le=true); entering
    a 'true' child adds (field, threshold, le=false) for each earlier sibling,
    i.e. the tests that failed. Paths are assembled by pointer jumping: every
    node keeps a pointer to an ancestor and the conditions from that ancestor
    down to itself; each round a self-join replaces the pointer by the
    ancestor's own pointer and prepends the ancestor's conditions. Paths of
    depth d are complete after about log2(d) rounds, each checkpointed so
    the plan stays small.
    """
    n = nodes.select("node_id", "parent_id", "position", "field", "operator", "threshold", "count_0", "count_1")
    kids = n.filter(F.col("parent_id").isNotNull())
    sibs = kids.groupBy("parent_id").agg(
        F.sort_array(F.collect_list(F.struct("position", "field", "threshold"))).alias("sibs")
    )
    step = F.when(
        F.col("operator") == "lessOrEqual",
        F.array(F.struct(F.col("field"), F.col("threshold"), F.lit(True).alias("le"))),
    ).otherwise(
        F.transform(
            F.filter(F.col("sibs"), lambda x: x["position"] < F.col("position")),
            lambda x: F.struct(x["field"].alias("field"), x["threshold"].alias("threshold"), F.lit(False).alias("le")),
        )
    )
    empty = F.array().cast("array<struct<field:string,threshold:double,le:boolean>>")
    state = n.join(sibs, "parent_id", "left").select(
        "node_id",
        F.col("parent_id").alias("anc"),
        F.when(F.col("parent_id").isNull(), 0).otherwise(1).alias("depth"),
        F.when(F.col("parent_id").isNull(), empty).otherwise(step).alias("conds"),
    )
    for _ in range(max_rounds):
        if checkpoint:
            state = state.checkpoint(eager=True)
        if state.filter(F.col("anc").isNotNull()).isEmpty():
            break
        up = state.select(
            F.col("node_id").alias("_up"), F.col("anc").alias("_up_anc"),
            F.col("depth").alias("_up_depth"), F.col("conds").alias("_up_conds"),
        )
        j = state.join(up, F.col("anc") == F.col("_up"), "left")
        moved = F.col("anc").isNotNull()
        state = j.select(
            "node_id",
            F.when(moved, F.col("_up_anc")).alias("anc"),
            F.when(moved, F.col("depth") + F.col("_up_depth")).otherwise(F.col("depth")).alias("depth"),
            F.when(moved, F.concat("_up_conds", "conds")).otherwise(F.col("conds")).alias("conds"),
        )
    else:
        raise ValueError("tree paths did not resolve: the parent links form a cycle or are too deep")
    leaves = n.join(kids.select(F.col("parent_id").alias("node_id")).distinct(), "node_id", "left_anti")
    total = F.col("count_0") + F.col("count_1")
    prob = F.when(total > 0, F.col("count_1").cast("double") / total.cast("double"))
    return leaves.join(state, "node_id").select(
        F.col("node_id").alias("leaf_id"),
        F.col("depth").cast("int").alias("depth"),
        F.col("conds").alias("conditions"),
        prob.alias("probability"),
        F.when(prob > 0.5, 1).otherwise(0).cast("int").alias("flag"),
    )
