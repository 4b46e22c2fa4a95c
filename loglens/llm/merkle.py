"""A Merkle tree over a table: one digest for all rows, and a proof for each.

Rows are the leaves of one tree for each value of a column, and those trees'
roots are the leaves of a last one. A node joins the digests of up to 16
consecutive nodes. A leaf's rank, written in base 16, names its ancestors: grouping
the last digit away joins siblings into their parent, which holds them as nested
structs. Three digits are grouped away inside a block of 4,096 leaves, after one
shuffle. The blocks' own digests form a table thousands of times smaller,
which is rolled up the same way. Exploding the nested structs again gives each leaf
its siblings, so no document is ever joined with its proof.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import materialise
from loglens.llm.ranks import ranked

FANOUT = 16
#: Digits grouped away inside one block.
DIGITS = 3
BLOCK = FANOUT**DIGITS
PATH = "array<struct<before:string,after:string>>"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of the values in order: ``-`` for null, else the UTF-8 length, a colon and the value."""
    text = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def nest(nodes: DataFrame) -> DataFrame:
    """Roll up ``nodes`` (``tree``, ``rank``, ``size``, ``digest``, ``node``) into blocks with ``digest`` and nested ``kids``."""
    digits = [F.pmod(F.floor(F.col("rank") / FANOUT**k), F.lit(FANOUT)).cast("int").alias(f"d{k}") for k in range(DIGITS)]
    rows = nodes.select("tree", "size", F.floor(F.col("rank") / BLOCK).alias("block"), *digits, "digest", "node").repartition("tree", "block")
    for k in range(DIGITS):
        inside = "node" if k == 0 else "kids"
        kids = F.sort_array(F.collect_list(F.struct(f"d{k}", "digest", inside))).alias("kids")
        rows = rows.groupBy("tree", "size", "block", *[f"d{j}" for j in range(k + 1, DIGITS)]).agg(kids)
        # A tree's only node on a level is its root and isn't hashed again.
        joined = F.sha2(F.array_join(F.transform("kids", lambda x: x["digest"]), ""), 256)
        rows = rows.withColumn("digest", F.when(F.col("size") > FANOUT**k, joined).otherwise(F.col("kids")[0]["digest"]))
    return rows


def unnest(blocks: DataFrame) -> DataFrame:
    """Take blocks apart into their nodes, adding each one's siblings to the block's own ``path``."""
    kept = [c for c in blocks.columns if c not in ("path", "kids", "digest")]
    for k in reversed(range(DIGITS)):
        run = blocks.select(*kept, "path", F.transform("kids", lambda x: x["digest"]).alias("run"), F.posexplode("kids").alias("at", "kid"))
        siblings = F.struct(F.array_join(F.slice("run", 1, F.col("at")), "").alias("before"), F.array_join(F.slice("run", F.col("at") + 2, F.lit(FANOUT)), "").alias("after"))
        step = F.when(F.col("size") > FANOUT**k, F.array(siblings)).otherwise(F.array().cast(PATH))
        inside = F.col("kid.kids").alias("kids") if k else F.col("kid.node").alias("node")
        blocks = run.select(*kept, F.concat(step, "path").alias("path"), F.col("kid.digest").alias("digest"), inside)
    return blocks


def paths(nodes: DataFrame) -> DataFrame:
    """``tree``, ``rank``, ``top`` (the tree's root) and ``path`` to it, for nodes as :func:`nest` takes them."""
    if nodes.filter("size > 1").isEmpty():
        return nodes.select("tree", "rank", F.col("digest").alias("top"), F.array().cast(PATH).alias("path"))
    blocks = materialise(nest(nodes.withColumn("node", F.col("rank"))), "merkle-nodes")
    above = paths(heads(blocks)).withColumnRenamed("rank", "block")
    return unnest(blocks.join(above, ["tree", "block"])).select("tree", F.col("node").alias("rank"), "top", "path")


def heads(blocks: DataFrame) -> DataFrame:
    """The blocks' own digests as the nodes of a smaller table."""
    return blocks.select("tree", F.col("block").alias("rank"), F.ceil(F.col("size") / BLOCK).alias("size"), "digest")


def manifest(docs: DataFrame, columns: list[str], key: str = "doc_id", by: str = "source", keep: dict[str, Column] | None = None) -> DataFrame:
    """The leaf of every row, the roots above it and the proof that it belongs to them.

    A leaf is the :func:`leaf_digest` of ``columns``. Leaves with equal ``by`` form
    a tree in ascending order of ``key`` (null first; equal keys by leaf), and the trees'
    roots, ordered by ``by`` (null first, then bytewise), the last one. Returns
    ``key``, ``leaf``, ``subroot`` (of its tree), ``root`` and ``path``: for each level
    from the leaf to the root, the digests ``before`` and ``after`` it in its run.
    Columns named in ``keep`` are computed from the row and carried along. Repeated
    rows are leaves each, other columns aren't read, an empty table gives no rows.
    """
    keep = keep or {}
    # A prefix keeps null apart from empty text, and first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(by).cast("string")), F.lit(""))
    leaves = docs.select(tree.alias("tree"), F.col(key).alias("key"), leaf_digest(*map(F.col, columns)).alias("digest"), F.struct(F.lit(0).alias("_"), *[c.alias(n) for n, c in keep.items()]).alias("kept"))
    nodes = ranked(materialise(leaves, "leaves"), "tree", "key", "digest")
    blocks = materialise(nest(nodes.withColumn("node", F.struct("key", "kept"))), "merkle-blocks")
    above = materialise(paths(heads(blocks)).withColumnRenamed("rank", "block"), "merkle-tops")
    subroots = ranked(above.filter("block = 0").select(F.lit("").alias("all"), "tree", F.col("top").alias("digest")), "all", "tree")
    subroots = materialise(subroots.withColumnRenamed("tree", "of").withColumnRenamed("all", "tree"), "subroots")
    last = paths(subroots).select("rank", F.col("top").alias("root"), F.col("path").alias("rest"))
    above = above.join(subroots.join(last, "rank").select(F.col("of").alias("tree"), "root", "rest"), "tree")
    above = above.select("tree", "block", F.col("top").alias("subroot"), "root", F.concat("path", "rest").alias("path"))
    proofs = unnest(blocks.drop("digest").join(materialise(above, "merkle-paths"), ["tree", "block"]))
    return proofs.select(F.col("node.key").alias(key), F.col("digest").alias("leaf"), "subroot", "root", "path", *[F.col("node.kept")[n].alias(n) for n in keep])


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings in ``path``."""
    return F.aggregate(path, leaf, lambda digest, run: F.sha2(F.concat(run["before"], digest, run["after"]), 256))


def proof_text(path: Column) -> Column:
    """All siblings in ``path``, from the leaf's own to the root's, left to right."""
    return F.array_join(F.transform(path, lambda run: F.concat(run["before"], run["after"])), "")
