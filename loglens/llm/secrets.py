"""Secrets in text: fixed patterns, plus random-looking strings.

Two character Markov models, one of random strings and one of ordinary
identifiers, are trained from labelled samples. A long word is reported when
the first model explains it better by a margin for each character. All of it
runs as DataFrame expressions.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm import identifiers
from loglens.llm.common import materialise

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
WORD = r"[A-Za-z0-9+/_=-]{16,}"
KINDS = ("assign", "access", "hex", "random")
LEAST_VALUE = 6

#: Characters of ``WORD`` lie between these codes.
FIRST, WIDTH = ord("+"), ord("z") - ord("+") + 1
LEAST_RANDOM = 20
MARGIN = 0.25

SPAN = "array<struct<start:int,rank:int,end:int,value:string>>"


def find_spans(text: Column, pattern: str, rank: int) -> Column:
    """Matches of ``pattern`` from left to right, with positions in characters (end exclusive)."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.slice(F.split(text, pattern, -1), 1, F.size(found))
    pairs = F.zip_with(between, found, lambda gap, value: F.struct(F.char_length(gap).alias("gap"), value.alias("value")))

    def add(seen: Column, x: Column) -> Column:
        start = seen["at"] + x["gap"]
        end = start + F.char_length(x["value"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), x["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(seen["spans"], F.array(span)).alias("spans"))

    nothing = F.array().cast(SPAN)
    start = F.struct(F.lit(0).alias("at"), nothing.alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(pairs, start, add, lambda seen: seen["spans"])).otherwise(nothing)


def scan(docs: DataFrame) -> DataFrame:
    """``base``, the spans of the fixed patterns in order, and ``words``, long words that touch none of them."""
    text = F.coalesce(F.col("text"), F.lit(""))
    assigned = F.filter(find_spans(text, ASSIGN, 0), lambda s: F.char_length(F.regexp_extract(s["value"], ASSIGN, 2)) >= LEAST_VALUE)
    base = F.array_sort(F.concat(assigned, find_spans(text, ACCESS, 1), find_spans(text, HEX, 2)))
    rows = docs.select("doc_id", base.alias("base"), find_spans(text, WORD, 3).alias("words"))
    apart = F.filter("words", lambda w: ~F.exists("base", lambda b: (b["start"] < w["end"]) & (w["start"] < b["end"])))
    return rows.select("doc_id", "base", apart.alias("words"))


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of every pair of neighbouring characters: random strings against identifiers.

    ``samples`` holds ``value`` and ``random``. Counts are smoothed by one.
    The model has one number for each pair, whatever the size of the sample.
    """
    code = lambda at: F.ascii(F.substr("value", at)) - FIRST
    pairs = (
        samples.filter(F.char_length("value") > 1)
        .withColumn("at", F.explode(F.sequence(F.lit(1), F.char_length("value") - 1)))
        .select("random", code(F.col("at")).alias("a"), code(F.col("at") + 1).alias("b"))
        .filter(f"a BETWEEN 0 AND {WIDTH - 1} AND b BETWEEN 0 AND {WIDTH - 1}")
        .groupBy("random", "a", "b").count().collect()
    )
    counts = {True: [1.0] * WIDTH**2, False: [1.0] * WIDTH**2}
    for p in pairs:
        counts[p["random"]][p["a"] * WIDTH + p["b"]] += p["count"]
    rows = {k: [sum(v[a * WIDTH : (a + 1) * WIDTH]) for a in range(WIDTH)] for k, v in counts.items()}
    logs = {k: [math.log(x / rows[k][i // WIDTH]) for i, x in enumerate(v)] for k, v in counts.items()}
    return [a - b for a, b in zip(logs[True], logs[False])]


def ratio(value: Column, model: list[float]) -> Column:
    """Mean log-likelihood ratio for each pair of neighbouring characters of ``value``."""
    table = F.split(F.lit(",".join(f"{x:.5f}" for x in model)), ",").cast("array<double>")
    # One pass that remembers the last character, so long words take time in proportion to their length.
    step = lambda seen, x: F.struct((seen["sum"] + F.coalesce(F.get(table, seen["last"] * WIDTH + F.ascii(x) - FIRST), F.lit(0.0))).alias("sum"), (F.ascii(x) - FIRST).alias("last"))
    start = F.struct(F.lit(0.0).alias("sum"), F.lit(None).cast("int").alias("last"))
    total = F.aggregate(F.split(value, ""), start, step, lambda seen: seen["sum"])
    return total / (F.char_length(value) - 1)


def find_secrets(docs: DataFrame, samples: DataFrame | None = None, margin: float = MARGIN) -> DataFrame:
    """Find secrets in every whole text.

    Returns ``doc_id`` and ``spans``, an array of ``kind``, ``start``, ``end``
    and ``value`` by start, then kind: ``assign`` (a value of six or more
    characters given to a password, secret, token or key), ``access`` (an
    access key id), ``hex`` and ``random`` (a word of 20 or more characters
    that the models take for random, away from the other spans). Without
    ``samples`` the models learn from :func:`identifiers.labelled`, never from
    ``docs``, so the number of keys in a corpus doesn't change what is found. Null and empty texts have no spans, repeated rows stay, other columns
    aren't read, an empty table gives no rows.
    """
    scanned = materialise(scan(docs), "secret-candidates")
    if samples is None:
        samples = docs.sparkSession.createDataFrame(identifiers.labelled(), "value string, random boolean")
    model = train(samples)
    more = F.filter("words", lambda w: (F.char_length(w["value"]) >= LEAST_RANDOM) & (ratio(w["value"], model) > margin))
    names = F.array(*map(F.lit, KINDS))
    named = F.transform(
        F.array_sort(F.concat("base", more)),
        lambda s: F.struct(F.get(names, s["rank"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value")),
    )
    return scanned.select("doc_id", named.alias("spans"))
