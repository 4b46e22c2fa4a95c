"""The three windowed metrics: page popularity, request latency, suspicious traffic.

Windows are tumbling, epoch-aligned ``[start, end)`` and labelled by their
end unless stated otherwise; empty windows emit nothing. Each function takes
batch or streaming access records. On a stream the event time carries a
watermark (30 s of disorder by default) and results are emitted in append
mode once a window closes; in batch the watermark is ignored.

Skew note: global windows (latency, malicious) and section windows have few
groups, so the partial aggregation before the shuffle absorbs any hot key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.text import section
from loglens.functions.times import event_time, utc_date

WINDOW = "15 seconds"
DELAY = "30 seconds"


def with_event_time(df: DataFrame, ms_col: str = "timestamp", delay: str | None = DELAY, name: str = "event_time") -> DataFrame:
    """Use an epoch-ms column as event time, allowing ``delay`` of disorder."""
    out = df.withColumn(name, event_time(ms_col))
    return out.withWatermark(name, delay) if delay else out


def with_section(df: DataFrame, path_col: str = "path") -> DataFrame:
    """Add ``section``, the top-level site section of the request path."""
    return df.withColumn("section", section(path_col))


def _label(win: Column, label: str) -> tuple[Column, Column]:
    ts = win.getField("end") if label == "end" else win.getField("start")
    return ts, utc_date(ts)


def popular_pages(access: DataFrame, size: str = WINDOW, delay: str | None = DELAY) -> DataFrame:
    """Requests per site section and window: (path = section, timestamp = window end, value)."""
    timed = with_event_time(
        with_section(access.filter(F.col("timestamp").isNotNull()).select("timestamp", "path")), delay=delay
    )
    counts = timed.groupBy(F.window("event_time", size).alias("w"), "section").agg(F.count(F.lit(1)).alias("value"))
    return counts.select(
        F.col("section").alias("path"), F.col("w.end").alias("timestamp"), "value"
    )


def malicious_counts(
    flagged: DataFrame, size: str = WINDOW, delay: str | None = DELAY, by_section: bool = False
) -> DataFrame:
    """Requests and flagged requests per window (optionally per section).

    ``value`` counts every request in the window, flagged or not, which is
    what the stored metric holds; ``flagged`` counts requests whose
    ``malicious`` flag is 1 (a null flag is not flagged).
    """
    base = flagged.filter(F.col("timestamp").isNotNull())
    if by_section:
        base = with_section(base)
    timed = with_event_time(base, delay=delay)
    keys = [F.window("event_time", size).alias("w")] + (["section"] if by_section else [])
    agg = timed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("value"),
        F.sum(F.when(F.col("malicious") == 1, 1).otherwise(0)).cast("bigint").alias("flagged"),
    )
    ts, date = _label(F.col("w"), "end")
    if by_section:
        return agg.select(F.col("section").alias("path"), ts.alias("timestamp"), "value", "flagged")
    return agg.select(date.alias("date"), ts.alias("timestamp"), "value", "flagged")


def malicious_incidents(flagged: DataFrame, gap: str = "5 minutes", delay: str | None = DELAY) -> DataFrame:
    """When each address was behind malicious requests: runs of rows flagged 1 whose neighbours lie at most ``gap`` apart.

    Returns ``ip``, ``first_seen``, ``last_seen``, ``requests`` and the run's ``sections`` in order.
    Rows without an address or time are left out. On a stream an incident appears
    once it has ended, that is when the watermark has left it by more than the gap.
    """
    rows = with_event_time(flagged.filter("ip IS NOT NULL AND timestamp IS NOT NULL").select("ip", "timestamp", "path", "malicious"), delay=delay)
    rows = with_section(rows.filter("malicious = 1"))
    # Times have whole milliseconds, so half a millisecond more takes in neighbours exactly ``gap`` apart and no others.
    session = F.session_window("event_time", f"{gap} 500 microseconds")
    runs = rows.groupBy(session.alias("session"), "ip").agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count("*").alias("requests"), F.array_sort(F.collect_set("section")).alias("sections")
    )
    return runs.select("ip", F.timestamp_millis("first").alias("first_seen"), F.timestamp_millis("last").alias("last_seen"), "requests", "sections")


def request_latency(access: DataFrame, client: DataFrame) -> DataFrame:
    """Every (access, client) pair of the same request id with its latency.

    Inner equi-join on a non-null, exactly equal ``user``: unmatched rows
    vanish and a request id on m access and n client rows gives m*n pairs.
    latency = client time minus server time (negative values kept). There is
    no time bound; Adaptive Query Execution splits a skewed request id.
    """
    a = access.filter(F.col("user").isNotNull()).select("user", F.col("timestamp").alias("timestamp_server"))
    c = client.filter(F.col("user").isNotNull()).select("user", F.col("timestamp").alias("timestamp_client"))
    return a.join(c, "user", "inner").select(
        "user", "timestamp_server", (F.col("timestamp_client") - F.col("timestamp_server")).alias("latency")
    )


def _time_summary(records: DataFrame, prefix: str, *keys: str) -> DataFrame:
    """Per request id and ``keys``: least, greatest and exact sum of the times, their number and the rows."""
    ts = F.col("timestamp")
    return records.filter(F.col("user").isNotNull()).groupBy("user", *keys).agg(
        F.min(ts).alias(prefix + "min"),
        F.max(ts).alias(prefix + "max"),
        F.sum(ts.cast("decimal(38,0)")).alias(prefix + "sum"),
        F.count(ts).alias(prefix + "n"),
        F.count(F.lit(1)).alias(prefix + "rows"),
    )


def latency_stats(
    access: DataFrame,
    client: DataFrame,
    size: str = WINDOW,
    label: str = "end",
    server_minus_client: bool = False,
    integer_avg: bool = False,
    by_section: bool = False,
) -> DataFrame:
    """Min, max and mean latency per window of server time (batch).

    Equivalent to aggregating every pair of :func:`request_latency` with a
    non-null server time, without forming the pairs: both logs are first reduced to
    one row per request id (and window), so an id that many rows share, such as
    ``-``, is joined once per window. For m server times A and n client times C, the
    latencies have min ``min(C) - max(A)``, max ``max(C) - min(A)`` and sum
    ``m * sum(C) - n * sum(A)``. Sums are exact decimals.

    ``label`` is 'end' or 'start' (the prototype variant), which also picks
    the date; ``server_minus_client`` flips the sign; ``integer_avg`` gives
    the mean as a BIGINT truncated toward zero; ``by_section`` adds a
    ``path`` key and a ``pairs`` count.
    """
    sections = ["section"] if by_section else []
    a = access.filter(F.col("timestamp").isNotNull())
    if by_section:
        a = with_section(a)
    a = a.select("user", "timestamp", F.window(event_time("timestamp"), size).alias("w"), *sections)
    j = _time_summary(a, "a_", "w", *sections).join(_time_summary(client, "c_"), "user")
    lo, hi = F.col("c_min") - F.col("a_max"), F.col("c_max") - F.col("a_min")
    exact = lambda n, total: F.col(n).cast("decimal(19,0)") * F.col(total)
    # Without a client time there is no sum, and no latency.
    total = F.coalesce(exact("a_n", "c_sum") - exact("c_n", "a_sum"), F.lit(0)).cast("decimal(38,0)")
    if server_minus_client:
        lo, hi, total = -hi, -lo, -total
    agg = j.groupBy("w", *sections).agg(
        F.min(lo).alias("min"),
        F.max(hi).alias("max"),
        F.sum(total).alias("total"),
        F.sum(F.col("a_n") * F.col("c_n")).alias("n"),
        F.sum(F.col("a_rows") * F.col("c_rows")).alias("pairs"),
    )
    if integer_avg:
        avg = F.when(F.col("n") > 0, F.expr("total div n")).cast("bigint")
    else:
        avg = F.when(F.col("n") > 0, F.col("total").cast("double") / F.col("n").cast("double"))
    ts, date = _label(F.col("w"), label)
    if by_section:
        return agg.select(
            F.col("section").alias("path"), ts.alias("timestamp"), "min", "max", avg.alias("avg"), F.col("pairs").cast("bigint").alias("pairs")
        )
    return agg.select(date.alias("date"), ts.alias("timestamp"), "min", "max", avg.alias("avg"))


def latency_pairs(access: DataFrame, client: DataFrame, delay: str = DELAY, max_gap: str | None = "60 seconds") -> DataFrame:
    """``server_time`` and ``latency`` of every pair of records with the same request id, from two streams.

    Both inputs carry a watermark. With ``max_gap`` a pair needs the client
    time within ``max_gap`` of the server time (both ends inclusive), which
    lets the join expire its state; ``max_gap=None`` keeps state for ever,
    as an unbounded join must. Works on batch input too.
    """
    a = with_event_time(
        access.filter(F.col("user").isNotNull() & F.col("timestamp").isNotNull()).select(
            F.col("user").alias("a_user"), F.col("timestamp").alias("timestamp_server")
        ),
        "timestamp_server",
        delay,
        "server_time",
    )
    c = with_event_time(
        client.filter(F.col("user").isNotNull() & F.col("timestamp").isNotNull()).select(
            F.col("user").alias("c_user"), F.col("timestamp").alias("timestamp_client")
        ),
        "timestamp_client",
        delay,
        "client_time",
    )
    cond = F.col("a_user") == F.col("c_user")
    if max_gap:
        gap = F.expr(f"INTERVAL {max_gap}")
        cond = cond & F.col("client_time").between(F.col("server_time") - gap, F.col("server_time") + gap)
    return a.join(c, cond, "inner").select("server_time", (F.col("timestamp_client") - F.col("timestamp_server")).alias("latency"))


def pair_latency_stats(pairs: DataFrame, size: str = WINDOW) -> DataFrame:
    """Min, max and mean latency per window of the pairs' server time."""
    agg = pairs.groupBy(F.window("server_time", size).alias("w")).agg(
        F.min("latency").alias("min"), F.max("latency").alias("max"), F.avg("latency").alias("avg")
    )
    ts, date = _label(F.col("w"), "end")
    return agg.select(date.alias("date"), ts.alias("timestamp"), "min", "max", "avg")


def stream_latency_stats(
    access: DataFrame,
    client: DataFrame,
    size: str = WINDOW,
    delay: str = DELAY,
    max_gap: str | None = "60 seconds",
) -> DataFrame:
    """Latency statistics over two record streams, joined by :func:`latency_pairs` and then windowed.

    The window runs on the server time after the join, without a second watermark.
    """
    return pair_latency_stats(latency_pairs(access, client, delay, max_gap), size)
