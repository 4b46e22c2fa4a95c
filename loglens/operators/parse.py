"""Log lines to typed tables, using column expressions only.

Two dialects exist for each log. The combined-format parsers match the whole
line against one pattern; the positional parsers strip punctuation, split on
spaces and take tokens by index. Each parser returns the accepted records
and, with :func:`parse_rejects`, the lines it could not read with a reason,
so no line is silently lost.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.text import java_split, strict_int
from loglens.functions.times import access_time, client_time
from loglens.schemas import ACCESS_COLUMNS, CLIENT_COLUMNS

# Combined access-log line: IP IDENT USER [TIME] "METHOD PATH HTTP/VERSION"
# STATUS BYTES "REFERER" "AGENT", single spaces, optional trailing CR. Only the
# referer and the agent may be empty.
ACCESS_LINE = (
    r'^([^ ]+) ([^ ]+) ([^ ]+) \[([^\]]*)\] "([^ ]+) ([^ ]+) HTTP/([^"]+)" '
    r'([^ ]+) ([^ ]+) "([^"]*)" "([^"]*)"\r?\z'
)

# Client line: DATE TIME.ms CLASS THREAD LEVEL: user=USER resource=RESOURCE.
CLIENT_LINE = (
    r"^([0-9]{2}\.[0-9]{2}\.[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}) "
    r"([^ ]+) ([^ ]+) ([^ ]+): user=([^ ]+) resource=([^ ]+?)\r?\z"
)


def route_by_tag(envelopes: DataFrame, tag: str = "access") -> DataFrame:
    """Envelopes whose tags contain ``tag`` exactly; null tags never match."""
    return envelopes.filter(F.array_contains(F.col("tags"), F.lit(tag)))


def relay_envelope(envelopes: DataFrame) -> DataFrame:
    """Envelopes under plain field names: ingest time becomes ``timestamp``."""
    return envelopes.select(
        F.col("ingest_time").alias("timestamp"), "tags", "version", "message", "path", "host"
    )


_SEP = "\u0000"


def _item(arr: Column, i: int) -> Column:
    """Element ``i`` (0-based) of a staged array, null when missing.

    ``try_element_at`` is not a field extraction, so the optimizer keeps the
    staged array as one computed column instead of inlining it into every
    element read.
    """
    return F.try_element_at(arr, F.lit(i + 1))


def _groups(message: Column, pattern: str, count: int, name: str) -> tuple[dict, dict, Column]:
    """All capture groups of ``pattern`` from one regex pass, staged as column ``name``.

    The groups are rewritten into one string joined by NUL characters and
    split again, so each line is matched once rather than once per group; a
    line that does not match stays whole and splits into one piece. A line
    that itself holds a NUL falls back to one extraction per group.
    """
    template = _SEP.join(f"${i}" for i in range(1, count + 1))
    fast = F.split(F.regexp_replace(message, pattern, template), _SEP, -1)
    slow = F.when(
        message.rlike(pattern), F.array(*[F.regexp_extract(message, pattern, i) for i in range(1, count + 1)])
    )
    parts = F.when(message.contains(_SEP), slow).otherwise(fast)
    matched = F.coalesce(F.size(F.col(name)) == count, F.lit(False))
    return {name: parts}, {i: _item(F.col(name), i - 1) for i in range(1, count + 1)}, matched


def _access_fields(message: Column, tz: str = "UTC"):
    stage, g, matched = _groups(message, ACCESS_LINE, 11, "_acc_g")
    ts = access_time(g[4])
    code = F.when(g[8].rlike("^[0-9]+$"), g[8].try_cast("int"))
    byte_ok = (g[9] == "-") | g[9].rlike("^[0-9]+$")
    nbytes = F.when(g[9].rlike("^[0-9]+$"), g[9].try_cast("int"))
    fields = {
        "ip": g[1],
        "user": g[3],
        "timestamp": ts,
        "method": g[5],
        "path": g[6],
        "httpVersion": g[7],
        "httpCode": code,
        "bytes": nbytes,
        "referer": g[10],
        "userAgent": g[11],
    }
    reason = (
        F.when(message.isNull(), "null message")
        .when(~matched, "line does not match the combined access format")
        .when(ts.isNull(), "time is not a valid access-log time")
        .when(code.isNull(), "status is not an integer")
        .when(~byte_ok | (nbytes.isNull() & (g[9] != "-")), "byte count is not an integer or '-'")
    )
    return stage, fields, reason


def _client_fields(message: Column, tz: str = "UTC"):
    stage, g, matched = _groups(message, CLIENT_LINE, 6, "_cli_g")
    ts = client_time(g[1], tz)
    fields = {
        "timestamp": ts,
        "javaFile": g[2],
        "thread": g[3],
        "logLevel": g[4],
        "user": g[5],
        "resource": g[6],
    }
    reason = (
        F.when(message.isNull(), "null message")
        .when(~matched, "line does not match the client format")
        .when(ts.isNull(), "time is not a valid client-log time")
    )
    return stage, fields, reason


def _positional_access_fields(message: Column, tz: str = "UTC"):
    stage = {
        "_pacc_p": java_split(F.translate(message, '"[]', ""), " "),
        "_pacc_q": java_split(message, '"'),
    }
    p = F.col("_pacc_p")

    def piece(i):
        return _item(p, i)

    ts = access_time(F.concat_ws(" ", piece(3), piece(4)))
    code = strict_int(piece(8))
    nbytes = strict_int(piece(9))
    agent = _item(F.col("_pacc_q"), 5)
    fields = {
        "ip": piece(0),
        "user": piece(2),
        "timestamp": ts,
        "method": piece(5),
        "path": piece(6),
        "httpVersion": piece(7),
        "httpCode": code,
        "bytes": nbytes,
        "referer": piece(10),
        "userAgent": agent,
    }
    reason = (
        F.when(message.isNull(), "null message")
        .when(F.size(p) < 11, "fewer than 11 space-separated pieces")
        .when(agent.isNull(), "no user agent after the fifth quote")
        .when(ts.isNull(), "time is not a valid access-log time")
        .when(code.isNull(), "status is not an integer")
        .when(nbytes.isNull(), "byte count is not an integer")
    )
    return stage, fields, reason


def _positional_client_fields(message: Column, tz: str = "UTC"):
    stage = {"_pcli_p": java_split(message, " ")}
    p = F.col("_pcli_p")

    def piece(i):
        return _item(p, i)

    def after_eq(c):
        return F.get(F.split(c, "=", -1), 1)

    ts_text = F.concat_ws(" ", piece(0), piece(1))
    ts = F.when(
        ts_text.rlike(r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}$"),
        client_time(ts_text, tz),
    )
    u, r = piece(5), piece(6)
    fields = {
        "timestamp": ts,
        "javaFile": piece(2),
        "thread": piece(3),
        "logLevel": F.replace(piece(4), F.lit(":"), F.lit("")),
        "user": after_eq(u),
        "resource": after_eq(r),
    }
    reason = (
        F.when(message.isNull(), "null message")
        .when(F.size(p) < 7, "fewer than 7 space-separated pieces")
        .when(ts.isNull(), "time is not a valid client-log time")
        .when(~u.contains("="), "user piece has no '='")
        .when(~r.contains("="), "resource piece has no '='")
    )
    return stage, fields, reason


_DIALECTS = {
    ("access", "combined"): _access_fields,
    ("access", "positional"): _positional_access_fields,
    ("client", "combined"): _client_fields,
    ("client", "positional"): _positional_client_fields,
}
_COLUMNS = {"access": ACCESS_COLUMNS, "client": CLIENT_COLUMNS}


def with_parse(
    envelopes: DataFrame, log: str, dialect: str = "combined", tz: str = "UTC"
) -> DataFrame:
    """Envelopes plus the parsed record columns and ``reject_reason`` (null if accepted).

    Token arrays are staged in a first projection so each line is split or
    matched once; the fields are then read from them.
    """
    stage, fields, reason = _DIALECTS[(log, dialect)](F.col("message"), tz)
    staged = envelopes.select("*", *[c.alias(n) for n, c in stage.items()])
    return staged.select(
        *envelopes.columns,
        *[fields[c].alias("_f_" + c) for c in _COLUMNS[log]],
        reason.alias("reject_reason"),
    )


def _accepted(parsed: DataFrame, log: str) -> DataFrame:
    """The accepted records of a parsed frame.

    Records leave through an explode of a zero- or one-element array rather
    than a filter: a filter on the reject reason would be pushed below the
    staging projection and match every line a second time.
    """
    rec = F.struct(*[F.col("_f_" + c).alias(c) for c in _COLUMNS[log]])
    keep = F.array_compact(F.array(F.when(F.col("reject_reason").isNull(), rec)))
    return parsed.select(F.explode(keep).alias("_r")).select("_r.*")


def parse_access(envelopes: DataFrame, dialect: str = "combined", strict: bool = False) -> DataFrame:
    """Typed access records from envelopes tagged 'access'.

    ``dialect="combined"`` matches the whole line (httpVersion '1.1', byte
    count '-' gives null); ``dialect="positional"`` takes tokens by index
    (httpVersion 'HTTP/1.1', byte count '-' rejects). Rejected lines are left
    out here; :func:`parse_rejects` returns them. With ``strict=True`` a
    rejected line fails the job instead.
    """
    parsed = with_parse(route_by_tag(envelopes, "access"), "access", dialect)
    if strict:
        parsed = parsed.withColumn(
            "reject_reason",
            F.when(F.col("reject_reason").isNotNull(), F.raise_error(F.concat(F.lit("unparseable access line: "), F.col("reject_reason")))),
        )
    return _accepted(parsed, "access")


def parse_client(
    envelopes: DataFrame, dialect: str = "combined", tz: str = "UTC", strict: bool = False
) -> DataFrame:
    """Typed client records from envelopes tagged 'client'; times read in zone ``tz``."""
    parsed = with_parse(route_by_tag(envelopes, "client"), "client", dialect, tz)
    if strict:
        parsed = parsed.withColumn(
            "reject_reason",
            F.when(F.col("reject_reason").isNotNull(), F.raise_error(F.concat(F.lit("unparseable client line: "), F.col("reject_reason")))),
        )
    return _accepted(parsed, "client")


def parse_rejects(
    envelopes: DataFrame, dialect: str = "combined", tz: str = "UTC"
) -> DataFrame:
    """Every envelope a parser cannot read, once per tag it carries.

    One row per envelope and each of the tags 'access' and 'client' whose
    parser rejects the message, and one row with a null tag for envelopes
    carrying neither tag. Computed in one pass over the envelopes.
    """
    tags = F.col("tags")
    has_access = F.coalesce(F.array_contains(tags, F.lit("access")), F.lit(False))
    has_client = F.coalesce(F.array_contains(tags, F.lit("client")), F.lit(False))
    a_stage, _, access_reason = _DIALECTS[("access", dialect)](F.col("message"), tz)
    c_stage, _, client_reason = _DIALECTS[("client", dialect)](F.col("message"), tz)
    # Each parser's tokens are only computed for envelopes carrying its tag.
    staged = envelopes.select(
        "*",
        *[F.when(has_access, c).alias(n) for n, c in a_stage.items()],
        *[F.when(has_client, c).alias(n) for n, c in c_stage.items()],
    )

    def entry(tag, reason):
        return F.struct(F.lit(tag).cast("string").alias("tag"), reason.alias("reason"))

    candidates = F.array(
        F.when(has_access & access_reason.isNotNull(), entry("access", access_reason)),
        F.when(has_client & client_reason.isNotNull(), entry("client", client_reason)),
        F.when(~has_access & ~has_client, entry(None, F.lit("no access or client tag"))),
    )
    found = F.filter(candidates, lambda x: x.isNotNull())
    return (
        staged.select("ingest_time", "message", "path", "host", F.explode(found).alias("_r"))
        .select(
            F.col("_r.tag").alias("tag"),
            "ingest_time",
            "message",
            "path",
            "host",
            F.col("_r.reason").alias("reason"),
        )
    )


def parse_with_rejects(
    envelopes: DataFrame, log: str, dialect: str = "combined", tz: str = "UTC"
) -> tuple[DataFrame, DataFrame]:
    """Accepted records and rejected envelopes of one log from one parse.

    Meant for ``foreachBatch`` jobs, where the parsed batch is persisted once
    and both outputs are written from it.
    """
    parsed = with_parse(route_by_tag(envelopes, log), log, dialect, tz)
    bad = F.struct(
        F.lit(log).alias("tag"), "ingest_time", "message", "path", "host", F.col("reject_reason").alias("reason")
    )
    rejects = parsed.select(
        F.explode(F.array_compact(F.array(F.when(F.col("reject_reason").isNotNull(), bad)))).alias("_r")
    ).select("_r.*")
    return _accepted(parsed, log), rejects
