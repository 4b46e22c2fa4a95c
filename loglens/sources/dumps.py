"""Text dumps from operator shells: a topic console dump and a result-table dump."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from loglens.functions.times import dump_time
from loglens.schemas import ACCESS
from loglens.sources.topics import parse_json

# Status fields are read as text and then checked, so a quoted string of
# digits still gives the integer status.
_DUMP_SCHEMA = StructType(
    [
        StructField(f.name, StringType()) if f.name == "httpCode" else f
        for f in ACCESS.fields
    ]
)


def is_object(text: Column) -> Column:
    """Whether the whole text is one JSON object.

    Spark's JSON functions ignore what follows the first value. Inside brackets only
    ``]`` could follow it unnoticed, and inside an object only a comma, so what passes both is whole.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    inside = F.size(F.json_object_keys(F.concat(F.lit('{"record":'), text, F.lit(',"end":0}')))) == 2
    return F.coalesce(F.ltrim(text).startswith("{") & alone & inside, F.lit(False))


def classify_dump_lines(lines: DataFrame, text_col: str = "text") -> DataFrame:
    """Mark each line of a topic dump: 'status', 'blank', 'record' or 'malformed'."""
    t = F.col(text_col)
    return lines.withColumn(
        "kind",
        F.when(t.startswith("%"), "status")
        .when(F.trim(t) == "", "blank")
        .when(is_object(t), "record")
        .otherwise("malformed"),
    )


def read_topic_dump(lines: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Typed access records from a console dump of the access topic.

    Status lines (starting with '%') and blank lines are skipped, as are lines
    that are not a JSON object (see :func:`classify_dump_lines` to report
    them). Fields are read by name; an httpCode given as a string of digits
    is that integer. Columns named in ``keep`` are carried along.
    """
    recs = classify_dump_lines(lines, text_col).filter(F.col("kind") == "record")
    parsed = parse_json(F.col(text_col), _DUMP_SCHEMA, any_type=["httpCode"])
    out = recs.select(parsed.alias("_r"), *(keep or []))
    cols = []
    for f in ACCESS.fields:
        c = F.col("_r").getField(f.name)
        if f.name == "httpCode":
            c = F.when(c.rlike("^[0-9]+$"), c.try_cast("int"))
        cols.append(c.alias(f.name))
    return out.select(*cols, *(keep or []))


def read_result_dump(lines: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Rows (date, epoch-ms timestamp, value) from a pipe-separated table dump.

    A line is a data row when it has exactly three '|'-separated cells that,
    trimmed of blanks, read as a date, a microsecond time with offset and an
    integer; headers, rules, paging markers and footers are skipped by shape.
    Columns named in ``keep`` are carried along.
    """
    cells = F.split(F.col(text_col), r"\|", -1)
    c0, c1, c2 = (F.trim(F.get(cells, i)) for i in range(3))
    out = lines.select(
        F.size(cells).alias("_n"),
        F.when(c0.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c0, "yyyy-MM-dd")).alias("date"),
        F.when(
            c1.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}[+-][0-9]{4}$"),
            dump_time(c1),
        ).alias("timestamp"),
        F.when(c2.rlike(r"^[+-]?[0-9]+$"), c2.try_cast("int")).alias("value"),
        *(keep or []),
    )
    return out.filter(
        (F.col("_n") == 3)
        & F.col("date").isNotNull()
        & F.col("timestamp").isNotNull()
        & F.col("value").isNotNull()
    ).drop("_n")
