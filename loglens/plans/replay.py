"""Recorded traffic turned back into log lines and fed in again at a chosen pace, to load-test the live jobs."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglens.schemas import ACCESS, CLIENT
from loglens.sources.tables import read_table
from loglens.streaming.jobs import require_locations

MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
DAY_MS = 86_400_000
# A line has four digits for the year.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999

#: Fields that may be null, written as '-', and fields that may be empty or hold spaces.
NULLABLE = {"bytes", "referer"}
FREE_TEXT = {"referer", "userAgent"}


def utc_text(ms: Column, pattern: str, month: str) -> Column:
    """Epoch ms in UTC by a printf ``pattern`` of day, month, year, hour, minute, second and millisecond.

    ``month`` is 'name' or 'number'. The session time zone plays no part.
    """
    rest = F.pmod(ms, F.lit(DAY_MS))
    day = F.date_from_unix_date(((ms - rest) / DAY_MS).cast("int"))
    part = lambda size, count: (F.floor(rest / size) % count).cast("int")
    named = F.element_at(F.array(*map(F.lit, MONTHS)), F.month(day)) if month == "name" else F.month(day)
    return F.format_string(pattern, F.day(day), named, F.year(day), part(3_600_000, 24), part(60_000, 60), part(1000, 60), part(1, 1000))


def access_line() -> Column:
    """An access record as a line of the combined format."""
    time = utc_text(F.col("timestamp"), "%d/%s/%04d:%02d:%02d:%02d.%03d +0000", "name")
    return F.concat(
        "ip", F.lit(" - "), "user", F.lit(" ["), time, F.lit('] "'), "method", F.lit(" "), "path", F.lit(" HTTP/"), "httpVersion", F.lit('" '),
        F.col("httpCode").cast("string"), F.lit(" "), F.coalesce(F.col("bytes").cast("string"), F.lit("-")),
        F.lit(' "'), F.coalesce("referer", F.lit("-")), F.lit('" "'), "userAgent", F.lit('"'),
    )


def client_line() -> Column:
    """A client record as a line of the client log."""
    time = utc_text(F.col("timestamp"), "%02d.%02d.%04d %02d:%02d:%02d.%03d", "number")
    return F.concat(time, F.lit(" "), "javaFile", F.lit(" "), "thread", F.lit(" "), "logLevel", F.lit(": user="), "user", F.lit(" resource="), "resource")


LOGS = {"access": (ACCESS, access_line), "client": (CLIENT, client_line)}


def fits_a_line(log: str) -> Column:
    """Whether a line can carry a record so that parsing gives it back."""
    tests = [F.col("timestamp").between(FIRST_MS, LAST_MS)]
    for field in LOGS[log][0].fields:
        value = F.col(field.name)
        if field.name not in NULLABLE:
            tests.append(value.isNotNull())
        if field.dataType.typeName() == "string":
            banned = r'["\x00-\x1F]' if field.name in FREE_TEXT else r'["\x00-\x20]|\A\z'
            tests.append(~F.coalesce(value.rlike(banned), F.lit(False)))
        elif field.name != "timestamp":
            tests.append(F.coalesce(value >= 0, F.lit(True)))
    return F.coalesce(reduce(Column.__and__, tests), F.lit(False))


def log_lines(records: DataFrame, log: str) -> DataFrame:
    """Lines (``log``, ``timestamp``, ``message``) of the ``log`` records that a line can carry, repeats kept."""
    return records.filter(fits_a_line(log)).select(F.lit(log).alias("log"), "timestamp", LOGS[log][1]().alias("message"))


def replay_recorded_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Every recorded request of both logs as the raw line that it came from."""
    return log_lines(read_table(spark, folder, "access_records"), "access").unionByName(log_lines(read_table(spark, folder, "client_records"), "client"))


def write_recording(access: DataFrame, client: DataFrame, output: str) -> DataFrame:
    """Write a recording under ``output`` and return its lines.

    ``lines`` is a table in order of time, so a replay reads only the part that is
    due; ``quarantine/access`` and ``quarantine/client`` hold the records that no line can carry.
    """
    require_locations(output=output)
    records = {"access": access, "client": client}
    for log, rows in records.items():
        rows.filter(~fits_a_line(log)).write.parquet(f"{output}/quarantine/{log}")
    lines = reduce(DataFrame.unionByName, [log_lines(rows, log) for log, rows in records.items()])
    # The message splits a moment in which very many requests came.
    lines.repartitionByRange("timestamp", "message").sortWithinPartitions("timestamp").write.parquet(f"{output}/lines")
    return access.sparkSession.read.schema(lines.schema).parquet(f"{output}/lines")


def write_logs(lines: DataFrame, output: str) -> None:
    """Write lines to log files in ``output/log=access`` and ``output/log=client``, earliest first by file name and line."""
    ordered = lines.repartitionByRange("timestamp", "message").sortWithinPartitions("log", "timestamp")
    ordered.select("log", "message").write.partitionBy("log").mode("overwrite").text(output)


def start_release(lines: DataFrame, output: str, checkpoint: str, speed: float = 1.0, every_seconds: int = 5) -> StreamingQuery | None:
    """Release a recording's ``lines`` as new log files at ``speed`` times the recorded pace.

    Every ``every_seconds`` the lines that have come due appear in a folder of
    their own, ``output/step=N``. After a stop the release goes on where it was; an
    interrupted step is written again in full. Later steps write nothing. Without lines nothing starts.
    """
    require_locations(output=output, checkpoint=checkpoint)
    if speed <= 0:
        raise ValueError("speed must be above 0")
    first, last = lines.agg(F.min("timestamp"), F.max("timestamp")).first()
    if first is None:
        return None
    span = max(1, round(speed * every_seconds * 1000))

    def release(_: DataFrame, step: int) -> None:
        start = first + step * span
        if start <= last:
            write_logs(lines.filter((F.col("timestamp") >= start) & (F.col("timestamp") < start + span)), f"{output}/step={step}")

    clock = lines.sparkSession.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    return clock.writeStream.foreachBatch(release).option("checkpointLocation", checkpoint).trigger(processingTime=f"{every_seconds} seconds").start()
