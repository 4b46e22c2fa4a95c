"""Comparison helpers shared by the tests."""

import glob
import math
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, StructType, TimestampType


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with one view per table of ``folder``, under the table's name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def spark_rows(df: DataFrame) -> list[tuple]:
    """Rows with timestamps as epoch ms and dates as ISO text, for comparison."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, TimestampType):
            c = F.unix_millis(c)
        elif isinstance(f.dataType, DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        elif isinstance(f.dataType, (ArrayType, StructType)):
            c = F.to_json(c)
        cols.append(c.alias(f.name))
    return [tuple(r) for r in df.select(*cols).collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    types = [str(t) for t in rel.types]
    sel = []
    for n, t in zip(names, types):
        q = f'"{n}"'
        if t.startswith("TIMESTAMP"):
            sel.append(f"epoch_ms({q}) AS {q}")
        elif t == "DATE":
            sel.append(f"strftime({q}, '%Y-%m-%d') AS {q}")
        elif t.startswith("HUGEINT") or t.startswith("DECIMAL"):
            sel.append(f"CAST({q} AS DOUBLE) AS {q}")
        elif t.endswith("[]") or t.startswith("STRUCT"):
            sel.append(f"to_json({q})::VARCHAR AS {q}")
        else:
            sel.append(q)
    return [tuple(r) for r in con.sql(f"SELECT {', '.join(sel)} FROM ({sql})").fetchall()]


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else str(v)) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) and math.isnan(fb):
            return True
        return abs(fa - fb) <= 1e-6 * max(1.0, abs(fa), abs(fb))
    return a == b


def assert_same_rows(got: list[tuple], want: list[tuple]) -> None:
    """Equal multisets of rows, doubles compared with a relative tolerance."""
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    g = sorted(got, key=_key)
    w = sorted(want, key=_key)
    for i, (a, b) in enumerate(zip(g, w)):
        assert len(a) == len(b), f"row {i}: widths differ"
        for x, y in zip(a, b):
            assert _close(x, y), f"row {i} differs: {a} vs {b}"

