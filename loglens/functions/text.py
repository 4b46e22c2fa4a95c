"""Token handling: Java-style splits, integer checks, sections, byte packing."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def java_split(s, sep: str) -> Column:
    """Split on a single literal character, dropping trailing empty pieces.

    This is the piece list a JVM ``String.split`` gives: empty pieces in the
    middle are kept, trailing ones are removed. Removing the trailing run of
    separators first and then splitting with no limit gives the same list.
    """
    esc = "\\" + sep if sep in r".[]{}()\*+?^$|" else sep
    return F.split(F.regexp_replace(_col(s), esc + r"+\z", ""), esc, -1)


def strict_int(s) -> Column:
    """An optionally signed run of digits as INT; anything else is null.

    Spark's cast trims blanks before converting, so the text is checked
    first: ``' 200'`` or ``'2e2'`` is not an integer here.
    """
    c = _col(s)
    return F.when(c.rlike(r"^[+-]?[0-9]+\z"), c.try_cast("int"))


def section(path) -> Column:
    """Top-level site section of a URL path.

    Trailing '/' characters are removed, the rest is split on '/', and piece
    1 is the section (empty pieces count). With no piece 1, or a null path,
    the section is 'default'. Query strings stay part of the section.
    """
    trimmed = F.regexp_replace(_col(path), r"/+\z", "")
    return F.coalesce(F.get(F.split(trimmed, "/", -1), 1), F.lit("default"))


def pack_prefix(s, width: int = 3) -> Column:
    """First ``width`` bytes of the UTF-8 encoding as an unsigned big-endian integer.

    A shorter string packs the bytes it has, the empty string gives 0 and a
    null stays null.
    """
    c = _col(s)
    head = F.substring(F.encode(c, "UTF-8"), 1, width)
    packed = F.conv(F.hex(head), 16, 10).cast("bigint")
    return F.when(c.isNull(), F.lit(None).cast("bigint")).when(
        F.length(c) == 0, F.lit(0).cast("bigint")
    ).otherwise(packed)
