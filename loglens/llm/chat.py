"""Chat transcripts rendered for training, without logged snapshots of longer ones.

Chat services log a conversation again after every turn. Rolling hashes of each
conversation's first 1, 2, 3... turns show which conversations begin longer
ones; anti-joins leave the longest, and only those are rendered.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.common import materialise


def role() -> Column:
    return F.coalesce("role", F.lit("user"))


def body() -> Column:
    return F.coalesce("text", F.lit(""))


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """For every turn: its ``position`` from 1, the conversation's ``n_turns``, and ``prefix``, a hash of all turns so far."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "body")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = turns.filter("conv_id IS NOT NULL").select("conv_id", "turn", role().alias("role"), F.xxhash64(body()).alias("body"), F.xxhash64(F.lit("second"), body()).alias("body2"))
    rows = rows.withColumn("position", F.row_number().over(order))
    # Positions make the turns' hashes differ, so their running xor tells turn orders apart.
    hashes = [F.bit_xor(F.xxhash64("position", "role", text)).over(so_far) for text in ("body", "body2")]
    return rows.select("conv_id", "position", F.count("*").over(Window.partitionBy("conv_id")).alias("n_turns"), F.struct(*[h.alias(f"h{i}") for i, h in enumerate(hashes)]).alias("prefix"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``n_turns`` and ``copies`` of conversations that begin no longer one; of equal ones the smallest id."""
    prefixes = materialise(turn_prefixes(turns), "turn-prefixes")
    whole = prefixes.filter("position = n_turns").groupBy("prefix", "n_turns").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    begun = prefixes.filter("position < n_turns").select("prefix").distinct()
    return whole.join(begun, "prefix", "left_anti").select("conv_id", "n_turns", "copies")


def rendered_turn(role: Column, text: Column) -> Column:
    """One turn in chat markup; marks inside the text are broken up, so it can't end its own turn."""
    return F.concat(F.lit("<|im_start|>"), role, F.lit("\n"), F.replace(text, F.lit("<|"), F.lit("< |")), F.lit("<|im_end|>\n"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Render every maximal conversation as one training text.

    Returns ``conv_id``, ``n_turns``, ``copies`` (equal conversations logged)
    and ``rendered``. Turns stand by turn number, then role, then a hash of the
    text; repeated rows are turns of their own. A null role is a user's, a null
    text is empty, turns without a conversation id belong to none and are left
    out, an empty table gives no rows. Other columns aren't read.
    """
    kept = materialise(maximal_conversations(turns), "maximal-conversations")
    rows = turns.select("conv_id", F.struct("turn", role().alias("role"), F.xxhash64(body()).alias("body"), body().alias("text")).alias("t"))
    texts = rows.join(kept.select("conv_id"), "conv_id", "left_semi").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    rendered = F.array_join(F.transform("turns", lambda t: rendered_turn(t["role"], t["text"])), "")
    return texts.select("conv_id", rendered.alias("rendered")).join(kept, "conv_id").select("conv_id", "n_turns", "copies", "rendered")
