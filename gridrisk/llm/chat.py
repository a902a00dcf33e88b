r"""Render conversations as training text that can be read back without loss.

A turn is written as ``### role:``, a new line, the text and ``</turn>``. A deterministic parser
reads every rendered turn again. Where it does not recover what went in, because the text or
role holds a control string, that content is escaped: a backslash goes behind the first
character of each control string (``<\/turn>``). Backslashes that already stand there get one
more, so escaping can be undone exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridrisk.llm.common import text_or_empty

START, NAMED, END = "### ", ":\n", "</turn>\n"
#: What may not stand in a text or a role as it is, and where backslashes go.
IN_TEXT, IN_ROLE = (START, END.strip()), (START, NAMED, END.strip())


def _escape(column: Column, control: tuple[str, ...]) -> Column:
    for mark in control:
        column = F.regexp_replace(column, rf"{mark[0]}(\\*){mark[1:]}", rf"{mark[0]}\\$1{mark[1:]}")
    return column


def _unescape(column: Column, control: tuple[str, ...]) -> Column:
    for mark in control:
        column = F.regexp_replace(column, rf"{mark[0]}\\(\\*){mark[1:]}", f"{mark[0]}$1{mark[1:]}")
    return column


def render_turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit(NAMED), text, F.lit(END))


def parse(formatted: Column) -> Column:
    """Turns of a formatted conversation, array<struct<role, text>>: the pieces between control
    strings, each cut at its first colon and new line."""
    pieces = F.filter(F.split(formatted, f"{END}|{END.strip()}|{START}"), lambda piece: piece != "")
    turn = lambda cut: F.struct(_unescape(F.get(cut, F.lit(0)), IN_ROLE).alias("role"), _unescape(F.coalesce(F.get(cut, F.lit(1)), F.lit("")), IN_TEXT).alias("text"))
    return F.transform(F.transform(pieces, lambda piece: F.split(piece, NAMED, 2)), turn)


def safe_turn(role: Column, text: Column) -> Column:
    """Role and text as they go into the template: unchanged where the parser recovers them from
    the rendered turn, else escaped."""
    plain = F.struct(role.alias("role"), text.alias("text"))
    escaped = F.struct(_escape(role, IN_ROLE).alias("role"), _escape(text, IN_TEXT).alias("text"))
    return F.when(parse(render_turn(role, text)) == F.array(plain), plain).otherwise(escaped)


def format_conversations(conversations: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Format every conversation (conv_id, turn, role, text) as one text.

    Returns conv_id, formatted and layout: for each turn ``start``, ``text_start`` and
    ``text_length``, in code points of ``formatted``, and ``trained``, true where ``trained_role``
    speaks. The trained texts are the loss mask. Turns go by number, those without one first,
    equal ones by role and text; repeated rows are repeated turns. A null role or text is empty,
    null ids make one conversation, and further columns are left out. A conversation is one
    record, so it must fit into a task's memory.
    """
    turns = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text_or_empty().alias("text"))
    safe = turns.withColumn("safe", safe_turn(F.col("role"), F.col("text"))).select(
        "conv_id", "turn", (F.col("role") == trained_role).alias("trained"), F.length("safe.role").alias("role_length"), F.length("safe.text").alias("text_length"),
        render_turn(F.col("safe.role"), F.col("safe.text")).alias("rendered"))
    order = Window.partitionBy("conv_id").orderBy("turn", "rendered")
    start = F.coalesce(F.sum(F.length("rendered")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = safe.withColumns({"position": F.row_number().over(order), "start": start})
    layout = F.struct("start", (F.col("start") + len(START) + F.col("role_length") + len(NAMED)).alias("text_start"), "text_length", "trained")
    whole = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("position", "rendered", layout.alias("layout")))).alias("turns"))
    return whole.select("conv_id", F.array_join("turns.rendered", "").alias("formatted"), F.col("turns.layout").alias("layout"))


def trained_text(formatted: Column, layout: Column) -> Column:
    """All text under the loss mask, unescaped, read from the formatted conversation."""
    masked = lambda turn, at: F.when(at["trained"], _unescape(F.substring(turn, (at["text_start"] - at["start"] + 1).cast("int"), at["text_length"]), IN_TEXT))
    return F.array_join(F.zip_with(F.split(formatted, END), layout, masked), "")


def read_back(conversations: DataFrame) -> DataFrame:
    """What a reader recovers from formatted conversations: conv_id, said (array<struct<role,
    text>>), trained (the text under the loss mask) and formatted."""
    return conversations.select("conv_id", parse(F.col("formatted")).alias("said"), trained_text(F.col("formatted"), F.col("layout")).alias("trained"), "formatted")
