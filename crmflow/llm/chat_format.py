"""Chat formatting: one training example per assistant reply.

Every assistant turn becomes its own example. All turns before it are context,
and only the reply is trainable. If a conversation doesn't end with a reply, one
more example without a trainable part holds the whole of it, so that no turn is
lost. A turn is written as ``<s>ROLE[/INST]TEXT</s>``.

Control strings inside a role or text are escaped by a backslash after their first
character (``</s>`` becomes ``<\\/s>``); one that already has backslashes there gets
one more, so that taking one away restores every text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmflow.llm.common import text_or_empty

START, ROLE_END, END = "<s>", "[/INST]", "</s>"
# The control strings <s>, </s>, [INST] and [/INST], as first character, backslashes and rest.
_PLAIN = r"(?:(<)(\\*)(/?s>))|(?:(\[)(\\*)(/?INST\]))"
_TURN = r"(?s)<s>(.*?)\[/INST\](.*?)</s>"


def escape(text: Column) -> Column:
    """Reversible: no control string is left in the result."""
    return F.regexp_replace(text, _PLAIN, r"$1$4\\$2$5$3$6")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)(/?s>|/?INST\])", "$1$2$3")


def format_chats(turns: DataFrame, target_role: str = "assistant") -> DataFrame:
    """Examples ``(conv_id, example, text, loss_start, loss_length, complete)``
    from ``turns(conv_id, turn, role, text)``.

    ``text`` is the formatted example; its trainable part begins at character
    ``loss_start`` (from 0) and has ``loss_length`` characters, null where nothing
    is trainable. ``example`` counts turns from 1 to the last one included, and
    ``complete`` marks the example that holds the whole conversation.

    Turns are ordered by ``turn``, ties by role and text; repeated rows stay. A
    null role or text is empty, a null ``turn`` comes first, a null ``conv_id`` is
    a conversation of its own. Further columns are ignored; no rows give none.
    """
    row = turns.select(
        "conv_id", F.struct("turn", text_or_empty("role").alias("role"), text_or_empty("text").alias("text")).alias("turn")
    )
    chats = row.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    written = chats.select(
        "conv_id",
        F.transform("turns", lambda t: F.concat(F.lit(START), escape(t["role"]), F.lit(ROLE_END), escape(t["text"]), F.lit(END))).alias("parts"),
        F.size("turns").alias("n"),
        F.filter(
            F.transform("turns", lambda t, i: F.struct(
                (i + 1).alias("end"), (t["role"] == target_role).alias("trainable"), F.char_length(escape(t["text"])).alias("length"))),
            lambda t: t["trainable"] | (t["end"] == F.size("turns")),
        ).alias("targets"),
    )
    # One row per example first, its text afterwards: only one example's text is in memory at a time.
    each = written.select("conv_id", "parts", "n", F.explode("targets").alias("t"))
    text = F.array_join(F.slice("parts", F.lit(1), F.col("t.end")), "")
    shown = each.select("conv_id", F.col("t.end").alias("example"), text.alias("text"), (F.col("t.end") == F.col("n")).alias("complete"), "t")
    start = F.char_length("text") - F.lit(len(END)) - F.col("t.length")
    return shown.select(
        "conv_id", "example", "text",
        F.when(F.col("t.trainable"), start).alias("loss_start"),
        F.when(F.col("t.trainable"), F.col("t.length")).alias("loss_length"),
        "complete",
    )


def read_turns(text: Column) -> Column:
    """The turns of a formatted example, as an array of ``(role, text)``."""
    part = lambda group: F.transform(F.regexp_extract_all(text, F.lit(_TURN), F.lit(group)), unescape)
    return F.arrays_zip(part(1).alias("role"), part(2).alias("text"))


def trainable_text(text: Column, loss_start: Column, loss_length: Column) -> Column:
    """The unescaped text under the loss mask; null where nothing is trainable."""
    return unescape(F.substring(text, loss_start + 1, loss_length))
