"""Formatting conversations for training so that they can be read back exactly.

A conversation is its turns one after the other:

    [INST]user
    text of the turn[/INST]<s>text of the answer</s>

The assistant's turns stand between `<s>` and `</s>`, all others between
`[INST]` and `[/INST]` under their role. Texts are written as they are if a
parser recovers them; a text that contains a control string or looks escaped is
written with those places escaped, and if even that is not recovered, with every
special character escaped. Parsing undoes the escapes.

Turns are ordered by `turn` (null first), then role and text, so repeated turns
stay next to each other. A null text or role is empty. A conversation is one
text and thus is put together in one task. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE, ANSWER, END = "[INST]", "[/INST]", "<s>", "</s>"
ASSISTANT = "assistant"
CONTROL = r"\[/?INST\]|</?s>"
#: Special characters and how they are written when escaped; `&` is undone last.
ESCAPES = {"<": "&lt;", "[": "&#91;", "\n": "&#10;", "&": "&amp;"}


def escape_conflicts(text: Column) -> Column:
    """Escape control strings, and `&` where it would read as an escape."""
    out = F.regexp_replace(text, r"&(lt|#91|#10|amp);", "&amp;$1;")
    return F.regexp_replace(F.regexp_replace(out, r"<(/?s>)", "&lt;$1"), r"\[(/?INST\])", "&#91;$1")


def escape_all(text: Column) -> Column:
    for plain in reversed(ESCAPES):
        text = F.replace(text, F.lit(plain), F.lit(ESCAPES[plain]))
    return text


def unescape(text: Column) -> Column:
    for plain, written in ESCAPES.items():
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def render_turn(role: Column, text: Column) -> Column:
    """One turn with its marks; `text` is already written as it should stand."""
    return F.when(role == ASSISTANT, F.concat(F.lit(ANSWER), text, F.lit(END))).otherwise(
        F.concat(F.lit(OPEN), escape_all(role), F.lit("\n"), text, F.lit(CLOSE)))


def parse_turn(turn: Column) -> Column:
    """`role` and `text` of one rendered turn, or null if it does not follow the grammar."""
    def body(start: str, end: str) -> Column:
        inner = F.substring(turn, F.lit(len(start) + 1), F.char_length(turn) - (len(start) + len(end)))
        return F.when(turn.startswith(start) & turn.endswith(end) & ~F.regexp_like(inner, F.lit(CONTROL)), inner)

    answer, other = body(ANSWER, END), body(OPEN, CLOSE)
    role = F.substring_index(other, "\n", 1)
    return (F.when(answer.isNotNull(), F.struct(F.lit(ASSISTANT).alias("role"), unescape(answer).alias("text")))
            .when(F.contains(other, F.lit("\n")),
                  F.struct(unescape(role).alias("role"),
                           unescape(F.substring(other, F.char_length(role) + 2, F.char_length(other))).alias("text"))))


def parse_chat(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of `role` and `text`."""
    turns = F.split(formatted, r"(?<=\[/INST\]|</s>)")
    return F.transform(F.filter(turns, lambda t: t != ""), parse_turn)


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation: `conv_id`, `formatted` and `loss`.

    `turns` has `conv_id`, `turn`, `role` and `text`. `loss` lists the parts of
    `formatted` to train on, the assistant's texts, by start (from 0) and length
    in characters.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    source = F.struct("role", "text")
    written = rows.withColumn("as_is", F.col("text")).withColumn("escaped", escape_conflicts(F.col("text")))
    recovered = lambda c: parse_turn(render_turn(F.col("role"), F.col(c))).eqNullSafe(source)
    written = written.withColumn("written", F.when(recovered("as_is"), F.col("as_is")).when(recovered("escaped"), F.col("escaped"))
                                 .otherwise(escape_all(F.col("text"))))
    rendered = written.select("conv_id", "turn", "role", "text", F.char_length("written").alias("n"),
                              render_turn(F.col("role"), F.col("written")).alias("rendered"))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = (rendered.withColumn("at", F.row_number().over(in_order))
              .withColumn("end", F.sum(F.char_length("rendered")).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    part = F.when(F.col("role") == ASSISTANT, F.struct((F.col("end") - len(END) - F.col("n")).alias("start"), F.col("n").cast("long").alias("length")))
    return (placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("at", "rendered"))).alias("turns"),
                                          F.sort_array(F.collect_list(part)).alias("loss"))
            .select("conv_id", F.array_join("turns.rendered", "").alias("formatted"), "loss"))


def loss_text(formatted: str = "formatted", loss: str = "loss") -> Column:
    """All text under the loss mask, unescaped, with nothing between the parts."""
    return F.array_join(F.transform(loss, lambda p: unescape(
        F.substring(F.col(formatted), (p["start"] + 1).cast("int"), p["length"].cast("int")))), "")
