"""Format conversations as training text that can be read back exactly.

Grammar: a conversation is a sequence of turns, and a turn is
``<s>[INST]`` role ``[/INST]`` text ``</s>``. A deterministic parser reads the
rendered text back. Where the recovered turns differ from the source, because
a text holds control strings itself, the content is escaped and rendered
anew. An escape puts one more backslash behind the first character of a
control string, so it can be undone whatever the text held before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEGIN, ROLE_END, END = "<s>[INST]", "[/INST]", "</s>"
_CONTROL = r"([<\[])(\\*)(/?(?:s>|INST\]))"
_ESCAPED = r"([<\[])\\(\\*)(/?(?:s>|INST\]))"


def escape(text: Column) -> Column:
    """Break up all control strings of a text."""
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The inverse of :func:`escape`."""
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def render(turns: Column, escaped: bool) -> Column:
    """The text of an array of turns (role, text)."""
    own = escape if escaped else (lambda c: c)
    return F.array_join(F.transform(turns, lambda t: F.concat(
        F.lit(BEGIN), own(t["role"]), F.lit(ROLE_END), own(t["text"]), F.lit(END))), "")


def parse(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    pieces = F.filter(F.split(formatted, END), lambda piece: piece != "")
    head = lambda piece: F.substring_index(piece, ROLE_END, 1)
    return F.transform(pieces, lambda piece: F.struct(
        unescape(F.substr(head(piece), F.lit(len(BEGIN) + 1))).alias("role"),
        unescape(F.substr(piece, F.length(head(piece)) + len(ROLE_END) + 1)).alias("text")))


def loss_spans(formatted: Column, role: str) -> Column:
    """Where the texts of one role lie: an array of (start from 0, length) in characters."""
    pieces = F.filter(F.split(formatted, END), lambda piece: piece != "")
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def step(state: Column, piece: Column) -> Column:
        before = F.length(F.substring_index(piece, ROLE_END, 1)) + len(ROLE_END)
        span = F.struct((state["at"] + before).alias("start"), (F.length(piece) - before).alias("length"))
        own = F.startswith(piece, F.lit(f"{BEGIN}{role}{ROLE_END}"))
        return F.struct((state["at"] + F.length(piece) + len(END)).alias("at"),
                        F.when(own, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(pieces, begin, step, lambda state: state["spans"])


def text_under(formatted: Column, spans: Column) -> Column:
    """The unescaped text that the spans cover, with nothing between."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substr(formatted, s["start"] + 1, s["length"]))), "")


def format_conversations(turns: DataFrame, learn: str = "assistant") -> DataFrame:
    """Render each conversation of ``turns (conv_id, turn, role, text)``.

    Returns conv_id, formatted, spans (the texts of role ``learn``, on which a
    loss is taken) and exact (whether reading it back gives the source).
    Null roles and texts are empty. Rows are ordered by turn, nulls first;
    rows that share a turn all stay, ordered by role and text. Rows without
    conv_id form one conversation. Other columns are ignored. A conversation
    is one row of the result, so one task holds it whole.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    source = (turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
              .select("conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns")))
    plain = source.withColumn("plain", render(F.col("turns"), escaped=False))
    formatted = plain.withColumn("formatted", F.when(parse(F.col("plain")) == F.col("turns"), F.col("plain"))
                                 .otherwise(render(F.col("turns"), escaped=True)))
    return formatted.select("conv_id", "formatted", loss_spans(F.col("formatted"), learn).alias("spans"),
                            (parse(F.col("formatted")) == F.col("turns")).alias("exact"))


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Digests of formatted conversations, all read back from the rendered text.

    turns_sha256 covers each turn's role and text, both followed by a newline;
    loss_sha256 the texts under the loss spans.
    """
    turns = parse(F.col("formatted"))
    lines = F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = text_under(F.col("formatted"), F.col("spans"))
    return formatted.select(
        "conv_id", F.size(turns).cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length(loss).cast("bigint").alias("loss_chars"), F.sha2(loss.cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))
