"""Conversations as one marked-up text each, which reads back as the same turns.

The grammar of a formatted text is::

    text = turn*
    turn = "<|im_start|>" role "\\n" content "<|im_end|>\\n"

where neither role nor content holds a control string.  A turn is first written as
it is and read again by the parser of this grammar.  If what comes back differs, as
it does when somebody typed a control string into a message, the turn is escaped and
read again.  A turn is a whole sentence of the grammar and control strings can't
reach across two turns, so turns that read back one by one also do so together.

Escaping puts a backslash behind the ``<`` of a control string, one more each time, and
reading takes one away.  Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, NEW_LINE = "<|im_start|>", "<|im_end|>", "<|nl|>"

_CONTROL = r"\|(im_start|im_end|nl)\|>"


def escape(text: Column) -> Column:
    """The text with all control strings, and all that look like escaped ones, escaped."""
    return F.regexp_replace(text, r"<(\\*)" + _CONTROL, r"<\\$1|$2|>")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)" + _CONTROL, r"<$1|$2|>")


def _turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END + "\n"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as ``role, text``; null in place of each that the grammar doesn't allow."""
    def turn(piece: Column) -> Column:
        parts = F.split(piece, r"<\|im_end\|>", -1)
        inner = F.get(parts, F.lit(0))
        line = F.instr(inner, "\n")
        role = F.replace(F.substring(inner, F.lit(1), line - 1), F.lit(NEW_LINE), F.lit("\n"))
        sound = (F.size(parts) == 2) & (F.get(parts, F.lit(1)) == "\n") & (line > 0)
        return F.when(sound, F.struct(unescape(role).alias("role"),
                                      unescape(F.substring(inner, line + 1, F.length(inner))).alias("text")))

    pieces = F.split(formatted, r"<\|im_start\|>", -1)
    turns = F.transform(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))), turn)
    return F.when(F.get(pieces, F.lit(0)) == "", turns).otherwise(F.concat(F.array(F.lit(None)), turns))


def _written(role: Column, text: Column) -> Column:
    """Role and text in the first form that reads back as itself."""
    forms = [(role, text), (role, escape(text)), (F.replace(escape(role), F.lit("\n"), F.lit(NEW_LINE)), escape(text))]
    source = F.array(F.struct(role.alias("role"), text.alias("text")))
    return F.coalesce(*(F.when(read_turns(_turn(*form)).eqNullSafe(source), F.struct(form[0].alias("role"), form[1].alias("text")))
                        for form in forms))


def format_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", trained: str = "assistant") -> DataFrame:
    """``conv_id, segments``: every conversation as the pieces of its formatted text, in order.

    Each piece has its ``text`` and ``loss``, true for what a model is to learn: the
    texts of the ``trained`` role.  ``formatted`` joins the pieces.  A null role or
    text counts as empty.  Rows are ordered by turn (null first), then role and text;
    repeated rows are turns of their own, and rows without an id are one conversation.
    A conversation becomes one row, so it has to fit into one.  Other columns aren't read.
    An empty table gives an empty result.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    rows = (turns.select(F.col(id_col).alias("conv_id"), F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"))
            .withColumn("written", _written(F.col("role"), F.col("text"))))

    def piece(text: Column, loss: bool) -> Column:
        return F.struct(text.alias("text"), F.lit(loss).alias("loss"))

    header = F.concat(F.lit(START), F.col("written.role"), F.lit("\n"))
    pieces = F.when(F.col("role") == trained, F.array(piece(header, False), piece(F.col("written.text"), True),
                                                      piece(F.lit(END + "\n"), False))) \
        .otherwise(F.array(piece(_turn(F.col("written.role"), F.col("written.text")), False)))
    return (rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text", pieces.alias("pieces")))).alias("turns"))
            .select("conv_id", F.flatten(F.col("turns.pieces")).alias("segments")))


def formatted(segments: Column) -> Column:
    """The whole formatted text."""
    return F.array_join(segments["text"], "")


def loss_text(segments: Column) -> Column:
    """All text that counts for the loss, unescaped and joined."""
    return F.array_join(F.transform(F.filter(segments, lambda piece: piece["loss"]), lambda piece: unescape(piece["text"])), "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What formatted conversations hold, read back from their texts, to compare with the source.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``.
    """
    read = (format_conversations(conversations)
            .select("conv_id", formatted(F.col("segments")).alias("formatted"), loss_text(F.col("segments")).alias("learnt"))
            .withColumn("turns", read_turns(F.col("formatted"))))
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                       F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
