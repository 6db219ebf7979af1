"""Render conversations in a marked-up chat format that can be parsed back exactly.

Every turn becomes ``<|im_start|>role\\ntext<|im_end|>\\n``. A conversation is first rendered as it
is and parsed again. Turns that don't come back unchanged are escaped: each ``<|`` in a text,
however many backslashes stand between its two characters, gets one backslash more. Should a
conversation still differ, all its turns are escaped, after which no marker can occur in a text.
The parser always takes one backslash away again, so it needs no flag.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TURN = r"\G<\|im_start\|>([^\n]*)\n((?s:.*?))<\|im_end\|>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    """As for texts; a line break, which would end the role, becomes ``<n|``."""
    return F.regexp_replace(F.regexp_replace(role, r"<(\\*)(n?)\|", r"<\\$1$2|"), r"\n", "<n|")


def _unescape_role(role: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(role, r"<n\|", "\n"), r"<\\(\\*)(n?)\|", r"<$1$2|")


def _render(turns: Column) -> Column:
    return F.array_join(F.transform(
        turns, lambda t: F.concat(F.lit(START), t["role"], F.lit("\n"), t["text"], F.lit(END + "\n"))), "")


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text) in their original wording."""
    return F.zip_with(
        F.regexp_extract_all(formatted, F.lit(TURN), 1), F.regexp_extract_all(formatted, F.lit(TURN), 2),
        lambda role, text: F.struct(_unescape_role(role).alias("role"), unescape(text).alias("text")))


def format_conversations(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: ``id_col``, ``formatted``, ``segments``.

    ``segments`` cuts ``formatted`` into pieces of ``text`` with ``in_loss``, which is true for the
    texts of the assistant only; joined, the pieces are ``formatted``. Rows are ordered by turn, then
    by role and text, and repeated rows are repeated turns. A null role or text counts as empty, and
    rows without a conversation id form one conversation. No rows give no conversations.
    """
    def turn(t: Column, role: Column, text: Column) -> Column:
        return F.struct(role.alias("role"), text.alias("text"))

    grouped = rows.select(
        F.col(id_col).alias("id"),
        F.struct(F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"),
                 F.coalesce(F.col(text_col), F.lit("")).alias("text")).alias("t"),
    ).groupBy("id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    source = grouped.select("id", F.transform("t", lambda t: turn(t, t["role"], t["text"])).alias("turns"))
    tried = source.withColumn("back", parse(_render(F.col("turns"))))
    # Both arrays are arguments, so that the parsed one is made once and not again for each turn. It may be longer.
    mended = tried.withColumn("sent", F.slice(F.zip_with("turns", "back", lambda t, b: F.when(
        F.coalesce(b == t, F.lit(False)), t,
    ).otherwise(turn(t, _escape_role(t["role"]), escape(t["text"])))), F.lit(1), F.size("turns")))
    checked = mended.withColumn("same", parse(_render(F.col("sent"))) == F.col("turns"))
    final = checked.withColumn("sent", F.when(F.col("same"), F.col("sent")).otherwise(
        F.transform("turns", lambda t: turn(t, _escape_role(t["role"]), escape(t["text"])))))
    segments = final.select("id", F.flatten(F.transform("sent", lambda t: F.array(
        F.struct(F.concat(F.lit(START), t["role"], F.lit("\n")).alias("text"), F.lit(False).alias("in_loss")),
        F.struct(t["text"].alias("text"), (t["role"] == "assistant").alias("in_loss")),
        F.struct(F.lit(END + "\n").alias("text"), F.lit(False).alias("in_loss")),
    ))).alias("segments"))
    return segments.select(
        F.col("id").alias(id_col), F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"),
        "segments")


def format_digests(rows: DataFrame) -> DataFrame:
    """What can be read back from the formatted conversations, as counts and digests for comparison."""
    done = format_conversations(rows).withColumn("turns", parse(F.col("formatted"))).withColumn(
        "loss", F.array_join(F.transform(
            F.filter("segments", lambda s: s["in_loss"]), lambda s: unescape(s["text"])), ""))
    said = F.array_join(F.transform(
        "turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
