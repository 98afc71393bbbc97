"""Rendering conversations as training text that can be read back exactly.

A turn is written as ``<|im_start|>role``, a line break, its text and ``<|im_end|>``. Control
strings inside a role or text would be taken for markup, so a rendered conversation is parsed
again and compared with its source; where they differ, its content is escaped. Everything is
expressed in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
# Strings that chat templates and tokenizers treat as markup: an escape is a backslash after the
# first character, and each level of escaping adds one.
_CONTROL = r"([<\[])(\\*)(\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\]|</?SYS>>)"
_ESCAPED = r"([<\[])\\(\\*)(\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def _escape_role(role: Column) -> Column:
    """A role ends at the line break, so one inside it is written as ``\\n``."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def _read_role(role: Column) -> Column:
    marked = F.replace(unescape(role), F.lit("\\\\"), F.lit("\\\0"))
    return F.replace(F.replace(marked, F.lit("\\n"), F.lit("\n")), F.lit("\\\0"), F.lit("\\"))


def render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit(OPEN), t["role"], F.lit("\n"), t["text"], F.lit(CLOSE))), "")


def parse(formatted: Column) -> Column:
    """Turns of a rendered conversation, with the written form of each text as ``raw``."""
    pieces = F.split(formatted, r"<\|im_end\|>")
    whole = F.slice(pieces, 1, F.greatest(F.size(pieces) - 1, F.lit(0)))

    def turn(piece: Column) -> Column:
        body = F.substring(piece, F.lit(len(OPEN) + 1), F.length(piece))
        role = F.substring_index(body, "\n", 1)
        raw = F.substring(body, F.length(role) + 2, F.length(body))
        return F.struct(_read_role(role).alias("role"), unescape(raw).alias("text"), raw.alias("raw"))

    return F.transform(whole, turn)


def _content(turns: Column) -> Column:
    return F.transform(turns, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))


def format_conversations(messages: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: its id, ``formatted`` text, the ``turns`` read back from it and
    ``loss_runs``, the lengths of text outside and inside the loss mask by turns.

    The mask covers the written text of every assistant turn. Turns are ordered by number, equal
    or null numbers by role and text; repeated rows are repeated turns. Null roles and texts
    count as empty. An empty table gives an empty result.
    """
    empty = F.lit("")
    message = F.struct(F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), empty).alias("role"),
                       F.coalesce(F.col(text_col), empty).alias("text"))
    gathered = messages.select(F.col(conv_col), message.alias("m")).groupBy(conv_col).agg(F.sort_array(F.collect_list("m")).alias("m"))
    source = gathered.select(conv_col, _content(F.col("m")).alias("source"))
    plain = source.withColumn("plain", render(F.col("source")))
    escaped = F.transform("source", lambda t: F.struct(_escape_role(t["role"]).alias("role"), escape(t["text"]).alias("text")))
    safe = ~plain["plain"].rlike(r"\\") & (_content(parse(F.col("plain"))) == F.col("source")) \
        & (escape(F.array_join(F.col("source.text"), " ")) == F.array_join(F.col("source.text"), " "))
    formatted = plain.select(conv_col, F.when(safe, F.col("plain")).otherwise(render(escaped)).alias("formatted"))
    read = formatted.select(conv_col, "formatted", parse(F.col("formatted")).alias("turns"))
    around = len(OPEN) + 1
    runs = F.flatten(F.transform("turns", lambda t: F.when(
        t["role"] == "assistant", F.array(F.lit(around) + F.length(_escape_role(t["role"])), F.length(t["raw"]), F.lit(len(CLOSE)), F.lit(0)))
        .otherwise(F.array(F.lit(around + len(CLOSE)) + F.length(_escape_role(t["role"])) + F.length(t["raw"]), F.lit(0)))))
    return read.select(conv_col, "formatted", "turns", runs.alias("loss_runs"))


def under_mask(formatted: Column, loss_runs: Column) -> Column:
    """The pieces of ``formatted`` inside the loss mask, as they are written."""
    start = F.struct(F.lit(1).alias("at"), F.array().cast("array<string>").alias("pieces"))
    pairs = F.transform(F.sequence(F.lit(0), F.size(loss_runs) - 2, F.lit(2)), lambda i: F.struct(
        F.get(loss_runs, i).alias("outside"), F.get(loss_runs, i + 1).alias("inside")))
    pairs = F.when(F.size(loss_runs) > 0, pairs)
    return F.aggregate(pairs, start, lambda done, run: F.struct(
        (done["at"] + run["outside"] + run["inside"]).alias("at"),
        F.when(run["inside"] > 0, F.array_append(done["pieces"], F.substring(formatted, done["at"] + run["outside"], run["inside"])))
        .otherwise(done["pieces"]).alias("pieces")), lambda done: done["pieces"])


def conversation_digest(formatted: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """Counts and checksums of what formatted conversations read back as, and of the text to learn,
    which is cut from the formatted text by the loss mask."""
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform(under_mask(F.col("formatted"), F.col("loss_runs")), unescape), "")
    learned = F.coalesce(learned, F.lit(""))
    return formatted.select(conv_col, F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
                            F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
                            F.length("formatted").cast("long").alias("formatted_chars"))
