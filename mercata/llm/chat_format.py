"""Render conversations as training text that a deterministic parser reads back unchanged.

Grammar: a conversation is a run of turns, and a turn is ``<s>role``, a line feed, the text and
``</s>``. Roles are URL-encoded. The control strings below may not stand inside a text; escaping puts one
more backslash after their first character, and reading takes one away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: ``<s>``, ``</s>``, ``[INST]`` and ``[/INST]``, with any number of backslashes inside.
_CONTROL = r"(/?s>|/?INST\])"
_INSIDE = r"[<\[]\\*" + _CONTROL
_OPEN, _CLOSE = "<s>", "</s>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(_OPEN), F.url_encode(role), F.lit("\n"), text, F.lit(_CLOSE))


def parse_turns(formatted: Column) -> Column:
    """The turns of a rendered conversation, as an array of ``role`` and ``text``."""
    pieces = F.split(formatted, _CLOSE)
    return F.transform(F.slice(pieces, 1, F.greatest(F.size(pieces) - 1, F.lit(0))), lambda piece: F.struct(
        F.url_decode(F.substring_index(F.substr(piece, F.lit(len(_OPEN) + 1)), "\n", 1)).alias("role"),
        unescape(F.substr(piece, F.instr(piece, F.lit("\n")) + 1)).alias("text")))


def format_chats(conversations: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: its rendered text ``formatted`` and ``loss_spans``.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; turns stand in the order of ``turn``,
    nulls first, ties by role and text, and repeated rows all stay. A null role or text is empty. Each turn is first rendered as it is and read
    back; a text that does not come back identical or shows a control string is escaped. The whole conversation is then read
    back and compared with its source, and a difference stops the job. ``loss_spans`` holds
    start and end (exclusive, in code points of ``formatted``) of each text by ``learned_role``.
    """
    turns = conversations.select("conv_id", "turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                                 F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    same = (parse_turns(_render(F.col("role"), F.col("text"))) == F.array(F.struct("role", "text"))) \
        & ~F.col("text").rlike(_INSIDE)
    turns = turns.withColumn("body", F.when(same, F.col("text")).otherwise(escape(F.col("text")))) \
        .withColumn("piece", _render(F.col("role"), F.col("body")))
    running = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.length("piece").cast("bigint")).over(running)
    turns = turns.withColumn("end", end - len(_CLOSE)).withColumn("start", F.col("end") - F.length("body"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(
        F.struct("end", "start", "role", "text", "piece"))).alias("turns"))
    spans = F.transform(F.filter("turns", lambda t: t["role"] == learned_role),
                        lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end")))
    whole = whole.select("conv_id", F.array_join(F.transform("turns", lambda t: t["piece"]), "").alias("formatted"),
                         spans.alias("loss_spans"),
                         F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("source"))
    kept = parse_turns(F.col("formatted")) == F.col("source")
    return whole.select("conv_id", F.when(kept, F.col("formatted")).otherwise(
        F.raise_error(F.lit("a conversation does not survive its round trip"))).alias("formatted"), "loss_spans")


def chat_digests(chats: DataFrame) -> DataFrame:
    """Read rendered conversations back and digest their turns and the text under the loss mask."""
    learned = F.array_join(F.transform("loss_spans", lambda s: unescape(F.substr(
        F.col("formatted"), (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select("conv_id", "formatted", parse_turns(F.col("formatted")).alias("turns"), learned.alias("learned")) \
        .select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
                F.length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                F.length("formatted").cast("bigint").alias("formatted_chars"))
