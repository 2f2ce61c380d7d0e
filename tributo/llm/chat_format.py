"""Turns conversations into training examples, one for each assistant turn.

An example's text is the conversation up to and with one assistant turn; only that reply is trained
on. Turns that follow the last reply come in a last example without a trained part, so a
conversation can be read back whole. A turn is written as ``<s>role``, a line break, its text and
``</s>``. Control strings inside a text get a backslash behind their first character, and one more if
they have some already, so removing one restores the text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEGIN, END = "<s>", "</s>"
_CONTROL = r"/?s>|/?INST\]|/?SYS>>|\|[A-Za-z_]+\|>"
_PLAIN, _ESCAPED = rf"([<\[])(\\*)(?={_CONTROL})", rf"([<\[])(\\*)\\(?={_CONTROL})"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _PLAIN, r"$1$2\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2")


def chat_examples(
    conversations: DataFrame, *, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", trained: str = "assistant",
) -> DataFrame:
    """(conv_id, example, text, train_from, train_chars, whole) for each conversation's examples in order.

    ``train_from`` counts code points from 1; ``train_chars`` is null where nothing is trained, and
    ``whole`` marks the example with all turns. Null roles and texts count as empty. Turns without a
    number come first; turns that share one, also repeated rows, are ordered by role and text.
    """
    said = F.struct(
        F.col(turn).cast("long").alias("turn"), F.coalesce(F.col(role).cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
    )
    turns = conversations.select(F.col(conv_id).cast("long").alias("conv_id"), said.alias("t")).groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    written = turns.select("conv_id", F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(BEGIN), F.url_encode(t["role"]), F.lit("\n")).alias("head"), escape(t["text"]).alias("body"), (t["role"] == trained).alias("trained"),
    )).alias("turns"))
    written = written.select(
        "conv_id", "turns", F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "").alias("transcript"),
        F.transform("turns", lambda t: F.char_length(t["head"]) + F.char_length(t["body"]) + len(END)).alias("sizes"),
    )
    # Each turn's end in the transcript, from which its example is cut.
    each = written.select("conv_id", "transcript", F.size("turns").alias("n"), F.posexplode(F.arrays_zip(
        F.transform("turns", lambda t: t["trained"]).alias("trained"), F.transform("turns", lambda t: F.char_length(t["body"])).alias("chars"),
        _running_sum("sizes").alias("upto"),
    )).alias("example", "t"))
    each = each.where(F.col("t")["trained"] | (F.col("example") == F.col("n") - 1))
    return each.select(
        "conv_id", "example", F.left("transcript", F.col("t")["upto"]).alias("text"),
        (F.col("t")["upto"] - len(END) - F.col("t")["chars"] + 1).alias("train_from"),
        F.when(F.col("t")["trained"], F.col("t")["chars"]).alias("train_chars"), (F.col("example") == F.col("n") - 1).alias("whole"),
    )


def _running_sum(sizes: str) -> Column:
    return F.aggregate(sizes, F.array().cast("array<int>"), lambda a, n: F.array_append(a, F.coalesce(F.try_element_at(a, F.lit(-1)), F.lit(0)) + n))


def read_turns(text: Column) -> Column:
    """The (role, text) pairs of a whole example."""
    parts = F.filter(F.split(text, END), lambda x: x != "")
    return F.transform(parts, lambda x: F.struct(
        F.url_decode(F.substring_index(F.substr(x, F.lit(len(BEGIN) + 1)), "\n", 1)).alias("role"),
        unescape(F.substr(x, F.instr(x, "\n") + 1)).alias("text"),
    ))


def digest_examples(examples: DataFrame) -> DataFrame:
    """One row per conversation with digests of its turns and trained replies, both read back from the examples."""
    turns = F.when(F.col("whole"), read_turns(F.col("text")))
    reply = F.when(F.col("train_chars").isNotNull(), unescape(F.substr("text", "train_from", "train_chars")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = examples.select("conv_id", "example", turns.alias("turns"), reply.alias("reply"), F.char_length("text").alias("chars"))
    read = read.select("conv_id", "example", "reply", "chars", F.size("turns").alias("n"), F.sha2(said, 256).alias("digest"))
    replies = F.array_join(F.transform(F.sort_array(F.collect_list(F.when(F.col("reply").isNotNull(), F.struct("example", "reply")))), lambda r: r["reply"]), "")
    whole = read.groupBy("conv_id").agg(F.max("n").cast("long").alias("n_turns"), F.max("digest").alias("turns_sha256"), replies.alias("loss"), F.sum("chars").alias("formatted_chars"))
    return whole.select(
        "conv_id", "n_turns", "turns_sha256", F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars",
    )
