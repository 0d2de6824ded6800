"""Conversations as training examples: every assistant turn becomes a target, with all turns before it as context.

A formatted conversation is a row of turns, `<|turn|>role<|text|>text<|end|>`. Control strings in roles and texts, those
of other common templates included, get a backslash after their first character, and backslashes are doubled, so that
text can never pass for a mark and every text can be restored.

The context of an example is a prefix of its conversation. `expand_replies` finds the prefixes and `with_context` writes
them out. The examples of a conversation share their beginnings and stand next to each other, so that they compress well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballotlake.llm.tables import stored

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: First characters of control strings: <|...|>, <s>, </s>, <<SYS>>, <</SYS>>, [INST], [/INST].
CONTROL = r"<(?=\||/?s>|</?SYS>>)|\[(?=/?INST\])"


def escaped(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), f"({CONTROL})", r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, n_turns, formatted, replies) for turns (conv_id, turn, role, text).

    Turns stand in the order of `turn`, nulls first, then of role and text; repeated rows stay. Null roles and texts are
    empty. Rows with a null conv_id form one conversation. `replies` has a row for each assistant turn: its place in the
    conversation, from 0, and the number of characters before its text, which are its context.
    """
    piece = F.concat(F.lit(TURN), escaped(F.coalesce("role", F.lit(""))), F.lit(TEXT))
    rows = turns.select("conv_id", "turn", "role", "text", piece.alias("head"), escaped(F.coalesce("text", F.lit(""))).alias("body"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    length = F.length("head") + F.length("body") + len(END)
    placed = rows.select(
        "conv_id",
        (F.row_number().over(order) - 1).alias("place"),
        (F.sum(length.cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.length("body") - len(END)).alias("context"),
        F.concat("head", "body", F.lit(END)).alias("piece"),
        (F.col("role") == "assistant").alias("reply"),
    )
    grouped = placed.groupBy("conv_id").agg(
        F.count("*").alias("n_turns"),
        F.sort_array(F.collect_list(F.struct("place", "piece"))).alias("pieces"),
        F.sort_array(F.collect_list(F.when(F.col("reply"), F.struct("place", "context")))).alias("replies"),
    )
    return grouped.select("conv_id", "n_turns", F.array_join("pieces.piece", "").alias("formatted"), "replies")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text), unescaped."""
    parts = F.split(formatted, r"<\|end\|>")
    return F.transform(
        F.slice(parts, 1, F.size(parts) - 1),
        lambda x: F.struct(
            unescaped(F.substring_index(F.substring(x, len(TURN) + 1, 2**31 - 1), TEXT, 1)).alias("role"),
            unescaped(F.substring_index(x, TEXT, -1)).alias("text"),
        ),
    )


def expand_replies(conversations: DataFrame) -> DataFrame:
    """One example for each assistant turn: (conv_id, place, context, reply), with the length of its context; only `reply` is to be learnt."""
    turns = conversations.select("conv_id", "replies", read_turns(F.col("formatted")).alias("turns"))
    replies = F.transform("replies", lambda r: F.struct(r["place"].alias("place"), r["context"].alias("context"), F.get("turns", r["place"])["text"].alias("reply")))
    return turns.select("conv_id", F.inline(replies))


def with_context(examples: DataFrame, conversations: DataFrame) -> DataFrame:
    """Examples with their context written out, as (conv_id, place, prompt, reply)."""
    texts = conversations.select(F.col("conv_id").alias("id"), "formatted")
    prompt = F.expr("substring(formatted, 1, cast(context as int))").alias("prompt")
    return examples.join(texts, examples["conv_id"].eqNullSafe(texts["id"])).select("conv_id", "place", prompt, "reply")


def training_examples(conversations: DataFrame) -> DataFrame:
    """All examples of formatted conversations with their whole contexts, as a stored table (conv_id, place, prompt, reply)."""
    return stored(with_context(expand_replies(conversations), conversations), "examples", compression="zstd")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, write their examples, read both back and describe them: their turns, contexts and the text that is to be learnt."""
    conversations = stored(format_conversations(turns), "conversations")
    told = F.array_join(F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    whole = conversations.select(
        "conv_id", "n_turns", F.sha2(told, 256).alias("turns_sha256"), F.length("formatted").cast("long").alias("formatted_chars")
    )
    replies = F.array_join(F.sort_array(F.collect_list(F.struct("place", "reply")))["reply"], "")
    learnt = training_examples(conversations).groupBy(F.col("conv_id").alias("id")).agg(
        replies.alias("loss"), F.count("*").alias("n_examples"), F.sum(F.length("prompt").cast("long")).alias("context_chars")
    )
    loss = F.coalesce("loss", F.lit(""))
    return whole.join(learnt, whole["conv_id"].eqNullSafe(learnt["id"]), "left").select(
        "conv_id", "n_turns", "turns_sha256", F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars",
        F.coalesce("n_examples", F.lit(0)).alias("n_examples"), F.coalesce("context_chars", F.lit(0)).alias("context_chars"),
    )
