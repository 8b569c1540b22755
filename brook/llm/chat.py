"""Training examples from conversations: one for each assistant reply, with all turns before it as context.

A turn is written as ``<turn role``, a line break, its text, ``</turn>`` and a line break. Backslashes
in roles and texts are doubled, and ``</turn>`` and a line break in a role get one, so every conversation
can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brook.llm.storage import stored

OPEN, CLOSE = "<turn ", "</turn>\n"
#: What is escaped in a text and in a role, after backslashes are doubled.
TEXT_ESCAPE = {"</turn>": "<\\/turn>"}
ROLE_ESCAPE = TEXT_ESCAPE | {"\n": "\\n"}


def escape(value: Column, escapes: dict[str, str]) -> Column:
    for plain, escaped in {"\\": "\\\\", **escapes}.items():
        value = F.replace(value, F.lit(plain), F.lit(escaped))
    return value


def unescape(value: Column, escapes: dict[str, str]) -> Column:
    def part(x: Column) -> Column:
        for plain, escaped in escapes.items():
            x = F.replace(x, F.lit(escaped), F.lit(plain))
        return x

    return F.array_join(F.transform(F.split(value, r"\\\\", -1), part), "\\")


def reply_examples(conversations: DataFrame) -> DataFrame:
    """An example for each assistant turn: conv_id, example (from 1), text, loss_start and loss_end.

    The text has all turns up to the reply; only the reply's own text, from code point loss_start to
    before loss_end, is trained on. Turns after the last reply make one more example without anything
    to train on, so that the output holds whole conversations. Turns are ordered by ``turn`` (null
    first), then role and text; repeated rows are repeated turns; null texts and roles are empty; a null
    conv_id is one conversation; other columns are ignored. As contexts repeat earlier turns, output
    grows with the square of a conversation's length, which is this format's nature.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", role.alias("role"), text.alias("text"))
    whole = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def head(x: Column) -> Column:
        return F.concat(F.lit(OPEN), escape(x["role"], ROLE_ESCAPE), F.lit("\n"))

    written = F.transform("turns", lambda x: F.concat(head(x), escape(x["text"], TEXT_ESCAPE), F.lit(CLOSE)))
    ends = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i: (F.element_at("turns", i)["role"] == "assistant") | (i == F.size("turns")))
    last = F.element_at("turns", F.col("end"))
    loss_end = F.length("text") - F.when(last["role"] == "assistant", F.lit(len(CLOSE))).otherwise(F.lit(0))
    size = F.when(last["role"] == "assistant", F.length(escape(last["text"], TEXT_ESCAPE))).otherwise(F.lit(0))
    return (
        whole.select("conv_id", "turns", written.alias("written"), F.posexplode(ends).alias("example", "end"))
        .withColumn("text", F.array_join(F.slice("written", F.lit(1), F.col("end")), ""))
        .select("conv_id", (F.col("example") + 1).alias("example"), "text", (loss_end - size).alias("loss_start"), loss_end.alias("loss_end"))
    )


def read_turns(text: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""

    def turn(x: Column) -> Column:
        role = F.substring_index(x, "\n", 1)
        return F.struct(
            unescape(F.substr(role, F.lit(len(OPEN) + 1)), ROLE_ESCAPE).alias("role"),
            unescape(F.substr(x, F.length(role) + 2), TEXT_ESCAPE).alias("text"),
        )

    parts = F.split(text, CLOSE, -1)
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format all conversations, read the output back and describe each conversation from it."""
    loss = unescape(F.substr("text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")), TEXT_ESCAPE)
    found = (
        stored(reply_examples(conversations), "chat")
        .groupBy("conv_id")
        .agg(
            F.max_by("text", "example").alias("text"),
            F.array_sort(F.collect_list(F.struct("example", loss.alias("loss")))).alias("losses"),
            F.sum(F.length("text")).cast("long").alias("formatted_chars"),
        )
        .select("conv_id", read_turns(F.col("text")).alias("turns"), F.array_join("losses.loss", "").alias("loss"), "formatted_chars")
    )
    turns = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    return found.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars",
    )
