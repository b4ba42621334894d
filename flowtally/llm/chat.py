"""Formatting conversations as training text.

A declarative template names the control strings, the order in which roles may
speak and the roles to learn from. The result is a list of text segments, each
with a flag that says whether the training loss counts it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, functions as F


@dataclass(frozen=True)
class Template:
    """Control strings start with ``<|``, which texts and roles never keep unescaped."""
    turn: str = "<|turn|>"
    text: str = "<|text|>"
    end: str = "<|end|>"
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})


CHAT = Template()


def escape(text: Column) -> Column:
    r"""Double each backslash and turn ``<|`` into ``<\|``."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _in_order(turns: Column, template: Template) -> Column:
    """Run the state machine over the roles; the state is the last role, or ``!`` after a wrong turn."""
    moves = F.array(*[F.lit(f"{state}>{role}") for state, roles in template.follows.items() for role in roles])
    return F.aggregate(turns, F.lit(""), lambda state, turn: F.when(
        F.array_contains(moves, F.concat(state, F.lit(">"), turn["role"])), turn["role"]).otherwise(F.lit("!"))) != "!"


def format_chats(turns: DataFrame, template: Template = CHAT, conversation: str = "conv_id", turn: str = "turn",
                 role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its id, ``segments`` (text, loss) and ``in_order``.

    Turns are sorted by number, rows of equal number by role and text; repeated
    rows are kept. Null roles and texts count as empty. A conversation whose
    roles break the template's order is still formatted, with ``in_order``
    false. Rows without a conversation id form one conversation. A conversation
    becomes one training example and so has to fit in memory.
    """
    rows = turns.select(F.col(conversation), F.struct(
        F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text")).alias("said"))
    chats = rows.groupBy(conversation).agg(F.sort_array(F.collect_list("said")).alias("turns"))

    def segment(value: Column, loss: Column) -> Column:
        return F.struct(value.alias("text"), loss.alias("loss"))

    no = F.lit(False)
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        segment(F.concat(F.lit(template.turn), escape(t["role"]), F.lit(template.text)), no),
        segment(escape(t["text"]), t["role"].isin(*template.learned)), segment(F.lit(template.end), no))))
    return chats.select(conversation, segments.alias("segments"), _in_order(F.col("turns"), template).alias("in_order"))


def read_turns(formatted: Column, template: Template = CHAT) -> Column:
    """The (role, text) turns of a formatted conversation, with escapes undone."""
    turns = F.filter(F.split(formatted, rf"\Q{template.end}\E", -1), lambda t: t != "")
    return F.transform(turns, lambda t: F.struct(
        unescape(F.substring_index(F.substring(t, len(template.turn) + 1, 2**31 - 1), template.text, 1)).alias("role"),
        unescape(F.substring_index(t, template.text, -1)).alias("text")))


def chat_digests(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """Format conversations and describe what can be read back from the result."""
    chats = format_chats(turns, template).select(
        "conv_id", "in_order", F.array_join("segments.text", "").alias("formatted"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
        .alias("learned"))
    said = read_turns(F.col("formatted"), template)
    return chats.withColumn("said", said).select(
        "conv_id", F.size("said").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("said", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""),
               256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "in_order")
