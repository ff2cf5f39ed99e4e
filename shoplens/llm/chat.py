"""Formatting conversations as training text with a mask of what to learn.

A template says how turns are marked, which roles may follow each other and
whose texts count for the loss.  It is compiled into column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """Marks begin with ``opening``; no text in the output contains it, as ``\\\\`` is put after its first character."""

    begin: str = "<|im_start|>"
    end: str = "<|im_end|>\n"
    opening: str = "<|"
    learned: tuple[str, ...] = ("assistant",)
    # For each state, the roles that may come next; a role is the state after its turn.
    following: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "start": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "tool": ("assistant",),
        }
    )
    last: tuple[str, ...] = ("assistant",)


CHATML = Template()


def escaped(text: Column, template: Template = CHATML) -> Column:
    first, rest = template.opening[0], template.opening[1:]
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(doubled, F.lit(template.opening), F.lit(f"{first}\\{rest}"))


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _state_after(state: Column, role: Column, template: Template) -> Column:
    allowed = F.lit(False)
    for before, roles in template.following.items():
        allowed |= (state == before) & role.isin(*roles)
    return F.when(allowed, role).otherwise(F.lit("refused"))


def format_conversations(turns: DataFrame, template: Template = CHATML) -> DataFrame:
    """One row per conversation: conv_id, ``segments`` of (text, loss), ``in_order`` and ``complete``.

    ``turns`` needs conv_id, turn, role and text; other columns are ignored.
    The segments' texts, one after another, are the training text; ``loss``
    marks those to learn.  Turns are ordered by number, then role and text, so
    repeated rows are turns of their own next to each other.  Null roles and
    texts are empty; a null turn number comes first.  Conversations whose roles
    break the template's order are formatted too, with ``in_order`` false;
    ``complete`` says whether the last turn may end a conversation.  An empty
    table gives no conversations.  A conversation becomes one row, so it must
    fit into a task's memory.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    # A line break in a role would end the first line of its turn.
    def role(t: Column) -> Column:
        return F.replace(escaped(t.role, template), F.lit("\n"), F.lit("\\\n"))

    segments = F.flatten(
        F.transform(
            "turns",
            lambda t: F.array(
                F.struct(F.concat(F.lit(template.begin), role(t), F.lit("\n")).alias("text"), F.lit(False).alias("loss")),
                F.struct(escaped(t.text, template).alias("text"), t.role.isin(*template.learned).alias("loss")),
                F.struct(F.lit(template.end).alias("text"), F.lit(False).alias("loss")),
            ),
        )
    )
    state = F.aggregate("turns", F.lit("start"), lambda state, t: _state_after(state, t.role, template))
    return talks.select("conv_id", segments.alias("segments"), state.alias("state")).select(
        "conv_id",
        "segments",
        (F.col("state") != "refused").alias("in_order"),
        F.col("state").isin(*template.last).alias("complete"),
    )


def training_text(segments: str = "segments") -> Column:
    return F.array_join(F.transform(segments, lambda s: s.text), "")


def read_turns(text: Column, template: Template = CHATML) -> Column:
    """The turns (role, text) that a training text was made from."""
    chunks = F.split(text, rf"\Q{template.begin}\E")
    header = r"(?s)^((?:[^\\\n]|\\.)*+)\n"

    def turn(chunk: Column) -> Column:
        role = F.regexp_extract(chunk, header, 1)
        length = F.length(chunk) - F.length(role) - 1 - len(template.end)
        return F.struct(
            unescaped(role).alias("role"), unescaped(F.substring(chunk, F.length(role) + 2, length)).alias("text")
        )

    return F.transform(F.slice(chunks, F.lit(2), F.size(chunks)), turn)


def learned_text(segments: str = "segments") -> Column:
    """All text under the loss mask as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.loss), lambda s: unescaped(s.text)), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and describe what can be read back: turns, learned text and length."""
    done = format_conversations(turns).withColumn("formatted", training_text())
    done = done.select("*", read_turns(F.col("formatted")).alias("turns"), learned_text().alias("learned"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return done.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "in_order",
        "complete",
    )
