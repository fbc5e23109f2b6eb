"""Format conversations for training from a declarative template, with built-in expressions only."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmix.llm.common import let


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are marked, which roles are trained on, and which role may follow which state.

    ``controls`` are all strings that a text must not contain as such: the template's own marks and those
    of other common templates.  A text keeps them with a backslash after their first character, and every
    backslash of its own doubled; dropping one backslash before any character gives the text back.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>\n"
    trained: tuple[str, ...] = ("assistant",)
    controls: tuple[str, ...] = (
        "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
    )
    # Each state is the role of the last turn; "" is the state before the first.
    turns: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )
    last: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        for control in self.controls:
            for mark in (self.start, self.end):
                if any(control.endswith(mark[:n]) for n in range(1, min(len(mark), len(control)))):
                    raise ValueError(f"the end of {control!r} is the beginning of {mark!r}; a text could join them")


def escape(text: Column, template: ChatTemplate) -> Column:
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for control in template.controls:
        text = F.replace(text, F.lit(control), F.lit(f"{control[0]}\\{control[1:]}"))
    return text


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_chats(rows: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation of ``rows(conv_id, turn, role, text)``.

    Returns ``conv_id``, ``segments`` (``text, loss``: the formatted text in pieces, each with its loss
    flag; only texts of trained roles are under the loss), ``formatted`` (the segments joined) and
    ``valid``: whether the state machine of the template accepts the order of roles.  Conversations with
    another order are formatted all the same.

    Turns are sorted by number, then role, then text; a turn without a number comes first.  Null roles and
    texts count as empty; repeated rows are repeated turns.  Rows without a ``conv_id`` belong to no
    conversation and are left out.
    """
    turns = F.sort_array(
        F.collect_list(F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))
    )

    def pieces(turn: Column) -> Column:
        role = F.replace(escape(turn["role"], template), F.lit("\n"), F.lit("\\\n"))
        segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(
            segment(F.concat(F.lit(template.start), role, F.lit("\n")), F.lit(False)),
            segment(escape(turn["text"], template), turn["role"].isin(*template.trained)),
            segment(F.lit(template.end), F.lit(False)),
        )

    steps = {f"{state}>{role}": role for state, roles in template.turns.items() for role in roles}
    table = F.create_map(*[F.lit(part) for step in steps.items() for part in step])
    refused = F.lit("refused")
    follow = lambda state, role: F.coalesce(F.try_element_at(table, F.concat(state, F.lit(">"), role)), refused)
    return (
        rows.where("conv_id is not null")
        .groupBy("conv_id")
        .agg(turns.alias("turns"))
        .select(
            "conv_id",
            F.flatten(F.transform("turns", pieces)).alias("segments"),
            F.aggregate("turns.role", F.lit(""), follow).isin(*template.last).alias("valid"),
        )
        .select("conv_id", "segments", F.array_join("segments.text", "").alias("formatted"), "valid")
    )


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns of a formatted conversation, ``role, text``, as they were before formatting."""
    marked = F.split(formatted, "\\Q" + template.start + "\\E", -1)

    def turn(piece: Column) -> Column:
        # A role ends at the first line break without a backslash.
        role = F.regexp_extract(piece, r"(?s)^((?:[^\\\n]|\\.)*+)\n", 1)
        return let(
            role,
            lambda role: F.struct(
                unescape(role).alias("role"),
                unescape(
                    F.substr(piece, F.length(role) + 2, F.length(piece) - F.length(role) - 1 - len(template.end))
                ).alias("text"),
            ),
        )

    return F.transform(F.slice(marked, F.lit(2), F.size(marked)), turn)


def chat_digests(chats: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """What formatted conversations hold, read back from them, as counts and checksums.

    Compare these with the same figures of the source to see that formatting lost nothing.
    """
    joined = lambda turns: F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    return (
        chats.withColumn("turns", read_turns(F.col("formatted"), template))
        .withColumn("learned", learned)
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(joined(F.col("turns")), 256).alias("turns_sha256"),
            F.length("learned").cast("long").alias("loss_chars"),
            F.sha2("learned", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
            "valid",
        )
    )
