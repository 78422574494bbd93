"""Chat formatting: conversations as one text with marked turns and a loss mask."""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Turn:
    opens: str
    closes: str
    loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """What surrounds the text of each role, and which role may follow which.

    ``other`` marks turns of roles without an entry; the role's name then
    stands between its ``opens`` and ``named``.
    """

    turns: dict[str, Turn] = field(default_factory=lambda: {
        "system": Turn("<<SYS>>", "<</SYS>>"),
        "user": Turn("[INST]", "[/INST]"),
        "assistant": Turn("<s>", "</s>", loss=True),
    })
    other: Turn = Turn("<|role|>", "<|end|>")
    named: str = "<|text|>"
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    last: tuple[str, ...] = ("assistant",)

    @property
    def controls(self) -> list[str]:
        marks = [self.named, self.other.opens, self.other.closes]
        return marks + [m for t in self.turns.values() for m in (t.opens, t.closes)]

    def quoted(self) -> re.Pattern:
        """A control string with any number of backslashes after its first character."""
        return re.compile("|".join(f"(?<={re.escape(m[0])})(?=\\\\*{re.escape(m[1:])})" for m in self.controls))

    def escape(self, text: str) -> str:
        """Add one backslash inside every control string, escaped ones included."""
        return self.quoted().sub(r"\\", text)

    def unescape(self, text: str) -> str:
        return re.sub("|".join(f"(?<={re.escape(m[0])})\\\\(?=\\\\*{re.escape(m[1:])})" for m in self.controls), "", text)

    def valid(self, roles: list[str]) -> bool:
        """Run the roles through the state machine; the state is the last role."""
        state = ""
        for role in roles:
            if role not in self.follows.get(state, ()):
                return False
            state = role
        return state in self.last

    def segments(self, turns: list[tuple[str, str]]) -> list[tuple[str, bool]]:
        """Texts in output order, each with its loss flag."""
        out = []
        for role, text in turns:
            turn = self.turns.get(role)
            if turn is None:
                turn = self.other
                out.append((turn.opens + self.escape(role) + self.named, False))
            else:
                out.append((turn.opens, False))
            out += [(self.escape(text), turn.loss), (turn.closes, False)]
        return out

    def read(self, formatted: str) -> list[tuple[str, str]]:
        """The turns of a formatted conversation."""
        known = {t.opens: (role, t.closes) for role, t in self.turns.items()}
        opening = re.compile("|".join(map(re.escape, [*known, self.other.opens])))
        turns, at = [], 0
        while at < len(formatted):
            mark = opening.match(formatted, at)
            if mark is None:
                raise ValueError(f"no turn starts at character {at}")
            at = mark.end()
            if mark[0] in known:
                role, closes = known[mark[0]]
            else:
                end = formatted.index(self.named, at)
                role, closes, at = self.unescape(formatted[at:end]), self.other.closes, end + len(self.named)
            end = formatted.index(closes, at)
            turns.append((role, self.unescape(formatted[at:end])))
            at = end + len(closes)
        return turns


_TURNS = "array<struct<role: string, text: string>>"
_SEGMENTS = "array<struct<text: string, loss: boolean>>"


def format_chats(conversations: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation: conv_id, ``valid``, ``segments`` and ``formatted``.

    Turns are ordered by ``turn``, then role and text, so ties and repeated
    rows have a fixed order. A null role or text reads as empty. ``valid``
    tells whether the roles follow the template's order; other conversations
    are formatted all the same. A conversation is one output text, so its turns
    meet in one row.
    """

    def build(turns: pa.Array) -> pa.Array:
        out = []
        for conversation in turns.to_pylist():
            pairs = [(t["role"], t["text"]) for t in conversation]
            out.append({"valid": template.valid([r for r, _ in pairs]),
                        "segments": [{"text": t, "loss": loss} for t, loss in template.segments(pairs)]})
        segment = pa.struct([("text", pa.string()), ("loss", pa.bool_())])
        return pa.array(out, pa.struct([("valid", pa.bool_()), ("segments", pa.list_(segment))]))

    empty = F.lit("")
    turn = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    grouped = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("_turns"))
    turns = F.transform("_turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return (
        grouped.withColumn("_chat", F.arrow_udf(build, f"valid boolean, segments {_SEGMENTS}")(turns))
        .select("conv_id", "_chat.valid", "_chat.segments",
                F.array_join(F.transform("_chat.segments", lambda s: s["text"]), "").alias("formatted"))
    )


def read_chat(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns (role, text) of formatted conversations."""

    def parse(texts: pa.Array) -> pa.Array:
        turns = [[{"role": r, "text": t} for r, t in template.read(x)] for x in texts.to_pylist()]
        return pa.array(turns, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))

    return F.arrow_udf(parse, _TURNS)(formatted)


def chat_digests(conversations: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format conversations and describe what reading the output back gives.

    Per conversation: its turns, the text under the loss mask and the length
    of the formatted text. Equal digests prove that no turn or mask was lost.
    """
    # Segments under the loss mask are unescaped one by one, as each is a text of its own.
    def unescape_all(lists: pa.Array) -> pa.Array:
        return pa.array(["".join(template.unescape(t) for t in texts) for texts in lists.to_pylist()], pa.string())

    chats = format_chats(conversations, template)
    learnt = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: s["text"])
    read = chats.select(
        "conv_id", "valid", F.length("formatted").cast("long").alias("formatted_chars"),
        read_chat(F.col("formatted"), template).alias("turns"), F.arrow_udf(unescape_all, "string")(learnt).alias("loss"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars", "valid")
