"""Format conversations with a chat template and find where each turn ended up.

A template is a black box: a function from a list of turns to one string. To
learn where it puts a turn, the turns before it are rendered with and without
it; what the longer output adds is the turn's span. If the longer output does
not begin with the shorter one, the template rewrites history, which is
reported for that turn.

Where an assistant's text lies within its span is learned in the same way: the
turn is rendered once more with a marker in place of the text.

Conversations are sorted within partitions and read as a stream. A turn is
rendered after the conversation's first turn and a bounded number of recent
ones, so the time per turn does not depend on a conversation's length. To notice
templates that look farther back, the whole conversation is rendered each time
its number of turns has doubled, and at its end, and compared with the spans.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
CONTEXT_TURNS = 16
MARK = "\ue000"  # a character for private use

# Strings with a meaning in chat templates: <|...|>, <s>, </s>, [INST] and [/INST].
_CONTROL = re.compile(r"([<\[])(\\*)(?=\||/?s>|/?INST\])")
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """Put a backslash behind the first character of control strings, also of escaped ones."""
    return _CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(_CONTROL.pattern.replace(r"\\*", r"\\+"), lambda m: m[1] + m[2][1:], text)


def markup(turns: list[Turn]) -> str:
    """The default template: ``<|im_start|>role``, a new line, the escaped text and ``<|im_end|>`` per turn."""
    return "".join(f"<|im_start|>{_one_line(role)}\n{escape(text)}<|im_end|>\n" for role, text in turns)


def _one_line(role: str) -> str:
    return escape(role.replace("%", "%25").replace("\n", "%0A"))


def read_turn(span: str) -> Turn:
    """The turn that the default template wrote as ``span``."""
    role, text = _TURN.fullmatch(span).groups()
    return unescape(role).replace("%0A", "\n").replace("%25", "%"), unescape(text)


def locate_turn(template: Callable[[list[Turn]], str], before: list[Turn], turn: Turn) -> tuple[str, bool]:
    """What ``turn`` adds to the rendered turns ``before`` it, and whether it rewrites them."""
    old, new = template(before) if before else "", template([*before, turn])
    if new.startswith(old):
        return new[len(old) :], False
    return new[len(os.path.commonprefix((old, new))) :], True


def locate_text(template: Callable[[list[Turn]], str], before: list[Turn], turn: Turn, span: str) -> tuple[int, int] | None:
    """Where in its span the text of ``turn`` lies, as the template renders it; None if it is not there in one piece."""
    mark = MARK
    while mark in span:
        mark += MARK
    head, found, tail = locate_turn(template, before, (turn[0], mark))[0].partition(mark)
    if not found or len(head) + len(tail) > len(span) or not (span.startswith(head) and span.endswith(tail)):
        return None
    return len(head), len(span) - len(tail)


class _Conversation:
    """The turns of one conversation so far, and a digest of their spans."""

    def __init__(self, template: Callable[[list[Turn]], str], context: int):
        self.template, self.context = template, context
        self.turns, self.recent, self.spans = [], [], hashlib.sha256()

    def add(self, turn: Turn) -> tuple[str, tuple[int | None, int | None], bool]:
        """The turn's span, its loss mask, and whether it rewrites earlier turns."""
        if len(self.recent) > 2 * self.context:
            self.recent = [self.recent[0], *self.recent[-self.context :]]
        span, rewrites = locate_turn(self.template, self.recent, turn)
        mask = locate_text(self.template, self.recent, turn, span) if turn[0] == "assistant" else None
        self.recent.append(turn)
        self.turns.append(turn)
        self.spans.update(span.encode("utf-8", "surrogatepass"))
        if len(self.turns).bit_count() == 1:
            rewrites |= self.rewritten()
        return span, mask or (None, None), rewrites

    def rewritten(self) -> bool:
        """Whether the whole conversation renders to anything else than its spans."""
        if len(self.turns) <= self.context:
            return False  # every turn was rendered after all others
        whole = self.template(self.turns).encode("utf-8", "surrogatepass")
        return hashlib.sha256(whole).digest() != self.spans.digest()


def format_turns(
    conversations: DataFrame,
    template: Callable[[list[Turn]], str] = markup,
    context: int = CONTEXT_TURNS,
) -> DataFrame:
    """``conv_id, place, role, formatted, loss_start, loss_end, rewrites``: one row per turn.

    Turns are ordered by ``turn``, ties by role and text, and numbered from 0
    in ``place``; null roles and texts count as empty, and repeated rows are
    turns of their own. The loss mask of an assistant's turn covers its text as
    the template renders it, in characters of ``formatted``; it is null for
    other turns. ``rewrites`` marks turns at which earlier ones were found to be rendered
    differently than before; the turns of one conversation are kept in memory for that.
    A conversation's rows stay together in order.
    Other columns are ignored; an empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last row is held back until it is known whether the conversation goes on.
        current, conversation, rows = object(), None, []

        def end() -> None:
            if conversation and conversation.rewritten():
                rows[-1] = (*rows[-1][:-1], True)

        for batch in batches:
            for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if conv_id != current:
                    end()
                    current, place, conversation = conv_id, 0, _Conversation(template, context)
                span, mask, rewrites = conversation.add((role, text))
                rows.append((conv_id, place, role, span, *mask, rewrites))
                place += 1
            yield _record(rows[:-1])
            rows = rows[-1:]
        end()
        yield _record(rows)

    def _record(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * len(schema)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    schema = pa.schema(
        [("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("formatted", pa.string()),
         ("loss_start", pa.int64()), ("loss_end", pa.int64()), ("rewrites", pa.bool_())]
    )
    text = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    rows = conversations.select(F.col("conv_id").cast("long"), "turn", *text)
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(
        run, "conv_id long, place long, role string, formatted string, loss_start long, loss_end long, rewrites boolean"
    )


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars, rewrites`` per conversation.

    Everything is read back from text that ``format_turns`` made with the
    default template, whose row order is needed: the digests of all turns
    (role, new line, text, new line) and of the text under the loss mask show
    whether formatting lost anything.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if row["place"] == 0:
                    if conversation:
                        done.append(conversation)
                    conversation = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0, False]
                span = row["formatted"]
                masked = unescape(span[row["loss_start"] : row["loss_end"]]) if row["loss_start"] is not None else ""
                conversation[1] += 1
                conversation[2].update("".join(f"{part}\n" for part in read_turn(span)).encode("utf-8", "surrogatepass"))
                conversation[3] += len(masked)
                conversation[4].update(masked.encode("utf-8", "surrogatepass"))
                conversation[5] += len(span)
                conversation[6] |= row["rewrites"]
            yield _digests(done)
        yield _digests([conversation] if conversation else [])

    return formatted.mapInArrow(
        run,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, rewrites boolean",
    )


def _digests(rows: list[list]) -> pa.RecordBatch:
    values = [[x.hexdigest() if hasattr(x, "hexdigest") else x for x in row] for row in rows]
    kinds = {
        "conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(),
        "loss_sha256": pa.string(), "formatted_chars": pa.int64(), "rewrites": pa.bool_(),
    }
    columns = list(zip(*values)) or [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], names=list(kinds))
