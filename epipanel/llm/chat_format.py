"""Chat transcripts as training text with a loss mask.

A template is a black box that renders a list of (role, text) turns. Where
each turn lies in the output is found by rendering one turn more each time and
comparing: what is new belongs to that turn. A template that changes what it
wrote for earlier turns is detected and refused.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

# Strings with a meaning to the template, each with its escaped form.
CONTROL = {"\\": "\\\\", "<s>": "\\s", "</s>": "\\e", "[INST]": "\\i", "[/INST]": "\\j"}
ORIGINAL = {escaped: control for control, escaped in CONTROL.items()}
CONTROL_PATTERN = re.compile("|".join(map(re.escape, CONTROL)))
ESCAPED_PATTERN = re.compile(r"\\.", re.DOTALL)
LEARNED_ROLE = "assistant"


def escape(text: str) -> str:
    """The text without control strings; ``unescape`` brings them back."""
    return CONTROL_PATTERN.sub(lambda found: CONTROL[found[0]], text)


def unescape(text: str) -> str:
    return ESCAPED_PATTERN.sub(lambda found: ORIGINAL[found[0]], text)


def instruction_template(turns: list[Turn]) -> str:
    """Each turn between ``<s>`` and ``</s>``, its role in ``[INST]`` marks."""
    return "".join(f"<s>[INST]{escape(role)}[/INST]{escape(text)}</s>" for role, text in turns)


class HistoryRewritten(ValueError):
    """The template changed its output for earlier turns."""


def _added(template: Template, turns: list[Turn], before: str) -> str:
    output = template(turns)
    if not output.startswith(before):
        raise HistoryRewritten(f"turn {len(turns)} changes what was rendered before it")
    return output[len(before) :]


def render_turn(template: Template, history: list[Turn], turn: Turn, before: str) -> tuple[str, int, int]:
    """What the turn adds to ``before``, the rendered history, and where in it the turn's
    text begins and ends. The text is found by rendering the turn with two
    other texts: the output up to where these differ stands before it."""
    added = _added(template, [*history, turn], before)
    one, other = (_added(template, [*history, (turn[0], probe)], before) for probe in "01")
    begin = next((i for i, (a, b) in enumerate(zip(one, other)) if a != b), None)
    if begin is None:
        raise ValueError("the template leaves out the text of a turn")
    return added, begin, len(added) - (len(one) - begin - 1)


def format_conversations(df: DataFrame, template: Template = instruction_template) -> DataFrame:
    """Render conversations turn by turn.

    ``df`` has conv_id, turn, role and text; other columns are ignored. Turns
    are ordered by turn (null first), then role and text; a null role or text counts
    as empty and repeated rows are turns of their own. Returns a row per turn:
    conv_id, position, start (of the turn in the conversation's output),
    formatted, text_begin and text_end (within formatted) and in_loss (for an
    assistant's text). Rows of a conversation are together and in order. An
    empty table gives no rows.

    The template is always given the whole conversation up to a turn, so it may
    number turns or look back at any of them. One task therefore holds a
    conversation, and its work grows with the square of the number of turns.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, history, output = None, [], ""
        for batch in batches:
            rows = []
            for conv_id, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if conv_id != current:
                    current, history, output = conv_id, [], ""
                turn = (role or "", text or "")
                formatted, begin, end = render_turn(template, history, turn, output)
                rows.append((conv_id, len(history), len(output), formatted, begin, end, turn[0] == LEARNED_ROLE))
                history.append(turn)
                output += formatted
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), FORMATTED.types)], FORMATTED.names)

    ordered = df.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(
        run, "conv_id long, position long, start long, formatted string, text_begin int, text_end int, in_loss boolean"
    )


FORMATTED = pa.schema([
    ("conv_id", pa.int64()), ("position", pa.int64()), ("start", pa.int64()), ("formatted", pa.string()),
    ("text_begin", pa.int32()), ("text_end", pa.int32()), ("in_loss", pa.bool_()),
])
ROLE = re.compile(r"<s>\[INST\](.*)\[/INST\]", re.DOTALL)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read conversations back from ``format_conversations`` with the default
    template: per conversation the number of turns, a digest of all roles and
    texts, length and digest of the text under the loss mask, and the length
    of the whole output. Expects the rows in the order in which they were made."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), DIGESTS.types)], DIGESTS.names)

        current, turns = None, 0
        for batch in batches:
            rows = []
            for row in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "formatted", "text_begin", "text_end", "in_loss"))):
                conv_id, output, begin, end, in_loss = row
                if turns and conv_id != current:
                    rows.append((current, turns, everything.hexdigest(), loss_chars, loss.hexdigest(), chars))
                    turns = 0
                if not turns:
                    current, everything, loss, loss_chars, chars = conv_id, hashlib.sha256(), hashlib.sha256(), 0, 0
                role, text = unescape(ROLE.fullmatch(output[:begin])[1]), unescape(output[begin:end])
                everything.update(f"{role}\n{text}\n".encode())
                if in_loss:
                    loss.update(text.encode())
                    loss_chars += len(text)
                turns, chars = turns + 1, chars + len(output)
            if rows:
                yield result(rows)
        if turns:
            yield result([(current, turns, everything.hexdigest(), loss_chars, loss.hexdigest(), chars)])

    return formatted.mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )


DIGESTS = pa.schema([
    ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
    ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
])
