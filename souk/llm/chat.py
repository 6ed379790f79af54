"""Chat examples by prefix-target expansion.

Every assistant turn makes an example of its own: all turns before it are
context, and only its text is trained on. Turns are marked by control strings.
Where a text holds such a string itself, a backslash is put into it, which
reading takes out again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

START, END = "<|im_start|>", "<|im_end|>"
EXAMPLE_CHARS = 1 << 21
"""Characters of examples that a task hands on at once."""

EXAMPLES = "conv_id long, example int, text string, loss_start long, loss_end long"
SUMMARY = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escape(text: str) -> str:
    """``text`` without control strings: ``<`` and ``|`` are kept apart by one more backslash."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def _escape_role(role: str) -> str:
    return escape(role.replace("%", "%25").replace("\n", "%0A"))


def _unescape_role(role: str) -> str:
    return unescape(role).replace("%0A", "\n").replace("%25", "%")


def parse_turns(text: str) -> list[tuple[str, str]]:
    """The ``(role, text)`` of all turns in a formatted text."""
    turns = []
    for turn in text.split(START)[1:]:
        role, _, body = turn.partition("\n")
        turns.append((_unescape_role(role), unescape(body[: body.rindex(END)])))
    return turns


def _examples(turns: list[tuple[str, str]]) -> Iterator[tuple[str, int, int]]:
    whole, targets = [], []
    at = 0
    for role, text in turns:
        head, body, tail = f"{START}{_escape_role(role)}\n", escape(text), f"{END}\n"
        whole.append(head + body + tail)
        if role == "assistant":
            targets.append((at + len(head), at + len(head) + len(body), at + len(whole[-1])))
        at += len(whole[-1])
    text = "".join(whole)
    for start, end, stop in targets:
        yield text[:stop], start, end
    if not targets or targets[-1][2] < at:
        yield text, at, at


def expand_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, example, text, loss_start, loss_end)``, the examples of a conversation in a row and in order.

    Characters from ``loss_start`` to ``loss_end`` are trained on. Turns after
    the last assistant turn, or a conversation without one, make an example
    with nothing to train on, so no turn is lost. A missing text or role is
    empty. Turns with equal numbers are ordered by role and text, missing
    numbers come first, and repeated rows are turns of their own. Rows without
    a ``conv_id`` are one conversation. An empty table gives no example. Other
    columns are ignored.

    A task holds one conversation at a time, as its last example holds all of
    it anyway.
    """

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, chars = [], 0

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            kinds = [pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.int64()]
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], [x.split()[0] for x in EXAMPLES.split(", ")])

        for conv_id, conversation in _conversations(batches):
            for number, (text, start, end) in enumerate(_examples(conversation)):
                rows.append((conv_id, number, text, start, end))
                chars += len(text)
                if chars > EXAMPLE_CHARS:
                    yield batch_of(rows)
                    rows, chars = [], 0
        yield batch_of(rows)

    ordered = turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(expand, EXAMPLES)


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, list[tuple[str, str]]]]:
    current, turns = None, []
    for batch in batches:
        columns = (batch.column(name).to_pylist() for name in ("conv_id", "role", "text"))
        for conv_id, role, text in zip(*columns, strict=True):
            if turns and conv_id != current:
                yield current, turns
                turns = []
            current = conv_id
            turns.append((role or "", text or ""))
    if turns:
        yield current, turns


def summarize_examples(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation say, read back from their texts.

    Takes the result of :func:`expand_conversations` with its order unchanged.
    ``turns_sha256`` covers role, line break, text, line break of every turn;
    ``loss_chars`` and ``loss_sha256`` the texts trained on; ``formatted_chars``
    counts the characters of all examples.
    """

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, pa.int64() if t == "long" else pa.string()) for n, t in (x.split() for x in SUMMARY.split(", "))])
        last, loss, loss_chars, chars = None, None, 0, 0

        def summary() -> dict:
            turns = parse_turns(last["text"])
            digest = hashlib.sha256()
            for role, text in turns:
                digest.update(f"{role}\n{text}\n".encode())
            return {"conv_id": last["conv_id"], "n_turns": len(turns), "turns_sha256": digest.hexdigest(), "loss_chars": loss_chars, "loss_sha256": loss.hexdigest(), "formatted_chars": chars}

        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if row["example"] == 0:
                    if last:
                        done.append(summary())
                    loss, loss_chars, chars = hashlib.sha256(), 0, 0
                target = unescape(row["text"][row["loss_start"] : row["loss_end"]])
                loss.update(target.encode())
                loss_chars, chars, last = loss_chars + len(target), chars + len(row["text"]), row
            yield pa.RecordBatch.from_pylist(done, schema)
        if last:
            yield pa.RecordBatch.from_pylist([summary()], schema)

    return examples.mapInArrow(summarize, SUMMARY)
