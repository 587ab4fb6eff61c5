"""Chat formatting of messages with typed content parts.

A message is a list of parts: text, image, audio or document. A visitor
flattens them in order: text is kept, every attachment becomes a placeholder,
and its reference and the number of tokens that a model expands it to are
recorded. Marks of the template, and control strings of common chat formats,
are escaped wherever a text holds them, so that formatted text can be read
back exactly and no user can write a turn of their own.

Each message is formatted by itself into one row, so a conversation of any
length is never held in memory: its rows in order are its formatted text.

Edge cases: a null role or text is empty; unknown kinds of parts and missing
sizes count as attachments of no tokens; messages that share a turn are
ordered by their formatted text; a null ``conv_id`` is a conversation.
"""

from __future__ import annotations

import hashlib
import math
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART = "struct<kind: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>"
TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
#: First character and rest of every string that a text must not hold unescaped.
CONTROL = r"(?:(?P<a><)(?P<ae>\\*)(?P<ar>\|\w+\|>|/?s>)|(?P<b>\[)(?P<be>\\*)(?P<br>/?INST\]))"
CONTROLS = re.compile(CONTROL)
MESSAGE = re.compile(re.escape(TURN) + "(.*?)" + re.escape(SAYS) + "(.*?)" + re.escape(END), re.DOTALL)


def escape(text: str) -> str:
    """Put one more backslash behind the first character of control strings."""
    return CONTROLS.sub(lambda m: (m["a"] or m["b"]) + "\\" + (m["ae"] or m["be"] or "") + (m["ar"] or m["br"]), text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return CONTROLS.sub(lambda m: (m["a"] or m["b"]) + (m["ae"] or m["be"] or "")[1:] + (m["ar"] or m["br"]), text)


class Flattener:
    """Visits the parts of one message in order."""

    PATCH, AUDIO_RATE, PAGE_TOKENS = 28, 25, 512

    def __init__(self):
        self.pieces: list[str] = []
        self.open_text: list[str] = []
        self.attachments: list[str] = []
        self.tokens = 0

    def visit(self, part: dict) -> None:
        getattr(self, f"visit_{part['kind']}", self.visit_other)(part)

    def visit_text(self, part: dict) -> None:
        self.open_text.append(part["text"] or "")

    def visit_image(self, part: dict) -> None:
        self._attach(part, math.ceil((part["width"] or 0) / self.PATCH) * math.ceil((part["height"] or 0) / self.PATCH))

    def visit_audio(self, part: dict) -> None:
        self._attach(part, math.ceil((part["seconds"] or 0) * self.AUDIO_RATE))

    def visit_document(self, part: dict) -> None:
        self._attach(part, (part["pages"] or 0) * self.PAGE_TOKENS)

    def visit_other(self, part: dict) -> None:
        self._attach(part, 0)

    def _attach(self, part: dict, tokens: int) -> None:
        self.close_text()
        kind = part["kind"] if part["kind"] in ("image", "audio", "document") else "attachment"
        self.pieces.append(f"<|{kind}|>")
        self.attachments.append(part["ref"] or "")
        self.tokens += tokens

    def close_text(self) -> None:
        """Escape adjoining texts together: a control string may span them."""
        self.pieces.append(escape("".join(self.open_text)))
        self.open_text = []

    def content(self) -> str:
        self.close_text()
        return "".join(self.pieces)


def format_message(role: str | None, parts: list[dict] | None) -> tuple[str, int, int, list[str], int]:
    """Formatted text, the range that training predicts, attachments and their tokens."""
    flat = Flattener()
    for part in parts or ():
        if part:
            flat.visit(part)
    content = flat.content()
    head = TURN + escape(role or "") + SAYS
    start = len(head)
    end = start + len(content) if role == "assistant" else start
    return head + content + END, start, end, flat.attachments, flat.tokens


def text_part(text: str | Column = "text") -> Column:
    """A message of one text as parts."""
    values = {"kind": F.lit("text"), "text": F.col(text) if isinstance(text, str) else text}
    names = [p.split(":") for p in PART[7:-1].split(", ")]
    return F.array(F.struct(*(values.get(n, F.lit(None)).cast(t.strip()).alias(n) for n, t in names)))


def format_messages(messages: DataFrame) -> DataFrame:
    """One formatted row for each of ``conv_id``, ``turn``, ``role``, ``parts``."""

    def run(batches):
        for batch in batches:
            rows = [format_message(*row) for row in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            kinds = pa.string(), pa.int64(), pa.int64(), pa.list_(pa.string()), pa.int64()
            made = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *made], names=NAMES)

    NAMES = ["conv_id", "turn", "formatted", "loss_start", "loss_end", "attachments", "attachment_tokens"]
    schema = "conv_id bigint, turn bigint, formatted string, loss_start bigint, loss_end bigint, attachments array<string>, attachment_tokens bigint"
    columns = F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), "role", "parts"
    return messages.select(*columns).mapInArrow(run, schema)


class Reader:
    """Digests of one conversation, read back from its formatted rows."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def read(self, formatted: str, start: int, end: int) -> None:
        for role, content in MESSAGE.findall(formatted):
            self.turns += 1
            self.all.update(f"{unescape(role)}\n{unescape(content)}\n".encode("utf-8", "surrogatepass"))
        learned = unescape(formatted[start:end])
        self.loss.update(learned.encode("utf-8", "surrogatepass"))
        self.loss_chars += len(learned)
        self.chars += len(formatted)

    def row(self) -> tuple:
        return self.conv_id, self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read every conversation back and digest its turns and its learned text.

    Rows stream through a task in order, and only running digests are kept.
    """

    def run(batches):
        open_one = None
        for batch in batches:
            done = []
            for conv, text, start, end in zip(*(c.to_pylist() for c in batch.columns)):
                if open_one is None or open_one.conv_id != conv:
                    if open_one is not None:
                        done.append(open_one.row())
                    open_one = Reader(conv)
                open_one.read(text, start, end)
            if done:
                yield rows(done)
        if open_one is not None:
            yield rows([open_one.row()])

    def rows(done):
        kinds = pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], names=names)

    schema = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    in_order = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return in_order.select("conv_id", "formatted", "loss_start", "loss_end").mapInArrow(run, schema)
