"""Chat turns as training text, with typed content parts and a loss mask.

A visitor turns the parts of a message into text: text parts are escaped, images,
audio and documents become placeholders in their order, and each attachment is
recorded with the tokens its placeholder will expand to.  Turns are marked by
control strings.  The same strings inside a text are escaped, so the formatted text
can always be read back exactly.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART_TYPE = (
    "struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
)
ATTACHMENT_TYPE = "struct<type:string,ref:string,start:long,tokens:long>"
TURN, END = "<|turn|>", "<|end|>"
TRAINED_ROLE = "assistant"

IMAGE_PATCH = 28  # pixels along each side that one image token covers
AUDIO_RATE = 25  # audio tokens per second
PAGE_TOKENS = 256  # tokens per document page

#: What could be taken for a control string of this template or a common tokenizer.
CONTROL = re.compile(r"&|<(?=\||/?s>|/?<?/?SYS>|unk>|pad>)|\[(?=/?INST\])")
ESCAPES = {"&": "&amp;", "<": "&lt;", "[": "&#91;", "\n": "&#10;"}
ESCAPED = re.compile("|".join(map(re.escape, ESCAPES.values())))
PLAIN = {name: letter for letter, name in ESCAPES.items()}
READ_TURN = re.compile(r"<\|turn\|>([^\n]*)\n(.*?)<\|end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    return CONTROL.sub(lambda m: ESCAPES[m[0]], text)


def unescape(text: str) -> str:
    return ESCAPED.sub(lambda m: PLAIN[m[0]], text) if "&" in text else text


class PartFormatter:
    """Visits the parts of one message and collects its text and attachments."""

    def __init__(self) -> None:
        self.text: list[str] = []
        self.size = 0
        self.attachments: list[dict] = []

    def visit(self, part: dict) -> None:
        """Format one part; a part of unknown type raises an error."""
        kind = part["type"]
        visitor = getattr(self, f"visit_{kind}", None) if kind else None
        if visitor is None:
            raise ValueError(f"unknown content part: {kind!r}")
        visitor(part)

    def _add(self, text: str) -> None:
        self.text.append(text)
        self.size += len(text)

    def _attach(self, part: dict, tokens: float) -> None:
        self.attachments.append(
            {"type": part["type"], "ref": part["ref"], "start": self.size, "tokens": math.ceil(tokens)}
        )
        self._add(f"<|{part['type']}|>")

    def visit_text(self, part: dict) -> None:
        self._add(escape(part["text"] or ""))

    def visit_image(self, part: dict) -> None:
        across, down = (math.ceil((part[side] or 0) / IMAGE_PATCH) for side in ("width", "height"))
        self._attach(part, max(1, across * down))

    def visit_audio(self, part: dict) -> None:
        self._attach(part, max(1, (part["seconds"] or 0) * AUDIO_RATE))

    def visit_document(self, part: dict) -> None:
        self._attach(part, max(1, part["pages"] or 0) * PAGE_TOKENS)


def text_part(text: Column) -> Column:
    """A message that consists of one text part."""
    fields = [F.lit("text").alias("type"), text.alias("text")]
    return F.array(F.struct(*fields, *[F.lit(None).alias(n) for n in ("ref", "width", "height", "seconds", "pages")])).cast(
        f"array<{PART_TYPE}>"
    )


def format_turns(turns: DataFrame) -> DataFrame:
    """One formatted segment per turn; a conversation is its segments in order.

    ``turns`` has conv_id, turn, role and ``parts``.  Adds segment, the span
    loss_start and loss_length of what a model is trained on (code points within the
    segment, empty for other roles) and the attachments, whose ``start`` counts
    within the segment.  Null roles, texts and parts count as empty.
    """

    @F.pandas_udf(
        f"segment string, loss_start long, loss_length long, attachments array<{ATTACHMENT_TYPE}>"
    )
    def formatted(roles: pd.Series, messages: pd.Series) -> pd.DataFrame:
        rows = []
        for role, parts in zip(roles, messages):
            head = f"{TURN}{escape(role).replace(chr(10), ESCAPES[chr(10)])}\n"
            content = PartFormatter()
            for part in parts:
                content.visit(part)
            for attachment in content.attachments:
                attachment["start"] += len(head)
            segment = f"{head}{''.join(content.text)}{END}\n"
            trained = content.size if role == TRAINED_ROLE else 0
            rows.append((segment, len(head), trained, content.attachments))
        return pd.DataFrame(rows, columns=["segment", "loss_start", "loss_length", "attachments"])

    parts = F.coalesce("parts", F.array().cast(f"array<{PART_TYPE}>"))
    return turns.select(
        "conv_id", "turn", "role", formatted(F.coalesce("role", F.lit("")), parts).alias("f")
    ).select("conv_id", "turn", "role", "f.*")


class _Reader:
    """Digests of one conversation, read turn by turn from its formatted text."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.turns = self.loss_chars = self.chars = 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def read(self, segment: str, start: int, length: int) -> None:
        turn = READ_TURN.fullmatch(segment)
        if turn is None:
            raise ValueError("a segment is not one formatted turn")
        self.all.update(f"{unescape(turn[1])}\n{unescape(turn[2])}\n".encode())
        trained = unescape(segment[start : start + length])
        self.loss.update(trained.encode())
        self.turns += 1
        self.loss_chars += len(trained)
        self.chars += len(segment)

    def row(self) -> tuple:
        return (
            self.conv_id, self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars
        )


def read_conversations(segments: DataFrame) -> DataFrame:
    """Read formatted conversations back: one row of counts and digests each.

    Turns come in order of turn, then role and text where turns repeat.  The
    segments of a conversation pass by one at a time, so its length does not matter.
    Turns without a conv_id count as one conversation.
    """
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = None
        for batch in batches:
            done = []
            ids = batch["conv_id"].astype("Int64")
            for conv_id, segment, start, length in zip(
                ids, batch["segment"], batch["loss_start"], batch["loss_length"]
            ):
                conv_id = None if conv_id is pd.NA else int(conv_id)
                if reader is None or reader.conv_id != conv_id:
                    if reader:
                        done.append(reader.row())
                    reader = _Reader(conv_id)
                reader.read(segment, start, length)
            yield _typed(done)
        if reader:
            yield _typed([reader.row()])

    def _typed(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=columns).astype({"conv_id": "Int64"})

    order = ["conv_id", "turn", "role", "segment"]
    return (
        segments.select(*order, "loss_start", "loss_length")
        .repartition("conv_id")
        .sortWithinPartitions(*order)
        .mapInPandas(
            read,
            "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
            " formatted_chars long",
        )
    )
