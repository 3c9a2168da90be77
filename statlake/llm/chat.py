"""Format conversations with typed content for chat training, and read them back.

A message's content is a list of typed parts.  A visitor turns them, in
order, into text: text parts are escaped, image, audio and document parts
become placeholders, while their references and the tokens they will expand
to are recorded.  Strings that mean something to the template are broken up
inside texts with a backslash, so the formatted conversation can be read
back exactly.

Every turn is one row, so a conversation of any length is formatted and read
without being held in one piece: its text is its rows in order.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

OPEN, CLOSE, BODY = "<|turn|>", "<|end|>", "\n"
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}
#: Marks of common chat templates; texts are kept from forming any of them.
FOREIGN = ["<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>", "<|endoftext|>"]
_CONTROL = re.compile(r"(?=(?:%s))(.)" % "|".join(map(re.escape, [OPEN, CLOSE, *PLACEHOLDERS.values(), *FOREIGN])), re.S)


def escape(text: str) -> str:
    """``text`` with no template mark left in it; ``unescape`` gives it back."""
    return _CONTROL.sub(r"\1\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


@dataclass
class PartVisitor:
    """Flattens the parts of one message into ``pieces`` and records what is attached."""

    patch: int = 14
    audio_rate: float = 25.0
    page_tokens: int = 512
    pieces: list[str] = field(default_factory=list)
    said: list[str] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)

    def visit(self, part: dict) -> None:
        getattr(self, f"visit_{part['type']}", self.visit_unknown)(part)

    def visit_text(self, part: dict) -> None:
        self.said.append(part["text"] or "")

    def visit_image(self, part: dict) -> None:
        across, down = (math.ceil((part[side] or 0) / self.patch) for side in ("width", "height"))
        self.attach(part, across * down)

    def visit_audio(self, part: dict) -> None:
        self.attach(part, math.ceil((part["seconds"] or 0) * self.audio_rate))

    def visit_document(self, part: dict) -> None:
        self.attach(part, (part["pages"] or 0) * self.page_tokens)

    def visit_unknown(self, part: dict) -> None:
        raise ValueError(f"unknown content part type: {part['type']!r}")

    def end_text(self) -> None:
        """Escape neighbouring texts as one, so that no mark can be spread over several."""
        self.pieces.append(escape("".join(self.said)))
        self.said.clear()

    def attach(self, part: dict, tokens: int) -> None:
        self.end_text()
        self.pieces.append(PLACEHOLDERS[part["type"]])
        self.attachments.append({"type": part["type"], "ref": part["ref"], "tokens": tokens})


def text_parts(text: Column) -> Column:
    """A plain text column as a list of one text part; a null text is empty."""
    return F.array(F.struct(F.lit("text").alias("type"), F.coalesce(text, F.lit("")).alias("text")))


FORMATTED = T.StructType([
    T.StructField("formatted", T.StringType()),
    T.StructField("loss_start", T.LongType()), T.StructField("loss_end", T.LongType()),
    T.StructField("attachments", T.ArrayType(T.StructType([
        T.StructField("type", T.StringType()), T.StructField("ref", T.StringType()),
        T.StructField("tokens", T.LongType())]))),
    T.StructField("attachment_tokens", T.LongType())])


def format_turns(messages: DataFrame, *, role_col: str = "role", parts_col: str = "parts",
                 learn_from: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """Format every message: adds ``formatted``, the range of its characters to
    learn from (``loss_start``, ``loss_end``; empty for other roles),
    ``attachments`` and ``attachment_tokens``.

    ``parts_col`` is an array of structs with ``type`` (text, image, audio or
    document) and any of ``text``, ``ref``, ``width``, ``height``, ``seconds``
    and ``pages``.  A null list, part or text is empty, a null role is an empty
    role; an unknown type is an error.  Repeated rows are formatted alike.  All other
    columns stay, but for those that are called like an added one, which it replaces.
    """
    @F.pandas_udf(FORMATTED)
    def build(role, parts):
        rows = []
        for who, content in zip(role, parts):
            visitor = PartVisitor()
            for part in content if content is not None else ():
                if part is not None:
                    visitor.visit({"text": None, "ref": None, "width": None, "height": None, "seconds": None,
                                   "pages": None, **part})
            visitor.end_text()
            head, body = f"{OPEN}{escape(who or '')}{BODY}", "".join(visitor.pieces)
            learn = len(body) if who in learn_from else 0
            rows.append((f"{head}{body}{CLOSE}", len(head), len(head) + learn, visitor.attachments,
                         sum(a["tokens"] for a in visitor.attachments)))
        return pd.DataFrame(rows, columns=FORMATTED.names)

    added = build(F.col(role_col), F.col(parts_col))
    return messages.withColumn("_turn", added).select(
        *[c for c in messages.columns if c not in FORMATTED.names], "_turn.*")


def parse(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of each turn in a formatted text; placeholders stay as they are."""
    turns = []
    for piece in formatted.split(OPEN)[1:]:
        role, _, body = piece.partition(BODY)
        turns.append((unescape(role), unescape(body.removesuffix(CLOSE))))
    return turns


READ_BACK = T.StructType([
    T.StructField("n_turns", T.LongType()), T.StructField("turns_sha256", T.StringType()),
    T.StructField("loss_chars", T.LongType()), T.StructField("loss_sha256", T.StringType()),
    T.StructField("formatted_chars", T.LongType())])


def read_back(formatted: DataFrame, *, conversation_col: str = "conv_id", order: tuple[str, ...] = ("turn",)) -> DataFrame:
    """One row per conversation, read from its formatted rows in ``order``.

    ``turns_sha256`` covers role, newline, text, newline of every turn,
    ``loss_sha256`` and ``loss_chars`` the unescaped text to learn from, and
    ``formatted_chars`` the length of the whole.  Rows stream through running
    digests, so no conversation is held in memory.
    """
    schema = T.StructType([T.StructField(conversation_col, formatted.schema[conversation_col].dataType), *READ_BACK])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None

        def result() -> tuple:
            turns, all_turns, learned, loss, chars = state
            return current[0], turns, all_turns.hexdigest(), learned, loss.hexdigest(), chars

        for batch in batches:
            rows = []
            for ident, text, start, end in zip(*(c.to_pylist() for c in batch.columns)):
                if current != (ident,):
                    if current is not None:
                        rows.append(result())
                    current, state = (ident,), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in parse(text):
                    state[0] += 1
                    state[1].update(f"{role}\n{said}\n".encode())
                learned = unescape(text[start:end])
                state[2] += len(learned)
                state[3].update(learned.encode())
                state[4] += len(text)
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], to_arrow_schema(schema))
        if current is not None:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, result()))], to_arrow_schema(schema))

    rows = formatted.repartition(conversation_col).sortWithinPartitions(conversation_col, *order)
    return rows.select(conversation_col, "formatted", "loss_start", "loss_end").mapInArrow(digest, schema)


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Format plain-text conversations (``conv_id``, ``turn``, ``role``, ``text``) and read them back.

    Turns follow each other by number; rows that share one are ordered by role
    and text.
    """
    turns = conversations.select("conv_id", "turn", "role", text_parts(F.col("text")).alias("parts"))
    return read_back(format_turns(turns), order=("turn", "role", "formatted"))
