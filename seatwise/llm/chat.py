r"""Chat transcripts as training text, with images, audio and documents kept as placeholders.

A message's content is a list of typed parts. A visitor writes them in order: text as it is, every
attachment as one placeholder, while it notes what the placeholder stands for and how many token
positions the model will expand it to. A turn then reads ``<|im_start|>role\n...<|im_end|>\n``.

Texts may hold the template's own control strings. Each ``<|`` of a text gets a backslash in between
(``<\|``, and ``<\|`` becomes ``<\\|``), so no text can forge a marker, and reading takes it out again.

There is one row per turn, never one per conversation: a conversation is its rows' texts joined in
order, however long it is.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatwise.llm.batches import slices

PARTS = "array<struct<kind string, text string, uri string, width int, height int, seconds double, pages int>>"
TURNS = "role string, formatted string, loss_spans array<struct<start int, end int>>, attachments array<struct<kind string, uri string, position int, tokens long>>"
_MARKER = re.compile(r"<\|[a-z_]+\|>")


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


@dataclass
class TurnWriter:
    """Visits the parts of one turn and writes its training text.

    Images take a token position per patch of ``patch`` pixels square, audio ``per_second`` and
    documents ``per_page``; unknown sizes and other kinds of attachment take none. Text parts that
    follow each other are one text, so that their ends can't join to a control string.
    """

    patch: int = 28
    per_second: int = 25
    per_page: int = 1024
    text: str = ""
    spans: list[dict] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)

    def image(self, part: dict) -> int:
        return math.ceil((part["width"] or 0) / self.patch) * math.ceil((part["height"] or 0) / self.patch)

    def audio(self, part: dict) -> int:
        seconds = part["seconds"] or 0.0
        return math.ceil(seconds * self.per_second) if math.isfinite(seconds) else 0

    def document(self, part: dict) -> int:
        return (part["pages"] or 0) * self.per_page

    def write(self, role: str | None, parts: list[dict | None] | None, learned: bool) -> TurnWriter:
        pieces = ["<|im_start|>" + escape(role or "").replace("\n", "<|line|>") + "\n"]
        at = len(pieces[0])
        expand = {"image": self.image, "audio": self.audio, "document": self.document}
        is_text = lambda part: part["kind"] in ("text", None)
        for texts, run in groupby((part for part in parts or [] if part), is_text):
            if texts:
                pieces.append(escape("".join(part["text"] or "" for part in run)))
                if learned and pieces[-1]:
                    self.spans.append({"start": at, "end": at + len(pieces[-1])})
                at += len(pieces[-1])
                continue
            for part in run:
                kind = part["kind"] if part["kind"] in expand else "attachment"
                tokens = expand[kind](part) if kind in expand else 0
                self.attachments.append({"kind": part["kind"], "uri": part["uri"], "position": at, "tokens": tokens})
                pieces.append(f"<|{kind}|>")
                at += len(pieces[-1])
        self.text = "".join([*pieces, "<|im_end|>\n"])
        return self


def format_turns(messages: DataFrame, content_col: str = "text", conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", learned_role: str = "assistant") -> DataFrame:
    """(conv_id, turn, role, formatted, loss_spans, attachments) for each row of ``messages``.

    ``content_col`` holds plain texts or typed parts (``PARTS``). ``loss_spans`` are the code points of
    ``formatted`` to learn from: the texts of ``learned_role``, without markers and placeholders.
    A null role or text is empty; null parts are left out. Rows that repeat a turn are turns of their
    own. Other columns are not read.
    """
    content = F.col(content_col)
    if isinstance(messages.schema[content_col].dataType, T.StringType):
        content = F.array(F.struct(F.lit("text").alias("kind"), content.alias("text"), *(F.lit(None).alias(n) for n in ("uri", "width", "height", "seconds", "pages"))))
    rows = messages.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), content.cast(PARTS).alias("parts"))
    schema = T.StructType(rows.schema.fields[:2] + T.StructType.fromDDL(TURNS).fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        kinds = to_arrow_schema(schema)
        for part in slices(batches):
            roles = part.column(2).to_pylist()
            made = [TurnWriter().write(role, parts, role == learned_role) for role, parts in zip(roles, part.column(3).to_pylist(), strict=True)]
            columns = [roles, [w.text for w in made], [w.spans for w in made], [w.attachments for w in made]]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *(pa.array(v, f.type) for v, f in zip(columns, list(kinds)[2:], strict=True))], schema=kinds)

    return rows.mapInArrow(run, schema)


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn; placeholders of attachments are left out of the text."""
    head, _, body = formatted.partition("\n")
    role = unescape(head.removeprefix("<|im_start|>").replace("<|line|>", "\n"))
    return role, "".join(unescape(text) for text in _MARKER.split(body.removesuffix("<|im_end|>\n")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What can be read back from formatted turns, one row per conversation, to compare it with its source.

    (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars): the first digest covers
    role, line break, text and line break of every turn, the second all text to learn from. Turns go by
    ``turn``, those without one last, ties by their text. A digest has to see a conversation's turns one
    after the other; they pass through a task as a sorted stream, of which only a slice is in memory.
    """
    rows = turns.select("conv_id", "turn", "formatted", "loss_spans").repartition("conv_id")
    rows = rows.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "formatted").select("conv_id", "formatted", "loss_spans")
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    schema = T.StructType([rows.schema["conv_id"], *T.StructType.fromDDL("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")])

    def digest(conv: object, turns: Iterator[tuple]) -> tuple:
        said, learned, n_turns, loss_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
        for _, formatted, spans in turns:
            n_turns, chars = n_turns + 1, chars + len(formatted)
            said.update("{}\n{}\n".format(*read_turn(formatted)).encode())
            for span in spans:
                text = unescape(formatted[span["start"] : span["end"]])
                loss_chars += len(text)
                learned.update(text.encode())
        return conv, n_turns, said.hexdigest(), loss_chars, learned.hexdigest(), chars

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        kinds, made = to_arrow_schema(schema), []
        stream = (row for part in slices(batches) for row in zip(*(c.to_pylist() for c in part.columns), strict=True))
        for conv, turns in groupby(stream, lambda row: row[0]):
            made.append(dict(zip(names, digest(conv, turns), strict=True)))
            if len(made) == 4096:
                yield pa.RecordBatch.from_pylist(made, kinds)
                made = []
        yield pa.RecordBatch.from_pylist(made, kinds)

    return rows.mapInArrow(run, schema)
