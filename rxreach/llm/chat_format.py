r"""Chat conversations as training text, with a template that survives its own content.

Each turn is written as ``<|im_start|>ROLE``, a newline, the text and
``<|im_end|>`` with a newline. A text may itself contain these marks. Every
rendered turn is therefore parsed again with the grammar above, in which an
unescaped mark is a mark wherever it stands, as it is to a tokenizer. Where the
recovered turn differs from the source, the conflicting strings are escaped
(``<|im_`` becomes ``<|\im_``, one backslash more each time) until it is the
same. The parser takes one backslash back, so no text is ever changed.

Turns are rendered one by one. A conversation's turns then follow each other
in order of ``turn`` (nulls first; equal turns by role and text), cut into
rows of about ``CHUNK_CHARS`` characters, so that a conversation of any length
fits in memory. Null texts and roles count as empty; rows with a null
``conv_id`` form one conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
CHUNK_CHARS = 1 << 20

_NO_MARK = r"<(?!\|im_(?:start|end)\|>)"
_TURN = re.compile(
    rf"<\|im_start\|>((?:[^<\n]++|{_NO_MARK})*+)\n((?:[^<]++|{_NO_MARK})*+)<\|im_end\|>\n"
)
_FORMATTED = "conv_id long, chunk int, formatted string, loss_spans array<struct<start:int,end:int>>"


def escape(text: str) -> str:
    return re.sub(r"<\|(\\*)im_", r"<|\\\1im_", text)


def unescape(text: str) -> str:
    return re.sub(r"<\|\\(\\*)im_", r"<|\1im_", text) if "<|\\" in text else text


def escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role)) if "\\" in role else role


def parse(formatted: str) -> list[tuple[str, str, int, int]]:
    """Turns of a formatted text: role, text, and where the text starts and ends."""
    turns, at = [], 0
    while at < len(formatted):
        turn = _TURN.match(formatted, at)
        if turn is None:
            raise ValueError(f"no turn starts at character {at}")
        turns.append((unescape_role(turn[1]), unescape(turn[2]), turn.start(2), turn.end(2)))
        at = turn.end()
    return turns


def render(role: str, text: str) -> str:
    """One turn in the template; parsing it gives the same role and text."""
    written_role, written = role, text
    while True:
        formatted = f"{START}{written_role}\n{written}{END}\n"
        try:
            found = [turn[:2] for turn in parse(formatted)]
        except ValueError:
            found = []
        if found == [(role, text)]:
            return formatted
        written_role, written = escape_role(role), escape(text)


@F.arrow_udf(StringType())
def render_turns(roles: pa.Array, texts: pa.Array) -> pa.Array:
    return pa.array(
        (render(r.as_py() or "", t.as_py() or "") for r, t in zip(roles, texts)), pa.string()
    )


def _join_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join consecutive turns of a conversation into chunks and mark what is learned."""
    conv, chunk, parts, spans, length, begun = None, 0, [], [], 0, False

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [{"conv_id": conv, "chunk": chunk, "formatted": "".join(parts), "loss_spans": spans}],
            pa.schema(
                [
                    ("conv_id", pa.int64()),
                    ("chunk", pa.int32()),
                    ("formatted", pa.string()),
                    ("loss_spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                ]
            ),
        )

    held: list[pa.RecordBatch] = []
    for batch in batches:
        for conv_id, formatted in zip(batch["conv_id"].to_pylist(), batch["formatted"].to_pylist()):
            same = begun and conv_id == conv
            if begun and (not same or length + len(formatted) > CHUNK_CHARS):
                held.append(row())
                parts, spans, length = [], [], 0
                chunk = chunk + 1 if same else 0
            conv, begun = conv_id, True
            for role, _, start, end in parse(formatted):
                if role == LEARNED_ROLE:
                    spans.append({"start": length + start, "end": length + end})
            parts.append(formatted)
            length += len(formatted)
        yield from held
        held.clear()
    if begun:
        yield row()


def format_conversations(turns: DataFrame) -> DataFrame:
    """Conversations as training text with loss spans.

    Returns ``conv_id, chunk, formatted, loss_spans``. Spans count characters
    of ``formatted`` and cover the texts the model should learn. The chunks of
    a conversation lie together and in order within one partition.
    """
    return (
        turns.select("conv_id", "turn", "role", "text", render_turns("role", "text").alias("formatted"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", "formatted")
        .mapInArrow(_join_turns, _FORMATTED)
    )


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse chunks again and digest each conversation's turns and learned texts."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    current: dict | None = None
    done: list[dict] = []

    def close() -> None:
        if current is not None:
            done.append(current | {k: current[k].hexdigest() for k in ("turns_sha256", "loss_sha256")})

    def batch() -> pa.RecordBatch:
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_pylist(done, pa.schema(list(zip(names, types))))

    for rows in batches:
        for row in rows.to_pylist():
            if row["chunk"] == 0:
                close()
                current = dict.fromkeys(names, 0) | {"conv_id": row["conv_id"]}
                current |= {"turns_sha256": hashlib.sha256(), "loss_sha256": hashlib.sha256()}
            formatted = row["formatted"]
            for role, text, _, _ in parse(formatted):
                current["n_turns"] += 1
                current["turns_sha256"].update(f"{role}\n{text}\n".encode())
            for span in row["loss_spans"]:
                learned = unescape(formatted[span["start"] : span["end"]])
                current["loss_chars"] += len(learned)
                current["loss_sha256"].update(learned.encode())
            current["formatted_chars"] += len(formatted)
        yield batch()
        done.clear()
    close()
    yield batch()


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """What the output of ``format_conversations`` holds, one row per conversation.

    Read by parsing the formatted text and cutting out the loss spans:
    ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``.
    """
    return formatted.mapInArrow(
        _digest,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
