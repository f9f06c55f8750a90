"""Chat formatting whose output can be read back exactly.

A conversation becomes one text of turns:

    ### assistant:
    the turn's text
    </turn>

A text may itself hold control strings (`### ` and `</turn>`). After rendering, the result
is parsed again; if the turns found differ from the source, every control string inside the
texts gets one more backslash in front, which the parser takes away. Texts without control
strings are never changed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CONTROL = re.compile(r"\\*(?:### |</turn>)")
_ESCAPED = re.compile(r"\\(\\*(?:### |</turn>))")
_OPEN = re.compile(r"### ([^\n]*):\n")
_CLOSE = "\n</turn>\n"


class Turn(NamedTuple):
    role: str
    text: str


def escape(text: str) -> str:
    return _CONTROL.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def render(turns: list[Turn]) -> str:
    """The formatted conversation, escaped as far as reading it back needs."""
    plain = _join(turns)
    return plain if parse(plain) == turns else _join([Turn(t.role, escape(t.text)) for t in turns])


def _join(turns: list[Turn]) -> str:
    return "".join(f"### {quote(t.role, safe=' ', errors='surrogatepass')}:\n{t.text}{_CLOSE}" for t in turns)


def spans(formatted: str) -> list[tuple[str, int, int]] | None:
    """Role and text range of each turn; None if the text doesn't follow the grammar.

    A turn opens right where the last one closed. The first unescaped control string after
    the opening must be its end.
    """
    found, at = [], 0
    while at < len(formatted):
        opened = _OPEN.match(formatted, at)
        if not opened:
            return None
        end = next((m.start() for m in _CONTROL.finditer(formatted, opened.end()) if m[0][0] != "\\"), -1)
        if end <= opened.end() or not formatted.startswith(_CLOSE, end - 1):
            return None
        found.append((unquote(opened[1], errors="surrogatepass"), opened.end(), end - 1))
        at = end - 1 + len(_CLOSE)
    return found


def parse(formatted: str) -> list[Turn] | None:
    """The turns of a formatted conversation; None if it doesn't follow the grammar."""
    found = spans(formatted)
    return None if found is None else [Turn(role, unescape(formatted[a:b])) for role, a, b in found]


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per conv_id of `turns` (conv_id, turn, role, text): conv_id, formatted, loss_spans.

    Turns are in order of `turn`, null first, equal ones by role and text; repeated rows are repeated
    turns; null roles and texts count as empty. loss_spans are the [start, end) characters
    of `formatted` that hold texts of `learned_role`, the ones to compute a loss on. Other
    columns are ignored. Rows of a conversation stream through one task in sorted order;
    only the conversation at hand is in memory.
    """
    rows = turns.select("conv_id", "turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    kind = dict(turns.dtypes)["conv_id"]
    return rows.mapInArrow(_format(learned_role), f"conv_id {kind}, formatted string, loss_spans array<struct<start: long, end: long>>")


def _format(learned_role: str):
    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, masks = [], [], []
        spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

        def flush(kind: pa.DataType) -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(texts, pa.string()), pa.array(masks, spans_type)], ["conv_id", "formatted", "loss_spans"])
            for column in (ids, texts, masks):
                column.clear()
            return out

        def close(conversation: object, turns: list[Turn]) -> None:
            ids.append(conversation)
            texts.append(render(turns))
            masks.append([{"start": a, "end": b} for role, a, b in spans(texts[-1]) if role == learned_role])

        current, turns, kind = None, [], None
        for batch in batches:
            kind = batch.schema.field("conv_id").type
            columns = (batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))
            for conversation, role, text in zip(*columns, strict=True):
                if turns and conversation != current:
                    close(current, turns)
                    turns = []
                current = conversation
                turns.append(Turn(role, text))
            if ids:
                yield flush(kind)
        if turns:
            close(current, turns)
            yield flush(kind)

    return formatted


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of what parsing `formatted` gives, to compare with the source.

    Per conversation: conv_id, n_turns, turns_sha256 of every turn's role, a line feed, its
    text and a line feed, loss_chars and loss_sha256 of the text under the loss mask without
    its escapes, and formatted_chars.
    """
    turns = F.udf(_digests, "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string")
    found = formatted.select("conv_id", turns("formatted", "loss_spans").alias("d"), F.char_length("formatted").cast("long").alias("formatted_chars"))
    return found.select("conv_id", "d.*", "formatted_chars")


def _digests(formatted: str, loss_spans: list) -> tuple[int, str, int, str]:
    turns = parse(formatted)
    every = "".join(f"{t.role}\n{t.text}\n" for t in turns)
    loss = "".join(unescape(formatted[s["start"] : s["end"]]) for s in loss_spans)
    return len(turns), sha256(every.encode()).hexdigest(), len(loss), sha256(loss.encode()).hexdigest()
