"""Chat formatting with offset-aligned loss masks.

A conversation is rendered as one string, its assistant texts' spans are noted
while rendering, and the whole string is encoded once with offsets. The loss
mask comes from intersecting the sorted text spans with the sorted token spans
by binary search, so the tokens are those the model will see, not those of
separately encoded turns.

Template, one turn: ``<|role|>user<|text|>Hello<|end|>``. Control strings inside
a role or text are escaped reversibly: ``<|`` becomes ``<\\|``, ``<\\|`` becomes
``<\\\\|``, and so on, so no text can open, close or fake a turn.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>"
LOSS_ROLE = "assistant"
_TURN = re.compile(re.escape(ROLE) + "(.*?)" + re.escape(TEXT) + "(.*?)" + re.escape(END), re.DOTALL)

FORMATTED = "id long, formatted string, token_ids array<int>, token_starts array<int>, token_ends array<int>, loss_mask array<boolean>"
DIGESTS = "id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[dict]) -> tuple[str, np.ndarray]:
    """The conversation as one string, and the (start, end) character spans that bear loss."""
    parts, spans, at = [], [], 0
    for turn in turns:
        role, text = turn["role"] or "", escape(turn["text"] or "")
        head = ROLE + escape(role) + TEXT
        if role == LOSS_ROLE and text:
            spans.append((at + len(head), at + len(head) + len(text)))
        parts += [head, text, END]
        at += len(head) + len(text) + len(END)
    return "".join(parts), np.array(spans, np.int64).reshape(-1, 2)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a rendered conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def masked(spans: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which tokens lie in one of the sorted, disjoint ``spans``."""
    if not len(spans):
        return np.zeros(len(starts), bool)
    at = np.searchsorted(spans[:, 0], starts, side="right") - 1
    return (at >= 0) & (ends <= spans[at, 1]) & (starts < ends)


def format_conversations(
    turns: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Render and encode conversations that are stored by turn.

    One row per conversation: ``id``, ``formatted``, ``token_ids``,
    ``token_starts`` and ``token_ends`` (characters of ``formatted``), and
    ``loss_mask`` (true for the tokens of assistant texts). Turns are ordered by
    turn number, then role and text; repeated rows stay repeated turns, and NULL
    roles and texts count as empty. The control strings are added to the
    tokenizer as special tokens, so no token crosses a turn's edge.
    ``tokenizer_file`` is a byte-level BPE vocabulary, by default
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names. A conversation
    is one training example and is rendered as a whole by one task.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.add_special_tokens([ROLE, TEXT, END])
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                rendered = [render(t) for t in part.column(1).to_pylist()]
                columns: list[list] = [[], [], [], []]
                for (_, spans), e in zip(rendered, tokenizer.encode_batch([r for r, _ in rendered], add_special_tokens=False), strict=True):
                    offsets = np.array(e.offsets, np.int64).reshape(-1, 2)
                    for column, value in zip(columns, (e.ids, offsets[:, 0], offsets[:, 1], masked(spans, offsets[:, 0], offsets[:, 1])), strict=True):
                        column.append(value)
                numbers = pa.list_(pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([r for r, _ in rendered], pa.string())]
                    + [pa.array(c, numbers) for c in columns[:3]]
                    + [pa.array(columns[3], pa.list_(pa.bool_()))],
                    names=["id", "formatted", "token_ids", "token_starts", "token_ends", "loss_mask"],
                )

    turn = F.struct(F.col(f"`{turn_col}`").alias("turn"), F.col(f"`{role_col}`").alias("role"), F.col(f"`{text_col}`").alias("text"))
    grouped = turns.groupBy(F.col(f"`{id_col}`").cast("long").alias("id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return grouped.mapInArrow(encoded, FORMATTED)


def loss_text(formatted: str, starts: np.ndarray, ends: np.ndarray, mask: np.ndarray) -> str:
    """All text under the loss mask, unescaped, read back from the formatted string."""
    starts, ends = starts[mask], ends[mask]
    if not len(starts):
        return ""
    # Tokens that share bytes of one character have the same span; a span begins where the last one has ended.
    new = np.flatnonzero(np.concatenate([[True], starts[1:] > np.maximum.accumulate(ends)[:-1]]))
    last = np.concatenate([new[1:], [len(starts)]]) - 1
    return "".join(unescape(formatted[a:b]) for a, b in zip(starts[new], np.maximum.accumulate(ends)[last], strict=True))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and digest them, to verify that nothing was lost.

    Per conversation: ``n_turns``; ``turns_sha256`` of role, line feed, text and
    line feed per turn; length and SHA-256 of the text under the loss mask; and
    the length of the formatted string. Lengths are in characters.
    """

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in range(batch.num_rows):
                key, text = batch.column(0)[row].as_py(), batch.column(1)[row].as_py()
                starts, ends, mask = (batch.column(c)[row].values.to_numpy(zero_copy_only=False) for c in (3, 4, 5))
                turns, loss = read_turns(text), loss_text(text, starts, ends, mask.astype(bool))
                said = "".join(f"{role}\n{words}\n" for role, words in turns)
                rows.append((key, len(turns), hashlib.sha256(said.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest(), len(text)))
            names = [field.split()[0] for field in DIGESTS.split(", ")]
            yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], schema=pa.schema(
                [(n, pa.string() if n.endswith("sha256") else pa.int64()) for n in names]))

    return formatted.mapInArrow(digested, DIGESTS)
