"""Packing tokenized examples into fixed-length training sequences.

Vector bin packing with the dot-product heuristic (Panigrahy, Talwar, Uyeda and
Wieder, "Heuristics for Vector Bin Packing", 2011). A sequence has three limits
at once: tokens, segments and loss-bearing tokens. The next example is the one
whose demands, as shares of the limits, have the largest dot product with what
is still free, so a scarce limit is not spent on examples that need it most
while others are left over.

Each Spark partition is packed where it is read, with no shuffle: a bounded pool
of waiting examples gives the heuristic enough choice, and only the last
sequence of a partition is left partly full.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearcopy.llm.words import slices


@dataclass(frozen=True)
class Limits:
    """What one training sequence can hold."""

    tokens: int = 2048
    segments: int = 512
    loss_tokens: int = 2048


PIECES = "id long, start long, length long, ids binary, example_tokens long, loss_tokens long, sequence_id long, offset long"
# Examples waiting to be placed, and tokens they may hold together, per task.
POOL_EXAMPLES, POOL_TOKENS = 2048, 4_000_000
# Text split into words at once, new words per tokenizer call, and distinct words whose ids are remembered.
# A worker keeps the memory of its largest tokenizer call for later tasks, so the calls are small.
SLICE_BYTES, NEW_WORDS, REMEMBERED_WORDS = 4 << 20, 4096, 1_000_000


class WordTokenizer:
    """Token ids of whole texts, tokenizing each distinct word once.

    For tokenizers that drop white space and never join across it, the ids of a
    text are the ids of its words in order. Encoding distinct words and looking
    the rest up is many times faster than encoding every text.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.empty(0, np.uint32)
        self.starts = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All token ids in order, and where each text's ids start (one entry more than texts)."""
        if len(self.known) > REMEMBERED_WORDS:
            self.forget()
        # Letters and the marks after them are separate to the tokenizer; apart, there are far fewer distinct words.
        apart = pc.replace_substring_regex(pc.fill_null(texts, ""), r"(\pL)([,.!?;:%&$#*])", r"\1 \2")
        words = pc.ascii_split_whitespace(apart)
        bounds = words.offsets.to_numpy()
        coded = words.values[bounds[0] : bounds[-1]].dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        new = [w for w in distinct if w not in self.known]
        if new:
            calls = (new[at : at + NEW_WORDS] for at in range(0, len(new), NEW_WORDS))
            encoded = [np.array(e.ids, np.uint32) for call in calls for e in self.tokenizer.encode_batch_fast(call, add_special_tokens=False)]
            self.known.update(zip(new, range(len(self.starts) - 1, len(self.starts) - 1 + len(new)), strict=True))
            lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
            self.ids = np.concatenate([self.ids, *encoded])
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])
        places = np.fromiter((self.known[w] for w in distinct), np.int64, len(distinct))[coded.indices.to_numpy()]
        lengths = self.starts[places + 1] - self.starts[places]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.repeat(self.starts[places] - ends[:-1], lengths) + np.arange(ends[-1])]
        return ids, ends[bounds - bounds[0]]


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this Python worker; the words it knows outlive a task."""
    return WordTokenizer(path)


class Packer:
    """Packs examples that arrive one by one; ``rows`` collects the placed pieces."""

    def __init__(self, limits: Limits, split: bool, first_sequence: int):
        self.limits, self.split, self.sequence = limits, split, first_sequence
        self.size = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self.waiting: list[list] = []  # id, ids, start of what is left, first loss-bearing token
        self.need = np.zeros((POOL_EXAMPLES + 1, 3))
        self.tokens = 0
        self.rows: list[tuple] = []
        self.empty()

    def empty(self) -> None:
        self.free, self.offset = self.size.copy(), 0

    def add(self, key, ids: np.ndarray, loss_from: int) -> None:
        self.need[len(self.waiting)] = len(ids), 1, len(ids) - loss_from
        self.waiting.append([key, ids, 0, loss_from])
        self.tokens += len(ids)
        if len(self.waiting) >= POOL_EXAMPLES or self.tokens > POOL_TOKENS:
            self.pack(POOL_EXAMPLES // 2, POOL_TOKENS // 2)

    def pack(self, most_examples: int = 0, most_tokens: int = 0) -> None:
        """Place waiting examples until so few are left."""
        while self.waiting and (len(self.waiting) > most_examples or self.tokens > most_tokens):
            need = self.need[: len(self.waiting)]
            value = need @ (self.free / self.size**2)
            fits = (need <= self.free).all(axis=1)
            if fits.any():
                at = int(np.argmax(np.where(fits, value, -1)))
                self.place(at, len(self.waiting[at][1]) - self.waiting[at][2])
                continue
            # Nothing fits whole. Fill up with part of an example, if that is allowed or it never fits whole.
            at = int(np.argmax(np.where(self.split | (need > self.size).any(axis=1), value, -1)))
            _, ids, start, loss_from = self.waiting[at]
            room = int(min(self.free[0], self.free[2] + max(0, loss_from - start), len(ids) - start))
            if self.free[1] >= 1 and room > 0 and (self.split or (need[at] > self.size).any()):
                self.place(at, room)
            else:
                self.close()

    def place(self, at: int, length: int) -> None:
        key, ids, start, loss_from = self.waiting[at]
        loss = max(0, start + length - max(start, loss_from))
        self.rows.append((key, start, length, ids[start : start + length].tobytes(), len(ids), loss, self.sequence, self.offset))
        self.free -= length, 1, loss
        self.offset += length
        self.tokens -= length
        if start + length < len(ids):
            self.waiting[at][2] = start + length
            self.need[at] -= length, 0, loss
        else:
            last = self.waiting.pop()
            if at < len(self.waiting):
                self.waiting[at], self.need[at] = last, self.need[len(self.waiting)]
        if self.free[0] < 1:
            self.close()

    def close(self) -> None:
        if self.offset:
            self.sequence += 1
        self.empty()


def pack(
    examples: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    prompt_col: str | None = None,
    tokenizer_file: str | None = None,
    limits: Limits = Limits(),
    end_id: int = 1,
    split: bool = True,
) -> DataFrame:
    """Tokenize and pack ``examples`` into sequences within ``limits``.

    An example is the tokens of its prompt (if ``prompt_col`` is given), of its
    text, and ``end_id``; only text and end bear loss. NULL texts count as
    empty, so such an example is ``end_id`` alone. With ``split`` examples are
    cut where a sequence is full, without it only those that no sequence could
    hold. ``tokenizer_file`` must drop white space, as word-level BPE
    vocabularies do; by default it is ``word_bpe_49k.json`` in the folder that
    the environment variable TOKENIZER_DIR names.

    One row per placed piece: ``id``, ``start`` and ``length`` in the example's
    tokens, ``ids`` (little-endian 32-bit), ``example_tokens``, ``loss_tokens``
    of the piece, ``sequence_id`` and ``offset`` in the sequence. Offsets of a
    sequence start at 0 and leave no gap. Repeated rows are packed as often as
    they occur.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(path)
        packer = Packer(limits, split, TaskContext.get().partitionId() << 33)
        for batch in batches:
            for part in slices(batch, 1, SLICE_BYTES):
                keys = part.column(0).to_pylist()
                ids, ends = tokenizer.encode(part.column(1))
                prompt, prompt_ends = tokenizer.encode(part.column(2))
                for i, key in enumerate(keys):
                    head = prompt[prompt_ends[i] : prompt_ends[i + 1]]
                    packer.add(key, np.concatenate([head, ids[ends[i] : ends[i + 1]], np.array([end_id], np.uint32)]).astype("<u4"), len(head))
                yield from as_batch(packer)
        packer.pack()
        yield from as_batch(packer)
        pa.default_memory_pool().release_unused()

    prompt = F.col(f"`{prompt_col}`") if prompt_col else F.lit(None)
    columns = examples.select(
        F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"), prompt.cast("string").alias("prompt")
    )
    return columns.mapInArrow(packed, PIECES)


def as_batch(packer: Packer) -> Iterator[pa.RecordBatch]:
    """The pieces placed since the last call."""
    if packer.rows:
        columns = list(zip(*packer.rows, strict=True))
        packer.rows = []
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, pa.binary() if i == 3 else pa.int64()) for i, c in enumerate(columns)],
            names=[field.split()[0] for field in PIECES.split(", ")],
        )
