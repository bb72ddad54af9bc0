"""Words and word shingles of many texts at once, as NumPy arrays.

Used inside tasks, on Arrow columns. A word is a run of anything but ASCII white
space; words and shingles are represented by 64-bit hashes of their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ODD = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
# Text handled at once; a longer text is handled alone.
SLICE_BYTES = 2 << 20


def scramble(x: np.ndarray) -> np.ndarray:
    """A bijective mix of 64-bit values, so that their order looks random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def as_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``key``, ``said`` and ``row`` (all columns), so that later columns cannot clash with the input's."""
    columns = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    return docs.select(F.col(f"`{id_col}`").alias("key"), F.col(f"`{text_col}`").alias("said"), columns.alias("row"))


@dataclass
class Words:
    """The words of several texts in order; ``rows[i]`` is where text ``i`` begins (one entry more than texts)."""

    hashes: np.ndarray
    starts: np.ndarray  # bytes from the start of the word's text
    ends: np.ndarray
    rows: np.ndarray


def split_words(texts: pa.Array, between: np.ndarray = _SPACE) -> Words:
    """Words of a string column; NULL has none. ``between`` says for each byte whether it separates words."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    size = int(bounds[-1] - bounds[0])
    padded = np.zeros(size + 8, np.uint8)
    if size:
        padded[:size] = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    inside = np.zeros(size + 2, bool)
    inside[1:-1] = ~between[padded[:size]]
    first = np.zeros(size + 1, bool)
    first[bounds] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | first))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | first))
    # Eight bytes at a time, the last ones masked.
    eights = np.ndarray(size + 1, "<u8", padded, strides=(1,))
    left = ends - starts
    hashes = left.astype(np.uint64) * _ODD
    live, at = np.arange(len(starts)), starts.copy()
    while len(live):
        taken = np.minimum(left, 8).astype(np.uint64)
        mask = np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - taken * np.uint64(8))
        hashes[live] = scramble((hashes[live] + (eights[at] & mask)) * _ODD)
        more = left > 8
        live, at, left = live[more], at[more] + 8, left[more] - 8
    rows = np.searchsorted(starts, bounds)
    base = np.repeat(bounds[:-1], np.diff(rows))
    return Words(hashes, starts - base, ends - base, rows)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words of a text, and where each text's runs begin.

    Run ``i`` of a text starts at its word ``i``. A text with fewer words, but at
    least one, has one run of all its words.
    """
    counts = np.diff(words.rows)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    rows = np.concatenate([[0], np.cumsum(n)])
    at = np.arange(rows[-1]) + np.repeat(words.rows[:-1] - rows[:-1], n)
    last = np.repeat(words.rows[1:], n)
    hashes = np.zeros(len(at), np.uint64)
    for i in range(size):
        there = at + i < last
        word = words.hashes[np.minimum(at + i, max(len(words.hashes) - 1, 0))] if len(at) else hashes
        hashes = np.where(there, hashes * _ODD + word, hashes)
    return scramble(hashes), rows


def slices(batch: pa.RecordBatch, column: int = 1, most_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts of about ``most_bytes`` of text; a longer text is a part of its own."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    parts = np.cumsum(sizes) // most_bytes
    cuts = [0, *(np.flatnonzero(np.diff(parts)) + 1), batch.num_rows]
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        yield batch.slice(a, b - a)
