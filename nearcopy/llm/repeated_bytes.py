"""Exact removal of long byte strings that occur more than once.

A suffix array would rank every position of the corpus. What is needed of it is
only which positions share their next ``LENGTH`` bytes with another position, and
a few positions decide that for their neighbours. Following the bucket-pointer
idea (Schürmann and Stoye, "An Incomplex Algorithm for Fast Suffix Array
Construction", 2007), positions are first bucketed by a q-gram and the buckets
are then refined by what follows at later offsets:

1. Every position is represented by the smallest-hashed q-gram inside its string,
   its anchor. Equal strings have equal anchors at equal offsets, so equal
   strings always meet in one q-gram bucket. Positions in a row with one anchor
   form a run.
2. Buckets are refined by the bytes of the whole run. Runs that are equal are
   settled with all their positions; so is a run whose bucket holds no other.
3. Only where a run is alone but its q-gram is not, at the edges of repeats, are
   buckets refined position by position.

Equality is that of 64-bit hashes of the strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearcopy.llm.words import scramble, slices
from nearcopy.sources.workspace import new_folder

# Bytes of a repeated string, and of the q-grams inside it that serve as anchors.
LENGTH, GRAM = 200, 100
WIDTH = LENGTH - GRAM + 1
# Positions hashed at once. Places inside a segment fit into 20 bits.
SEGMENT = 1 << 19

# A text is known by ``key`` (its id, if it has one) and ``mark`` (an even hash of it). A run that is settled has an odd mark.
RUNS = "gram long, run long, key long, start long, last long, mark int"
_PLACE = np.uint64((1 << 20) - 1)


def _powers(base: int) -> np.ndarray:
    out = np.full(SEGMENT + 2 * LENGTH + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_BASE = 0x5851F42D4C957F2D
_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 2**64))
_VALUES = scramble(np.arange(1, 257, dtype=np.uint64))


class Hashes:
    """Hashes of any stretch of up to a segment of bytes, from running sums."""

    def __init__(self, data: np.ndarray):
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[data] * _UP[: len(data)])])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return scramble((self.sums[end] - self.sums[start]) * _DOWN[start] + (end - start).astype(np.uint64))


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` values in a row."""
    n = len(values) - width + 1
    blocks = np.append(values, np.full(-len(values) % width, np.iinfo(np.uint64).max, np.uint64)).reshape(-1, width)
    from_left = np.minimum.accumulate(blocks, axis=1).ravel()
    to_right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(to_right[:n], from_left[width - 1 : width - 1 + n])


def anchored_runs(data: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """(gram, run, start, last) of all runs of positions in ``data``, which holds several texts that end at ``ends``."""
    for at in range(0, len(data), SEGMENT):
        part = data[at : at + SEGMENT + LENGTH - 1]
        if len(part) < LENGTH:
            break
        hashes = Hashes(part)
        place = np.arange(len(part) - GRAM + 1)
        grams = hashes.of(place, place + GRAM)
        anchor = (sliding_least(grams & ~_PLACE | place.astype(np.uint64), WIDTH) & _PLACE).astype(np.int64)
        start = np.arange(len(anchor))
        text = np.searchsorted(ends, at + start, side="right")
        whole = at + start + LENGTH <= ends[np.minimum(text, len(ends) - 1)]
        first = whole & np.concatenate([[True], (anchor[1:] != anchor[:-1]) | ~whole[:-1] | (text[1:] != text[:-1])])
        last = whole & np.concatenate([first[1:] | ~whole[1:], [True]])
        first, last = np.flatnonzero(first), np.flatnonzero(last)
        yield grams[anchor[first]], hashes.of(first, last + LENGTH), at + first, at + last


def _run_finder(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            texts = part.column(1).cast(pa.large_string())
            _, offsets, buffer = texts.buffers()
            bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
            data = np.frombuffer(buffer or b"", np.uint8)[bounds[0] : bounds[-1]]
            bounds, ids, marks = bounds - bounds[0], part.column(0).to_numpy(), part.column(2).to_numpy()
            for gram, run, start, last in anchored_runs(data, bounds[1:]):
                text = np.searchsorted(bounds[1:], start, side="right")
                # Runs that repeat within this part are settled here; one of each goes on to meet the rest.
                order = np.argsort(run, kind="stable")
                same = run[order][1:] == run[order][:-1]
                settled = np.zeros(len(run), np.int32)
                settled[order[1:][same]] = settled[order[:-1][same]] = 1
                spare = order[1:][same]
                gram = gram.copy()
                gram[spare] = scramble(gram[spare] + ids[text[spare]].astype(np.uint64) * np.uint64(_BASE) + start[spare].astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(gram.view(np.int64)), pa.array(run.view(np.int64)), pa.array(ids[text]), pa.array(start - bounds[text]), pa.array(last - bounds[text]), pa.array(marks[text] | settled)],
                    names=["gram", "run", "key", "start", "last", "mark"],
                )


def with_neighbours(batches: Iterator[pa.RecordBatch], n_keys: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray], list[np.ndarray]]]:
    """Each sorted batch with, per key column, whether a row's key equals the previous and the next row's.

    Only one row is carried from batch to batch, however many share a key.
    """
    before, held = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        if held is not None:
            yield _compared(held, before, batch, n_keys)
            before = held
        held = batch
    if held is not None:
        yield _compared(held, before, None, n_keys)


def _compared(batch: pa.RecordBatch, before: pa.RecordBatch | None, after: pa.RecordBatch | None, n_keys: int) -> tuple:
    previous, following = [], []
    for c in range(n_keys):
        key = batch.column(c).to_numpy()
        same = key[1:] == key[:-1]
        previous.append(np.concatenate([[before is not None and before.column(c)[-1].as_py() == key[0]], same]))
        following.append(np.concatenate([same, [after is not None and after.column(c)[0].as_py() == key[-1]]]))
    return batch, previous, following


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per run: whether its positions are ``repeated``, and whether they have to be looked at ``singly``."""
    for batch, (gram_before, run_before), (gram_after, run_after) in with_neighbours(batches, 2):
        repeated = run_before | run_after | (batch.column(5).to_numpy() & 1 == 1)
        # At a change from one run to the next in a bucket, both sides may share part of their positions.
        singly = (gram_before & ~run_before) | (gram_after & ~run_after)
        rows = pa.array(repeated | singly)
        mark = pa.array(batch.column(5).to_numpy() & np.int32(-2))
        columns = [batch.column(2), mark, batch.column(3), batch.column(4), pa.array(repeated), pa.array(singly)]
        yield pa.RecordBatch.from_arrays([pc.filter(c, rows) for c in columns], names=["key", "mark", "start", "last", "repeated", "singly"])


def _position_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            data = np.frombuffer(batch.column(1)[row].as_buffer(), np.uint8)
            start, last = (c.to_numpy() for c in batch.column(2)[row].values.flatten())
            sizes = last - start + 1
            places = np.repeat(start - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            for at in range(0, len(data), SEGMENT):
                here = places[(places >= at) & (places < at + SEGMENT)]
                if len(here):
                    hashed = Hashes(data[at : at + SEGMENT + LENGTH]).of(here - at, here - at + LENGTH)
                    keys = np.full(len(here), batch.column(0)[row].as_py(), np.int64)
                    marks = np.full(len(here), batch.column(3)[row].as_py(), np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(hashed.view(np.int64)), pa.array(keys), pa.array(marks), pa.array(here)], names=["hash", "key", "mark", "start"]
                    )


def _equal_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, (before,), (after,) in with_neighbours(batches, 1):
        rows = pa.array(before | after)
        yield pa.RecordBatch.from_arrays([pc.filter(batch.column(c), rows) for c in (1, 2, 3, 3)], names=["key", "mark", "start", "last"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            kept, starts, ends = [], [], []
            for text, spans in zip(part.column(1), part.column(2), strict=True):
                data = np.frombuffer(text.as_buffer() or b"", np.uint8)
                depth = np.zeros(len(data) + 1, np.int32)
                if spans.is_valid:
                    start, last = (c.to_numpy() for c in spans.values.flatten())
                    np.add.at(depth, start, 1)
                    np.add.at(depth, last + LENGTH, -1)
                edges = np.diff(np.concatenate([[0], (np.cumsum(depth) > 0).astype(np.int8)]))
                starts.append(np.flatnonzero(edges == 1))
                ends.append(np.flatnonzero(edges == -1))
                kept.append(data[np.cumsum(depth)[:-1] == 0].tobytes())
            numbers = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(kept, pa.binary()), pa.array(starts, numbers), pa.array(ends, numbers)], names=["id", "kept", "starts", "ends"]
            )


def without_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text without the bytes covered by a 200-byte string that also starts anywhere else.

    "Anywhere" is any position of any text, the same one included; overlapping
    occurrences count. All strings are judged on the texts as given, so no copy
    stays. One row per document: ``id``, ``kept`` (the remaining bytes), and
    ``starts`` and ``ends`` of the removed stretches. NULL counts as empty. Rows
    that repeat an id, or have none, are documents of their own.
    """
    # Both joins below read the same columns of the texts by the same keys, so they share one shuffle.
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text")).select(
        F.coalesce("id", F.xxhash64("text")).alias("key"), "text", F.hash("text").bitwiseAND(F.lit(-2)).alias("mark"), "id"
    )
    settled = (
        texts.mapInArrow(_run_finder, RUNS)
        .repartition("gram")
        .sortWithinPartitions("gram", "run")
        .mapInArrow(_settle, "key long, mark int, start long, last long, repeated boolean, singly boolean")
    )
    stored = new_folder(docs.sparkSession, "runs")
    settled.write.parquet(stored)
    settled = docs.sparkSession.read.parquet(stored)
    span = F.struct("start", "last")
    singly = settled.where("singly").groupBy("key", "mark").agg(F.collect_list(span).alias("runs"))
    equal = (
        texts.join(singly, ["key", "mark"])
        .select("key", "text", "runs", "mark", "id")
        .mapInArrow(_position_hashes, "hash long, key long, mark int, start long")
        .repartition("hash")
        .sortWithinPartitions("hash")
        .mapInArrow(_equal_positions, "key long, mark int, start long, last long")
    )
    repeated = settled.where("repeated").select("key", "mark", "start", "last").unionByName(equal)
    spans = repeated.groupBy("key", "mark").agg(F.collect_list(span).alias("spans"))
    return texts.join(spans, ["key", "mark"], "left").select("id", "text", "spans").mapInArrow(_cut, "id long, kept binary, starts array<long>, ends array<long>")
