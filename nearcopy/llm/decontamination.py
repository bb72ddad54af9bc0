"""Benchmark passages in training texts, found with suffix arrays of the texts.

The texts are cut into shards of a few megabytes. For each shard, a suffix array
orders all its words by the words that follow. Every suffix of every benchmark
item is then looked up by binary search in every shard, which gives all places
where the text goes on like the item. Places next to each other join into the
longest verbatim match.

A suffix matters up to the length of a window only, so neither array nor search
looks further; this keeps the work in proportion to the text however long its
repeats are. The benchmark travels to the tasks in blocks of bounded size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from nearcopy.llm.words import Words, slices, split_words
from nearcopy.sources.workspace import new_folder

# Words of a window.
WINDOW = 10
# Windows of one block of the benchmark: 80 bytes and an item id each.
BLOCK = 500_000
# Text of one suffix array; a longer text has one of its own.
SHARD_BYTES = 4 << 20

# Words are made of ASCII letters and digits and of everything beyond ASCII.
_BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

FOUND = "n_words long, matches array<struct<word:long,n_words:long,start:long,end:long>>, items array<string>"


def plain_words(texts: pa.Array) -> Words:
    """The words of each text, with ASCII letters in lower case."""
    return split_words(pc.ascii_lower(pc.fill_null(texts, "")), _BETWEEN)


def following(values: np.ndarray, ends: np.ndarray, step: int) -> np.ndarray:
    """The value ``step`` places on, or 0 beyond the end of the text."""
    there = np.arange(len(values)) + step
    return np.where(there < ends, values[np.minimum(there, len(values) - 1)], np.uint64(0))


def suffix_array(hashes: np.ndarray, ends: np.ndarray, depth: int) -> np.ndarray:
    """All places, ordered by their next ``depth`` words; ``ends`` has the end of each place's text.

    Ranks by the next few words are combined into ranks by more of them, three
    at a time while three fit into 64 bits.
    """
    bits = max(len(hashes), 1).bit_length()
    together = min(64 // bits, 3)
    key, length = hashes, 1
    while True:
        order = np.argsort(key)
        if length == depth:
            return order
        ranked = key[order]
        ranks = np.empty(len(key), np.uint64)
        ranks[order] = np.cumsum(np.concatenate([[1], ranked[1:] != ranked[:-1]])[: len(key)]).astype(np.uint64)
        key, reach = ranks, length
        for _ in range(together - 1):
            step = min(reach, depth - length)
            key = (key << np.uint64(bits)) | following(ranks, ends, step)
            reach = step + length
        length = reach


def look_up(hashes: np.ndarray, ends: np.ndarray, order: np.ndarray, windows: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each window the range of ``order`` whose places go on with its words.

    ``windows`` has one row of word hashes per window, of which the first ``sizes`` count.
    """
    n = len(windows)
    asked = np.tile(np.arange(n), 2)
    after = np.repeat([False, True], n)  # whether equal places lie before the border that is sought
    low, high = np.zeros(2 * n, np.int64), np.full(2 * n, len(order))
    while True:
        open_ = np.flatnonzero(low < high)
        if not len(open_):
            return low[:n], low[n:]
        middle = (low[open_] + high[open_]) // 2
        place, window = order[middle], asked[open_]
        before = after[open_].copy()
        equal = np.arange(len(open_))
        for i in range(windows.shape[1]):
            equal = equal[i < sizes[window[equal]]]
            if not len(equal):
                break
            there = place[equal] + i
            word = np.where(there < ends[place[equal]], hashes[np.minimum(there, len(hashes) - 1)], np.uint64(0))
            wanted = windows[window[equal], i]
            before[equal] = np.where(word == wanted, after[open_[equal]], word < wanted)
            equal = equal[word == wanted]
        low[open_] = np.where(before, middle + 1, low[open_])
        high[open_] = np.where(before, high[open_], middle)


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``item`` and ``window``, the hashes of up to ``WINDOW`` words from each word on."""
    for batch in batches:
        for part in slices(batch):
            words = plain_words(part.column(1))
            counts = np.diff(words.rows)
            n = np.where(counts >= WINDOW, counts - WINDOW + 1, np.minimum(counts, 1))
            item = np.repeat(np.arange(len(n)), n)
            first = np.arange(len(item)) - np.repeat(np.cumsum(n) - n - words.rows[:-1], n)
            size = np.minimum(counts[item], WINDOW)
            windows = [words.hashes[a : a + s].tobytes() for a, s in zip(first.tolist(), size.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(item)), pa.array(windows, pa.binary())], names=["item", "window"])


@dataclass
class Wanted:
    """One block of the benchmark's windows; window ``w`` stands in ``items[rows[w]:rows[w + 1]]``."""

    windows: np.ndarray
    sizes: np.ndarray
    items: list[str]
    rows: np.ndarray

    @staticmethod
    def of(block: pa.Table) -> Wanted:
        distinct = block.column("window").combine_chunks().dictionary_encode()
        sizes = pc.binary_length(distinct.dictionary).to_numpy() // 8
        windows = np.zeros((len(sizes), WINDOW), np.uint64)
        windows[np.arange(WINDOW) < sizes[:, None]] = np.frombuffer(b"".join(distinct.dictionary.to_pylist()), np.uint64)
        order = np.argsort(distinct.indices.to_numpy(), kind="stable")
        rows = np.searchsorted(distinct.indices.to_numpy()[order], np.arange(len(sizes) + 1))
        return Wanted(windows, sizes, block.column("item").combine_chunks().take(pa.array(order)).to_pylist(), rows)

    def places(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """(place, window) of every occurrence in the texts, by way of their suffix array."""
        ends = np.repeat(words.rows[1:], np.diff(words.rows))
        order = suffix_array(words.hashes, ends, WINDOW)
        low, high = look_up(words.hashes, ends, order, self.windows, self.sizes)
        found = high - low
        nth = np.arange(found.sum()) - np.repeat(np.cumsum(found) - found, found)
        return order[np.repeat(low, found) + nth], np.repeat(np.arange(len(found)), found)


def _stretches(covered: np.ndarray, words: Words) -> tuple[np.ndarray, pa.Array]:
    """Where each text's list begins, and the longest runs of covered words that stay inside a text."""
    edge = np.zeros(len(covered) + 1, bool)
    edge[words.rows] = True
    first = np.flatnonzero(covered & (edge[:-1] | ~np.concatenate([[False], covered[:-1]])))
    last = np.flatnonzero(covered & (edge[1:] | ~np.concatenate([covered[1:], [False]])))
    rows = np.searchsorted(first, words.rows)
    text = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    values = (first - words.rows[text], last - first + 1, words.starts[first], words.ends[last])
    return rows, pa.StructArray.from_arrays([pa.array(v, pa.int64()) for v in values], names=["word", "n_words", "start", "end"])


def _search(wanted: Broadcast, text_at: int) -> Callable:
    """Look a block of the benchmark up in all texts and add what it finds to what earlier blocks found."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.RecordBatch.from_arrays([*batch.columns, batch.column(0).field(text_at)], names=[*batch.schema.names, "text"])
            for part in slices(texts, -1, SHARD_BYTES):
                words = plain_words(part.column(-1))
                place, window = wanted.value.places(words)
                change = np.zeros(len(words.hashes) + 1, np.int64)
                np.add.at(change, place, 1)
                np.add.at(change, place + wanted.value.sizes[window], -1)
                met: dict[int, set] = defaultdict(set)
                n_windows = max(len(wanted.value.sizes), 1)
                for row, w in zip(*np.divmod(np.unique((np.searchsorted(words.rows, place, side="right") - 1) * n_windows + window), n_windows), strict=True):
                    met[int(row)].update(wanted.value.items[wanted.value.rows[w] : wanted.value.rows[w + 1]])
                if part.num_columns > 2:
                    for row, (matches, items) in enumerate(zip(part.column(2).to_pylist(), part.column(3).to_pylist(), strict=True)):
                        met[row].update(items)
                        for m in matches:
                            change[words.rows[row] + m["word"]] += 1
                            change[words.rows[row] + m["word"] + m["n_words"]] -= 1
                rows, stretches = _stretches(np.cumsum(change)[:-1] > 0, words)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array(np.diff(words.rows), pa.int64()),
                        pa.ListArray.from_arrays(pa.array(rows, pa.int32()), stretches),
                        pa.array([sorted(met[row]) if row in met else [] for row in range(part.num_rows)], pa.list_(pa.string())),
                    ],
                    names=["row", "n_words", "matches", "items"],
                )

    return search


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", block: int = BLOCK
) -> DataFrame:
    """What of the benchmark each text holds verbatim.

    An item occurs in a text if ten of its words in a row do; an item of fewer
    words occurs as a whole. Case of ASCII letters, white space and punctuation
    do not matter, and NULL and empty texts match nothing. One row per row of
    ``docs``: ``row`` (all its columns), ``n_words``, ``matches`` (the longest
    stretches that item windows cover: first word, number of words, and the bytes
    of the UTF-8 text from ``start`` to ``end``), and ``items``, the sorted
    distinct ids of the items that occur. Items without an id count as ``''``.

    A benchmark of more than ``block`` windows is looked up block by block, and
    the rows so far are stored in between, so no task or driver holds more than
    one block.
    """
    spark = docs.sparkSession
    item = F.coalesce(F.col(f"`{item_col}`").cast("string"), F.lit(""))
    windows = benchmark.select(item.alias("item"), F.col(f"`{item_text_col}`").alias("text")).mapInArrow(_item_windows, "item string, window binary").distinct()
    stored = new_folder(spark, "benchmark-windows")
    windows.write.parquet(stored)
    windows = spark.read.parquet(stored)
    n_blocks = max(-(-windows.count() // block), 1)
    found = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    schema = StructType([StructField("row", found.schema["row"].dataType), *StructType.fromDDL(FOUND).fields])
    for i in range(n_blocks):
        if i:
            so_far = new_folder(spark, "benchmark-matches")
            found.write.parquet(so_far)
            found = spark.read.parquet(so_far)
        part = windows.where(F.pmod(F.xxhash64("window", "item"), F.lit(n_blocks)) == i)
        wanted = spark.sparkContext.broadcast(Wanted.of(part.toArrow()))
        found = found.mapInArrow(_search(wanted, docs.columns.index(text_col)), schema)
    return found


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that hold a benchmark item or ten words in a row of one."""
    found = benchmark_matches(docs, benchmark, text_col, item_col, item_text_col)
    return found.where(F.size("items") == 0).select("row.*")
