"""Passages that repeat across documents, found with compact windows.

For one hash function, all stretches of a text that share their smallest shingle
form a compact window: the shingle and how far it stays the smallest to both
sides. A Cartesian tree over the shingles' hashes yields the windows that can
hold a passage of the wanted length, about two per such length and hash function
instead of one signature per stretch (Peng, Wang and Deng, "Near-Duplicate
Sequence Search at Scale for Large Language Model Memorization Evaluation",
2023). Windows of two texts with the same smallest shingle are laid over each
other there; texts whose windows meet under enough hash functions are compared
word by word.

A common phrase can be the smallest shingle of many unrelated windows. Windows
therefore carry short hashes of the words around their shingle. For every stretch
of about 50, 35 and 23 words around the shingle, a window is paired with the first
document that has the same stretch, however many others share only the phrase.
Stretches are matched by sorting, so a passage in very many documents costs a few
pairs per document, and the first occurrence is the one that stays.

For passages with changed words, every window is also laid over the first one that
holds its shingle. If those do not overlap enough, the one before it and then all
earlier ones are tried; such texts must meet under several hash functions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearcopy.llm.jaccard_join import runs
from nearcopy.llm.words import Words, as_rows, scramble, shingles, slices, split_words
from nearcopy.sources.workspace import new_folder

SHINGLE = 5
# Hash functions, and how many of them must agree before texts are compared.
HASHES, ENOUGH = 5, 2
# Flags that count as so many hash functions, for windows with the same words around their shingle.
SURE = (2**ENOUGH - 1) << 8
# Words around a shingle are hashed three at a time, to 4 bits, 15 times to each side.
GROUP, GROUPS, BITS = 3, 15, 4
# Groups that must agree next to each other. Any 45 words around a shingle hold 14 whole groups.
AGREEING = (14, 10, 6)
# Within one slice of input, more windows than this on one shingle are linked on the spot if their surroundings are equal.
CROWD = 8
# Bytes added on both sides of the stretches to compare: a passage can go on past where the windows met.
MARGIN = 600

WINDOWS = "key long, id long, low long, middle long, high long, left long, right long"
MEETINGS = "id long, start long, end long, of_id long, of_start long, of_end long, hashes int"
PASSAGES = "id long, start long, end long, n_words long, of_id long, of_start long, of_end long, text_hash long"

_LOW = np.uint64(0xFFFFFFFF)
_STEP = 0x9E3779B1
_BACK = np.uint64(pow(_STEP, -1, 2**32))


def compact_windows(values: np.ndarray, rows: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first, middle, last) of every compact window of at least ``least`` values.

    Builds the Cartesian trees of all texts (value ``rows[i]`` to ``rows[i+1]``)
    together, one level at a time. Ties are broken at random, which keeps the
    trees shallow when a text repeats one shingle.
    """
    places = np.arange(len(values), dtype=np.uint64)
    ranked = np.append((values & ~_LOW) | (places * np.uint64(_STEP) & _LOW), np.uint64(0))
    start, end = rows[:-1], rows[1:]
    found = []
    while True:
        wide = end - start >= least
        start, end = start[wide], end[wide]
        if not len(start):
            break
        smallest = np.minimum.reduceat(ranked, np.stack([start, end], 1).ravel())[::2]
        middle = ((smallest & _LOW) * _BACK & _LOW).astype(np.int64)
        found.append((start, middle, end - 1))
        start, end = np.stack([start, middle + 1], 1).ravel(), np.stack([middle, end], 1).ravel()
    if not found:
        return (np.zeros(0, np.int64),) * 3
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def surroundings(words: Words, groups: np.ndarray, text: np.ndarray, first: np.ndarray, ids: np.ndarray) -> list[np.ndarray]:
    """Hashes of the words before and after the shingles that begin at the words ``first``, the nearest in the lowest bits.

    ``groups`` has a hash of the words from each word on. Beyond the ends of a text come bits that match no other text.
    """
    nothing = scramble(scramble(ids.astype(np.uint64)) + first.astype(np.uint64))
    sides = [np.zeros(len(first), np.uint64) for _ in range(2)]
    for g in range(GROUPS):
        before, after = first - GROUP * (g + 1), first + SHINGLE + GROUP * g
        for side, at, inside in ((0, before, before >= words.rows[text]), (1, after, after + GROUP <= words.rows[text + 1])):
            said = np.where(inside, groups[np.where(inside, at, 0)], nothing >> np.uint64(BITS * g))
            sides[side] |= (said & np.uint64(2**BITS - 1)) << np.uint64(BITS * g)
    return sides


def _windows(min_words: int) -> Callable:
    least = min_words - SHINGLE + 1

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = split_words(part.column(1))
                values, rows = shingles(words, SHINGLE)
                text = np.repeat(np.arange(part.num_rows), np.diff(rows))
                ids = part.column(0).to_numpy()[text]
                groups = shingles(Words(words.hashes, words.starts, words.ends, np.array([0, len(words.hashes)])), GROUP)[0]
                first_word = np.arange(len(values)) + np.repeat(words.rows[:-1] - rows[:-1], np.diff(rows))
                found = []
                for h in range(HASHES):
                    hashed = scramble(values + np.uint64(h + 1))
                    low, middle, high = compact_windows(hashed, rows, least)
                    key = (hashed[middle] & ~np.uint64(7)) | np.uint64(h)
                    last_word = np.minimum(first_word[high] + SHINGLE - 1, len(words.ends) - 1)
                    around = surroundings(words, groups >> np.uint64(BITS * h), text[middle], first_word[middle], ids[middle])
                    bounds = (words.starts[first_word[low]], words.starts[first_word[middle]], words.ends[last_word])
                    found.append((key, ids[middle], *bounds, *(side.view(np.int64) for side in around)))
                key, *rest = (np.concatenate(x) for x in zip(*found, strict=True))
                yield _as_windows(*_thin_crowds(key, np.stack(rest, 1).astype(np.int64)))

    return windows


def _as_windows(key: np.ndarray, rest: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(key.view(np.int64))] + [pa.array(c) for c in rest.T.astype(np.int64)], names=[f.split()[0] for f in WINDOWS.split(", ")])


def _thin_crowds(key: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Give crowded keys' windows with the surroundings of an earlier one here a key of their own, together with that one.

    Whatever such a window shares with other documents, the earlier one shares too.
    """
    order = np.lexsort((rest[:, 2], rest[:, 0], key))
    key, rest = key[order], rest[order]
    sizes = np.unique(key, return_counts=True)[1]
    crowded = np.flatnonzero(np.repeat(sizes, sizes) > CROWD)
    first = crowded[first_equal(scramble(scramble(key[crowded] + rest[crowded, 4].view(np.uint64)) + rest[crowded, 5].view(np.uint64)))[0]]
    met = rest[first, 0] != rest[crowded, 0]
    later, earlier = crowded[met], first[met]
    own = (scramble(key[later] + rest[later, 0].astype(np.uint64) * np.uint64(_STEP) + rest[later, 2].astype(np.uint64)) & ~np.uint64(7)) | (key[later] & np.uint64(7))
    met = rest[earlier]
    key = key.copy()
    key[later] = own
    return np.concatenate([key, own]), np.concatenate([rest, met])


def first_equal(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value the place where it occurs first, and how often it occurs."""
    if not len(codes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    order = np.argsort(codes)
    ranked = codes[order]
    starts = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    sizes = np.diff(np.append(starts, len(codes)))
    first, often = np.empty(len(codes), np.int64), np.empty(len(codes), np.int64)
    first[order], often[order] = np.repeat(np.minimum.reduceat(order, starts), sizes), np.repeat(sizes, sizes)
    return first, often


def same_stretches(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of windows and of earlier windows, in other documents, with the same stretch of words around the same shingle.

    ``rows`` has the columns of ``WINDOWS`` as rows, sorted, with all windows of
    each key. Each of a window's longest stretches gets the key's first window if
    all its groups but one agree there, else the first window with the same
    stretch. Shorter stretches get one only where no longer one around them has.
    Equal partners count once.
    """
    n = rows.shape[1]
    again = rows[0, 1:] == rows[0, :-1]
    live = np.flatnonzero(np.append(again, False) | np.insert(again, 0, False))
    key, ids, left, right = rows[0, live].view(np.uint64), rows[1, live], rows[5, live].view(np.uint64), rows[6, live].view(np.uint64)
    first = first_equal(key)[0]
    changes = []  # up to each group, how many groups differ from those of the key's first window
    for side in (left, right):
        groups = (side ^ side[first])[:, None] >> np.arange(0, BITS * GROUPS, BITS, dtype=np.uint64) & np.uint64(2**BITS - 1)
        changes.append(np.insert(np.cumsum(groups != 0, axis=1, dtype=np.int8), 0, 0, axis=1))
    other = ids != ids[first]
    longest = AGREEING[0]
    done = np.zeros((len(live), longest + 1), bool)
    pairs = [np.zeros(0, np.int64)]
    for agreeing in AGREEING:
        found = done.copy()
        for before in range(agreeing + 1):
            around = slice(before, before + longest - agreeing + 1)
            open_ = ~done[:, around].any(axis=1)
            if agreeing == longest:
                near = other & (changes[0][:, before] + changes[1][:, agreeing - before] <= 1)
                pairs.append(live[near] * n + live[first[near]])
                found[near, before] = True
                open_ &= ~near
            if not open_.any():
                continue
            masks = [np.uint64(2 ** (BITS * g) - 1) for g in (before, agreeing - before)]
            same = first_equal(scramble(scramble(key + scramble(left & masks[0])) + (right & masks[1])))[0]
            met = np.flatnonzero(open_ & (ids != ids[same]))
            pairs.append(live[met] * n + live[same[met]])
            found[met, around] = True
        done = found
    return np.divmod(np.unique(np.concatenate(pairs)), max(n, 1))


def widest(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Rows that no other row exceeds both in ``before`` and in ``after``; whatever overlaps another row enough overlaps one of these."""
    order = np.lexsort((-after, -before))
    best = np.maximum.accumulate(after[order])
    return order[np.concatenate([[True], best[1:] > best[:-1]])] if len(order) else order


def _still_needed(rows: np.ndarray) -> np.ndarray:
    """Of one key's windows so far, those that later ones have to be compared with: the first, the last and the widest."""
    _, ids, low, middle, high = rows
    own = ids == ids[-1]
    needed = [np.array([0, len(ids) - 1])]
    for part in (np.flatnonzero(own), np.flatnonzero(~own)):  # the last document may go on and must not meet itself
        needed.append(part[widest((middle - low)[part], (high - middle)[part])])
    return rows[:, np.unique(np.concatenate(needed))]


def partners(rows: np.ndarray, n_old: int, min_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window from ``n_old`` on an earlier window of its key, in another document, that overlaps it by ``min_bytes``.

    That is the key's first window, else the one before, else the one that
    overlaps most. ``rows`` holds key, id, low, middle and high, sorted. Returns
    the places of the windows and of their partners; those without one are left out.
    """
    key, ids, low, middle, high = rows
    before, after = middle - low, high - middle
    starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])[: len(key)])
    first = np.repeat(starts, np.diff(np.append(starts, len(key))))
    left = np.flatnonzero((first != np.arange(len(key))) & (np.arange(len(key)) >= n_old))

    def overlap(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.where(ids[a] != ids[b], np.minimum(before[a], before[b]) + np.minimum(after[a], after[b]), -1)

    pairs = []
    for others in (first, np.arange(len(key)) - 1):
        met = overlap(left, others[left]) >= min_bytes
        pairs.append((left[met], others[left[met]]))
        left = left[~met]
    for row in left:
        earlier = np.arange(first[row], row)
        shared = overlap(row, earlier)
        if shared.max() >= min_bytes:
            pairs.append(([row], [earlier[shared.argmax()]]))
    return tuple(np.concatenate(x).astype(np.int64) for x in zip(*pairs, strict=True))


def _overlaps(rows: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The columns of ``MEETINGS``, as rows, of windows ``a`` and their partners ``b``."""
    key, ids, low, middle, high = rows[:5]
    back, on = np.minimum((middle - low)[a], (middle - low)[b]), np.minimum((high - middle)[a], (high - middle)[b])
    return np.stack([ids[a], middle[a] - back, middle[a] + on, ids[b], middle[b] - back, middle[b] + on, 1 << (key[a] & 7)])


def _meetings(min_bytes: int) -> Callable:
    def meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        old = np.zeros((5, 0), np.int64)
        for table in runs(batches, 1):
            rows = np.stack([c.to_numpy() for c in table.columns])
            found = _overlaps(rows, *same_stretches(rows))
            found[6] |= SURE
            yield _as_meetings(found)
            for batch in table.to_batches():
                rows = np.concatenate([old, np.stack([c.to_numpy() for c in batch.columns[:5]])], axis=1)
                yield _as_meetings(_overlaps(rows, *partners(rows, old.shape[1], min_bytes)))
                old = _still_needed(rows[:, rows[0] == rows[0, -1]])

    return meetings


def _as_meetings(found: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in found[:6]] + [pa.array(found[6].astype(np.int32))], names=[f.split()[0] for f in MEETINGS.split(", ")])


def common_length(a: np.ndarray, b: np.ndarray) -> int:
    """How many values ``a`` and ``b`` have in common from their start on."""
    at, step, n = 0, 64, min(len(a), len(b))
    while at < n:
        same = a[at : min(at + step, n)] == b[at : min(at + step, n)]
        if not same.all():
            return at + int(same.argmin())
        at, step = at + len(same), 4 * step
    return n


def alike(ours: np.ndarray, theirs: np.ndarray, threshold: float, least: int) -> Iterator[tuple[int, int, int, int]]:
    """Stretches of at least ``least`` of our shingles that resemble a stretch of theirs: (first, last) of both.

    Runs of shared shingles are joined from left to right for as long as the two
    stretches' Jaccard similarity stays at the threshold.
    """
    order = np.argsort(theirs, kind="stable")
    at = np.minimum(np.searchsorted(theirs, ours, sorter=order), len(theirs) - 1)
    place = order[at]
    shared = theirs[place] == ours
    if np.count_nonzero(shared) < threshold * least:
        return
    # Where their text has a shingle more than once, the place that continues our run counts.
    done = 0
    for jump in (np.flatnonzero(shared[1:] & shared[:-1] & (np.diff(place) != 1)) + 1).tolist():
        if jump >= done:
            there = int(place[jump - 1]) + 1
            done = jump + common_length(ours[jump:], theirs[there:])
            place[jump:done] = there + np.arange(done - jump)
    # A run goes on while both texts move by one shingle.
    there = np.flatnonzero(shared)
    cuts = np.flatnonzero((np.diff(there) != 1) | (np.diff(place[there]) != 1)) + 1
    current = None
    for run in np.split(there, cuts):
        a, b, c, d = int(run[0]), int(run[-1]), int(place[run[0]]), int(place[run[-1]])
        if current:
            x, y = ours[current[0] : b + 1], theirs[min(current[2], c) : max(current[3], d) + 1]
            both = len(np.intersect1d(x, y))
            if both >= threshold * (len(np.unique(x)) + len(np.unique(y)) - both):
                current = (current[0], b, min(current[2], c), max(current[3], d))
                continue
            if current[1] - current[0] + 1 >= least:
                yield current
        current = (a, b, c, d)
    if current and current[1] - current[0] + 1 >= least:
        yield current


def whole_words(words: Words, stretches: pa.Array, low: np.ndarray) -> Words:
    """The words of stretches that begin at byte ``low`` of their texts, without words that may go on outside.

    Stretches that reach the end of their text have a space behind it.
    """
    text = np.repeat(np.arange(len(low)), np.diff(words.rows))
    sizes = pc.binary_length(stretches).to_numpy(zero_copy_only=False)
    whole = ((words.starts > 0) | (low[text] == 0)) & (words.ends < sizes[text])
    rows = np.concatenate([[0], np.cumsum(whole)])[words.rows]
    return Words(words.hashes[whole], words.starts[whole], words.ends[whole], rows)


def _verified(threshold: float, min_words: int) -> Callable:
    least = min_words - SHINGLE + 1

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 2):
                ids, starts, of_ids, of_starts, hashes = (part.column(c).to_numpy() for c in (0, 1, 3, 4, 6))
                # Stretches are cut at bytes, also inside characters. A passage that began there would leave half a character behind.
                sides = [
                    whole_words(split_words(part.column(c).cast(pa.large_binary()).view(pa.large_string())), part.column(c), low)
                    for c, low in ((2, starts), (5, of_starts))
                ]
                (ours, our_rows), (theirs, their_rows) = (shingles(s, SHINGLE) for s in sides)
                rows = []
                for i in range(part.num_rows):
                    mine, other = ours[our_rows[i] : our_rows[i + 1]], theirs[their_rows[i] : their_rows[i + 1]]
                    if len(mine) < least or not len(other):
                        continue
                    (a, a_rows), (b, b_rows) = ((s, s.rows[i]) for s in sides)
                    for first, last, of_first, of_last in alike(mine, other, threshold, least):
                        rows.append(
                            (
                                ids[i],
                                starts[i] + a.starts[a_rows + first],
                                starts[i] + a.ends[a_rows + last + SHINGLE - 1],
                                last - first + SHINGLE,
                                of_ids[i],
                                of_starts[i] + b.starts[b_rows + of_first],
                                of_starts[i] + b.ends[min(b_rows + of_last + SHINGLE, b.rows[i + 1]) - 1],
                                hashes[i],
                            )
                        )
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names=[f.split()[0] for f in PASSAGES.split(", ")])

    return verified


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50, threshold: float = 0.8) -> DataFrame:
    """Passages of at least ``min_words`` words that resemble an earlier passage.

    Two passages resemble each other if the Jaccard similarity of their five-word
    shingles is at least ``threshold``. "Earlier" means in a document of smaller
    id; what a document repeats of itself is left alone. One row per passage and the passage it
    repeats: ``id``, ``start`` and ``end`` (bytes of the UTF-8 text, ending after
    the last word), ``n_words``, ``of_id``, ``of_start``, ``of_end``, and
    ``text_hash``, which tells texts apart where rows repeat an id. Such rows are
    not compared with each other. Rows may overlap. NULL and short texts have no
    passages.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text")).where("id is not null and text is not null")
    # Stored, so that the shuffled windows can go before the texts are shuffled.
    stored = new_folder(spark, "meetings")
    (
        texts.mapInArrow(_windows(min_words), WINDOWS)
        .repartition("key")
        .sortWithinPartitions("key", "id", "middle")
        .mapInArrow(_meetings(2 * min_words), MEETINGS)
        .groupBy("id", "of_id")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.min("of_start").alias("of_start"),
            F.max("of_end").alias("of_end"),
            F.bit_count(F.bit_or("hashes")).alias("n_hashes"),
        )
        .where(F.col("n_hashes") >= ENOUGH)
        .write.parquet(stored)
    )
    met = spark.read.parquet(stored)

    def stretch(start: str, end: str) -> tuple[Column, Column]:
        low, high = F.greatest(F.col(start) - MARGIN, F.lit(0)), F.col(end) + MARGIN
        cut = F.substring(F.col("text").cast("binary"), (low + 1).cast("int"), (high - low).cast("int"))
        return low, F.concat(cut, F.when(F.octet_length("text") <= high, F.lit(b" ")).otherwise(F.lit(b"")))

    # Both joins read the texts by id and share one shuffle of them.
    of_low, other = stretch("of_start", "of_end")
    others = met.join(texts.withColumnRenamed("id", "of_id"), "of_id").select("id", "start", "end", "of_id", of_low.alias("of_low"), other.alias("other"))
    low, mine = stretch("start", "end")
    return (
        others.join(texts, "id")
        .select("id", low.alias("low"), mine.alias("mine"), "of_id", "of_low", "other", F.xxhash64("text").alias("text_hash"))
        .mapInArrow(_verified(threshold, min_words), PASSAGES)
    )


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50, threshold: float = 0.8) -> DataFrame:
    """``docs`` with every repeated passage cut out of its text, the first occurrence excepted.

    Columns stay as they are. A document of which no word is left is dropped.
    """
    spans = (
        repeated_passages(docs, id_col, text_col, min_words, threshold)
        .groupBy(F.col("id").alias("span_id"), "text_hash")
        .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
    )
    data = F.encode(F.col("said"), "UTF-8")
    # What stays between the spans: from the furthest end so far to the next start.
    kept = F.aggregate(
        F.col("spans"),
        F.struct(F.lit(0).cast("long").alias("at"), F.lit(b"").alias("kept")),
        lambda s, x: F.struct(
            F.greatest(s["at"], x["end"]).alias("at"),
            F.concat(s["kept"], _part(data, s["at"], F.greatest(x["start"], s["at"]))).alias("kept"),
        ),
        lambda s: F.concat(s["kept"], _part(data, s["at"], F.octet_length(data).cast("long"))),
    )
    text = F.when(F.col("spans").isNull(), F.col("said")).otherwise(F.decode(kept, "UTF-8"))
    cut = as_rows(docs, id_col, text_col).join(spans, (F.col("key") == F.col("span_id")) & (F.xxhash64("said") == F.col("text_hash")), "left")
    left = cut.where(F.col("spans").isNull() | text.rlike(r"[^\x20\x09-\x0D]"))
    return left.select(*[text.alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns])


def _part(data: Column, start: Column, end: Column) -> Column:
    """Bytes ``start`` to ``end`` of ``data``."""
    return F.substring(data, (start + 1).cast("int"), (end - start).cast("int"))
