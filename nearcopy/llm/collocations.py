"""Collocations: phrases whose words stand together more often than chance.

Every run of words gets a Rabin-Karp fingerprint from running polynomial sums
over the words' hashes, so each costs the same whatever its length. Tasks count
fingerprints within a slice of text; a shuffle adds the counts up and keeps a
pointer to one document with the phrase. Text is read back for frequent phrases
only. A second fingerprint travels along: where one fingerprint stands for two
phrases it disagrees, and those phrases are counted again by their text.

A phrase cannot be frequent unless all its parts are. So words are counted
first, then pairs of frequent words, then longer runs of frequent pairs. Tasks
know what is frequent from a bitmap of fixed size. It never leaves a frequent
phrase out; on a very large corpus it fills up and only saves less.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearcopy.llm.words import scramble, slices, split_words
from nearcopy.sources.workspace import new_folder

LONGEST = 5
# Sizes counted together. The phrase of no words stands at every word, so its count is the number of words.
LEVELS = ((0, 1), (2,), tuple(range(3, LONGEST + 1)))
# Bits of the bitmap of frequent phrases, as a power of two: 8 MB.
BITMAP = 26
# Parts of a language that are ranked on their own before its first phrases are put together.
PARTS = 64

_BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_BETWEEN = _BREAKS | np.isin(np.arange(256), list(b" \t"))
_BASES = (0x5851F42D4C957F2D, 0xDA942042E4DD58B5)

# Second fingerprints and pointers have 32 bits: most of what is shuffled are these numbers, one row per distinct phrase
# of a slice. A pointer that fits several documents finds the phrase in one of them.
COUNTS = "phrase long, n long, check int, doc int"
SPELLED = "phrase long, check int, lang string, text string, n long"


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class Phrases:
    """Fingerprints of the word runs of several texts; a run stays within a piece between punctuation marks."""

    def __init__(self, texts: pa.Array, langs: pa.Array, bits: int):
        self.mask = np.uint64((2**64 - 2 ** (64 - bits)) & ~7)
        self.texts = pc.ascii_lower(pc.fill_null(texts, "")).cast(pa.large_string())
        self.words = words = split_words(self.texts, _BETWEEN)
        n, counts = len(words.hashes), np.diff(words.rows)
        self.text = np.repeat(np.arange(len(texts)), counts)
        _, offsets, data = self.texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[self.texts.offset : self.texts.offset + len(texts) + 1]
        breaks = np.cumsum(_BREAKS[np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]])
        piece = breaks[(bounds[:-1] - bounds[0])[self.text] + words.starts] + self.text
        last = np.flatnonzero(np.append(piece[1:] != piece[:-1], True)[:n])
        self.left = np.repeat(last, np.diff(np.append(-1, last))) + 1 - np.arange(n)  # words up to the end of the piece
        coded = langs.dictionary_encode()
        seeds = [int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest()) for lang in coded.dictionary.to_pylist()]
        self.seeds = np.array(seeds, np.uint64)[coded.indices.to_numpy()][self.text] if n else np.zeros(0, np.uint64)
        self.sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.hashes * _powers(b, n))]) for b in _BASES]
        self.shifts = [_powers(pow(b, -1, 2**64), n) for b in _BASES]

    def _mixed(self, at: np.ndarray, size: int, which: int) -> np.ndarray:
        run = (self.sums[which][at + size] - self.sums[which][at]) * self.shifts[which][at]
        return scramble(scramble(run) + self.seeds[at])

    def keys(self, at: np.ndarray, size: int) -> np.ndarray:
        """Fingerprints of the runs of ``size`` words from the words ``at`` on; the last bits tell sizes apart."""
        return self._mixed(at, size, 0) & self.mask | np.uint64(size)

    def checks(self, at: np.ndarray, size: int) -> np.ndarray:
        """Second fingerprints of the same runs."""
        return self._mixed(at, size, 1).astype(np.uint32).view(np.int32)


@dataclass
class Frequent:
    """What tasks know of the level before: its phrases' size and a bitmap of the frequent ones."""

    size: int
    bits: np.ndarray

    def starts(self, phrases: Phrases, size: int) -> np.ndarray:
        """Words from which ``size`` words follow of which every run of ``self.size`` may be frequent."""
        at = np.flatnonzero(phrases.left >= self.size)
        slot = phrases.keys(at, self.size) >> np.uint64(64 - BITMAP)
        known = np.zeros(len(phrases.left) + size, bool)
        known[at] = self.bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1
        whole = phrases.left >= size
        for i in range(size - self.size + 1):
            whole &= known[i : i + len(whole)]
        return np.flatnonzero(whole)


def _slices(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[tuple[pa.RecordBatch, Phrases]]:
    for batch in batches:
        for part in slices(batch):
            yield part, Phrases(part.column(1), part.column(2), bits)


def _counter(sizes: tuple[int, ...], frequent: Broadcast | None, bits: int) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, phrases in _slices(batches, bits):
            docs = part.column(0).to_numpy()
            for size in sizes:
                at = frequent.value.starts(phrases, size) if frequent else np.arange(len(phrases.left))
                if not len(at):
                    continue
                keys, check = phrases.keys(at, size), phrases.checks(at, size)
                order = np.argsort(keys)
                first = np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1]))
                n, least, most = np.diff(np.append(first, len(at))), *(f.reduceat(check[order], first) for f in (np.minimum, np.maximum))
                # Where phrases share a fingerprint right here, a row without a count tells of the other one.
                shared = np.flatnonzero(least != most)
                each = np.append(np.arange(len(first)), shared)
                n, checks = np.append(n, np.zeros(len(shared), np.int64)), np.append(least, most[shared])
                where = order[first[each]]
                columns = (keys[where].view(np.int64), n, checks, docs[phrases.text[at[where]]])
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["phrase", "n", "check", "doc"])

    return count


def _speller(everywhere: list[int] | None, bits: int) -> Callable:
    """Text and count of the phrases asked for: those in the column ``asked``, or ``everywhere`` the same."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, phrases in _slices(batches, bits):
            asked = np.array(everywhere, np.int64) if everywhere else part.column(3).flatten().to_numpy()
            rows = []
            for size in range(LONGEST + 1):
                at = np.flatnonzero(phrases.left >= size)
                keys = phrases.keys(at, size).view(np.int64)
                met = np.isin(keys, asked)
                distinct, first, n = np.unique(np.stack([keys[met], phrases.checks(at[met], size)]), axis=1, return_index=True, return_counts=True)
                for i, other, count in zip(np.flatnonzero(met)[first].tolist(), distinct[1].tolist(), n.tolist(), strict=True):
                    word, row = at[i], int(phrases.text[at[i]])
                    data, words = phrases.texts[row].as_buffer(), range(word, word + size)
                    said = b" ".join(data[int(phrases.words.starts[w]) : int(phrases.words.ends[w])].to_pybytes() for w in words)
                    rows.append((int(keys[i]), other, part.column(2)[row].as_py(), said.decode(), count))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            types = (pa.int64(), pa.int32(), pa.string(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["phrase", "check", "lang", "text", "n"])

    return spell


def _bitmap(found: DataFrame, size: int) -> Frequent:
    """A bit for the first bits of each frequent phrase's fingerprint; its size does not depend on the data."""
    slot = F.shiftrightunsigned("phrase", 64 - BITMAP) + 1
    blocks = found.groupBy(F.bitmap_bucket_number(slot).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    bits = np.zeros((2**BITMAP // 2**15, 2**12), np.uint8)
    for block, data in blocks.collect():
        bits[block - 1] = np.frombuffer(data, np.uint8)
    return Frequent(size, bits.ravel())


def frequent_phrases(docs: DataFrame, least: int, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", bits: int = 64) -> DataFrame:
    """``lang, text, n``: all phrases of up to five words that occur ``least`` times or more in a language.

    The empty phrase has the number of words. Texts are split into pieces at line
    ends and ``. , ; : ! ?`` and into words at spaces and tabs; A-Z counts as a-z,
    and overlapping occurrences count each. A NULL text has no words, and a NULL
    language is ``und``. Fingerprints have ``bits`` bits; fewer only mean more
    phrases that have to be counted by their text.
    """
    spark = docs.sparkSession
    text, lang = F.coalesce(F.col(f"`{text_col}`"), F.lit("")), F.coalesce(F.col(f"`{lang_col}`"), F.lit("und"))
    texts = docs.select(F.hash(F.col(f"`{id_col}`"), text).alias("doc"), text.alias("text"), lang.alias("lang"))
    frequent, levels = None, []
    for sizes in LEVELS:
        stored = new_folder(spark, "phrases")
        counted = texts.mapInArrow(_counter(sizes, frequent, bits), COUNTS).groupBy("phrase")
        counted = counted.agg(F.sum("n").alias("n"), F.min("check").alias("check"), (F.min("check") != F.max("check")).alias("mixed"), F.min("doc").alias("doc"))
        counted.where(F.col("n") >= least).write.parquet(stored)
        levels.append(stored)
        if sizes != LEVELS[-1]:
            frequent = spark.sparkContext.broadcast(_bitmap(spark.read.parquet(stored), sizes[-1]))
    found = spark.read.parquet(*levels)

    clear = found.where("not mixed")
    asked = clear.groupBy("doc").agg(F.collect_list("phrase").alias("asked"))
    spelled = texts.join(asked, "doc").select("doc", "text", "lang", "asked").mapInArrow(_speller(None, bits), SPELLED)
    spelled = spelled.groupBy("phrase", "check").agg(F.min("lang").alias("lang"), F.min("text").alias("text"))
    result = clear.join(spelled, ["phrase", "check"]).select("lang", "text", "n")
    # Two phrases with one fingerprint: hardly any, however large the corpus.
    mixed = [row.phrase for row in found.where("mixed").select("phrase").collect()]
    if mixed:
        again = texts.mapInArrow(_speller(mixed, bits), SPELLED).groupBy("lang", "text").agg(F.sum("n").alias("n"))
        result = result.unionByName(again.where(F.col("n") >= least))
    return result


def _joined(words: Column, start: Column, size: Column) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def collocations(docs: DataFrame, least: int = 100, most: int = 2000, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Each language's ``most`` strongest collocations of two to five words.

    A phrase that occurs ``a`` times is cut in two where its parts, with ``l`` and
    ``r`` occurrences, explain it best: where ``1000 * a * n / (l * r)``, rounded
    down, is smallest (``n``: the language's words). That is its score. A phrase
    that only ever occurs inside a longer one is left out. Columns: ``lang``,
    ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``. See
    ``frequent_phrases`` for what a phrase is and for NULL values.
    """
    spark = docs.sparkSession
    stored = new_folder(spark, "frequent-phrases")
    frequent_phrases(docs, least, id_col, text_col, lang_col).write.parquet(stored)
    phrases = spark.read.parquet(stored)
    words = F.split("text", " ")
    candidates = phrases.where("text <> ''").select("lang", "text", F.col("n").alias("a"), words.alias("words"), F.size(words).alias("size")).where("size > 1")

    cuts = candidates.select("lang", "text", "a", "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "text", "a", "k", _joined(F.col("words"), F.lit(1), F.col("k")).alias("first"), _joined(F.col("words"), F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    part = lambda text, n: phrases.select("lang", F.col("text").alias(text), F.col("n").alias(n))
    totals = phrases.where("text = ''").select("lang", "n")
    # 37 digits hold every product; the quotient is at most 1000 * n / least.
    score = F.expr("(cast(1000 * a as decimal(19)) * cast(n as decimal(18))) div (cast(l as decimal(19)) * cast(r as decimal(18)))")
    scored = (
        cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]).join(totals, "lang")
        .groupBy("lang", "text", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    )

    inside = F.flatten(
        F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda s: F.transform(F.sequence(F.lit(1), F.col("size") - s + 1), lambda i: _joined(F.col("words"), i, s)))
    )
    around = candidates.where("size > 2").select("lang", F.explode(inside).alias("text"), F.col("a").alias("longer")).groupBy("lang", "text").agg(F.max("longer").alias("longer"))
    kept = scored.join(around, ["lang", "text"], "left").where("longer is null or longer < a")
    kept = kept.select("lang", F.col("text").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score", F.pmod(F.xxhash64("text"), F.lit(PARTS)).alias("part"))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    for keys in (["lang", "part"], ["lang"]):
        kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long")).where(F.col("rank") <= most)
    return kept.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
