"""Near-duplicate join on word shingles with Bayesian pruning of candidates.

1. Every text becomes a set of word shingles and a MinHash signature. Texts with
   equal sets are collapsed to one representative.
2. Representatives that agree in a band of the signature share a bucket. Inside
   a bucket, signatures are compared a few values at a time, and a pair is
   dropped as soon as the posterior probability that it reaches the threshold
   falls below a tolerance (BayesLSH: Satuluri and Parthasarathy, 2012).
3. What survives links documents into clusters. Each cluster's sets are brought
   together once, its pairs are pruned the same way, and the rest are verified
   exactly.

Pairs never become rows: a task returns links per document and one edge per
document and group, so the output grows with the documents even where thousands
of texts resemble each other. A bucket or cluster of more than ``BLOCK`` members
is dealt out over several tasks as pairs of blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearcopy.llm.words import as_rows, scramble, shingles, slices, split_words
from nearcopy.operators.components import connected_components
from nearcopy.sources.workspace import new_folder

# 24 bands of 4 values: a pair at Jaccard 0.8 misses every band with probability 3e-6.
BANDS, BAND_SIZE = 24, 4
HASHES = BANDS * BAND_SIZE
# Signature values compared between two pruning decisions.
STEP = 16
BLOCK = 1024

SIGNED = "id long, row_hash long, set_hash binary, n_shingles long, signature binary, buckets array<long>"


def least_matches(threshold: float, tolerance: float) -> np.ndarray:
    """Per number of compared values, the fewest matches that keep a pair.

    With a uniform prior, the posterior probability of a similarity of at least
    t after m matches in n values is that of at most m successes in n + 1 trials
    at t. Signatures are kept in 8 bits, which can only add matches.
    """
    fewest = np.zeros(HASHES + 1, np.int64)
    for n in range(1, HASHES + 1):
        chance = 0.0
        for m in range(n + 1):
            chance += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
            if chance >= tolerance:
                fewest[n] = m
                break
    return fewest


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    hashes, rows = shingles(split_words(texts), size)
    return [np.unique(hashes[a:b]) for a, b in zip(rows[:-1], rows[1:], strict=True)]


def set_hash(values: np.ndarray) -> bytes:
    return hashlib.blake2b(values.tobytes(), digest_size=16).digest()


def signer(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    rng = np.random.default_rng(20)
    factors = rng.integers(0, 2**32, HASHES, np.uint32)[:, None] | np.uint32(1)
    terms = rng.integers(0, 2**32, HASHES, np.uint32)[:, None]
    bands = np.arange(BANDS, dtype=np.uint64)

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows = []
                for key, row_hash, values in zip(part.column(0).to_pylist(), part.column(2).to_pylist(), shingle_sets(part.column(1), size), strict=True):
                    if not len(values):
                        continue
                    short = (values >> np.uint64(32)).astype(np.uint32)
                    least = np.full(HASHES, 0xFFFFFFFF, np.uint32)
                    for at in range(0, len(short), 2048):
                        least = np.minimum(least, (short[at : at + 2048] * factors + terms).min(axis=1))
                    key_of = np.zeros(BANDS, np.uint64)
                    for column in least.reshape(BANDS, BAND_SIZE).T:
                        key_of = scramble(key_of + column + bands)
                    # The low byte of a minimum is as good as random; the high one is always near zero.
                    rows.append((key, row_hash, set_hash(values), len(values), scramble(least.astype(np.uint64)).astype(np.uint8).tobytes(), key_of.astype(np.int64)))
                if rows:
                    ids, row_hashes, sets, sizes, signatures, buckets = zip(*rows, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids, pa.int64()), pa.array(row_hashes, pa.int64()), pa.array(sets, pa.binary()), pa.array(sizes, pa.int64()), pa.array(signatures, pa.binary()), pa.array(buckets, pa.list_(pa.int64()))],
                        names=["id", "row_hash", "set_hash", "n_shingles", "signature", "buckets"],
                    )

    return signed


def in_blocks(members: DataFrame, key: str) -> DataFrame:
    """``members`` with the block pair (``low``, ``high``) and ``own`` block in which each row meets others of its ``key``.

    A key with up to ``BLOCK`` rows is one block. A larger one is hashed into g
    blocks and each row is copied g times, once for every block it meets.
    """
    sizes = members.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    return (
        members.join(sizes, key)
        .withColumn("own", F.pmod(F.xxhash64("id"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("low", F.least("own", "other"))
        .withColumn("high", F.greatest("own", "other"))
        .drop("n", "other")
    )


def runs(batches: Iterator[pa.RecordBatch], n_keys: int) -> Iterator[pa.Table]:
    """Rows of sorted batches, cut only where the first ``n_keys`` columns change."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = [batch.column(i).to_numpy() for i in range(n_keys)]
        cuts = np.flatnonzero(np.any([k[1:] != k[:-1] for k in keys], axis=0)) + 1
        if held and all(held[-1].column(i)[-1].as_py() == k[0] for i, k in enumerate(keys)):
            if not len(cuts):
                held.append(batch)
                continue
            yield pa.Table.from_batches([*held, batch.slice(0, cuts[0])])
            held, start = [], cuts[0]
        else:
            if held:
                yield pa.Table.from_batches(held)
            held, start = [], 0
        last = cuts[-1] if len(cuts) else 0
        if last > start:
            yield pa.Table.from_batches([batch.slice(start, last - start)])
            start = last
        held = [batch.slice(start)]
    if held:
        yield pa.Table.from_batches(held)


def column(table: pa.Table, name: str) -> np.ndarray:
    return table.column(name).to_numpy()


def likely_pairs(keys: list[np.ndarray], own: np.ndarray, signatures: np.ndarray, fewest: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row pairs (i, j) with equal keys whose signatures leave the threshold within reach.

    Rows of a pair of different blocks only meet rows of the other block. ``keys`` ends with the two blocks.
    """
    n = len(own)
    change = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    ends = np.concatenate([np.flatnonzero(change) + 1, [n]])
    after = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(n) - 1
    live, distance = np.flatnonzero(after > 0), 1
    while len(live):
        i, j = live, live + distance
        met = (keys[-2][i] == keys[-1][i]) | (own[i] != own[j])
        i, j = i[met], j[met]
        matches = np.zeros(len(i), np.int64)
        for at in range(0, HASHES, STEP):
            matches += (signatures[i, at : at + STEP] == signatures[j, at : at + STEP]).sum(axis=1)
            keep = matches >= fewest[at + STEP]
            i, j, matches = i[keep], j[keep], matches[keep]
        if len(i):
            yield i, j
        distance += 1
        live = live[after[live] >= distance]


def groups(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows the smallest row it is linked to, directly or not."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, label[i], low)
        np.minimum.at(new, label[j], low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def matrix(values: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(values.to_pylist()), np.uint8).reshape(len(values), HASHES)


def _likely_edges(fewest: np.ndarray) -> Callable:
    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, 3):
            keys = [column(table, c) for c in ("bucket", "low", "high")]
            pairs = list(likely_pairs(keys, column(table, "own"), matrix(table.column("signature")), fewest))
            if pairs:
                i, j = (np.concatenate(x) for x in zip(*pairs, strict=True))
                label, ids = groups(table.num_rows, i, j), column(table, "id")
                linked = np.flatnonzero(label != np.arange(len(label)))
                yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[label[linked]])], names=["id_a", "id_b"])

    return edges


def _verified_links(fewest: np.ndarray, threshold: float) -> Callable:
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, 3):
            keys = [column(table, c) for c in ("component", "low", "high")]
            pairs = list(likely_pairs(keys, column(table, "own"), matrix(table.column("signature")), fewest))
            if not pairs:
                continue
            i, j = (np.concatenate(x) for x in zip(*pairs, strict=True))
            order = np.argsort(i, kind="stable")
            i, j = i[order], j[order]
            sets = table.column("shingles").to_pylist()
            used = np.unique(np.concatenate([i, j]))
            values = {row: np.frombuffer(sets[row], np.uint64) for row in used.tolist()}
            # Shingles become small numbers, so that a set is a row of flags.
            codes = np.unique(np.concatenate(list(values.values())), return_inverse=True)[1].astype(np.int32)
            cuts = np.cumsum([len(v) for v in values.values()])[:-1]
            coded = dict(zip(values, np.split(codes, cuts), strict=True))
            flags, alike, at = np.zeros(codes.max() + 1, bool), np.zeros(len(i), bool), -1
            for pair, (a, b) in enumerate(zip(i.tolist(), j.tolist(), strict=True)):
                if a != at:
                    if at >= 0:
                        flags[coded[at]] = False
                    flags[coded[a]], at = True, a
                shared = np.count_nonzero(flags[coded[b]])
                alike[pair] = shared >= threshold * (len(coded[a]) + len(coded[b]) - shared)
            i, j = i[alike], j[alike]
            n, copies = table.num_rows, column(table, "copies")
            count = np.bincount(i, copies[j], n) + np.bincount(j, copies[i], n)
            linked, label, ids = np.flatnonzero(count), groups(n, i, j), column(table, "id")
            if len(linked):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[linked]), pa.array(ids[label[linked]]), pa.array(count[linked].astype(np.int64))], names=["id_a", "id_b", "n_links"]
                )

    return links


def _sets(size: int) -> Callable:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = shingle_sets(part.column(1), size)
                yield pa.RecordBatch.from_arrays([pa.array([f(s) for s in found], pa.binary()) for f in (set_hash, np.ndarray.tobytes)], names=["set_hash", "shingles"])

    return sets


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = 0.8,
    shingle_size: int = 5,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Near-duplicate classes and link counts, one row per row of ``docs`` with an id.

    Two texts are linked if the Jaccard similarity of their sets of
    ``shingle_size``-word shingles is at least ``threshold``. Returns ``id``;
    ``class_id``, the smallest id that the document is linked to directly or
    through others (its own if it has no link); ``copy_id``, the smallest id
    with an equal shingle set; and ``n_links``, the number of other documents it
    is linked to directly, copies included. A text of fewer words than a shingle
    has one shingle of all its words. NULL texts and texts without words have no
    links. A row that repeats an id counts as a document of its own.
    """
    texts = _texts(docs, id_col, text_col)
    with_words = _classes(texts, threshold, shingle_size, tolerance).select("id", "class_id", "copy_id", "n_links")
    without = texts.where(F.col("id").isNotNull() & ~_has_words(F.col("text")))
    return with_words.unionByName(without.select("id", F.col("id").alias("class_id"), F.col("id").alias("copy_id"), F.lit(0).cast("long").alias("n_links")))


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    key, text = F.col(f"`{id_col}`"), F.col(f"`{text_col}`")
    return docs.select(key.cast("long").alias("id"), text.alias("text"), F.xxhash64(key, text).alias("row_hash"))


def _has_words(text: Column) -> Column:
    return F.coalesce(text.rlike(r"[^\x20\x09-\x0D]"), F.lit(False))


def _classes(texts: DataFrame, threshold: float = 0.8, shingle_size: int = 5, tolerance: float = 1e-6) -> DataFrame:
    """The columns of :func:`near_duplicates` for every text with words, its ``row_hash``, and ``component``, a number of the class.

    Shingle sets are joined under a hash of their own, as one id can have several texts.
    """
    spark = texts.sparkSession
    fewest = least_matches(threshold, tolerance)
    stored = new_folder(spark, "signatures")
    texts.mapInArrow(signer(shingle_size), SIGNED).write.parquet(stored)
    signed = spark.read.parquet(stored)

    same = (
        signed.groupBy("set_hash")
        .agg(F.min("id").alias("copy_id"), F.min("row_hash").alias("row_hash"), F.count(F.lit(1)).alias("copies"))
        .withColumn("id", F.xxhash64("set_hash"))
    )
    distinct = signed.drop("id").join(same.drop("copy_id"), ["set_hash", "row_hash"]).dropDuplicates(["set_hash"])
    bucketed = distinct.select("id", F.explode("buckets").alias("bucket"))
    signatures = distinct.select("id", "signature")
    met = in_blocks(bucketed, "bucket").join(signatures, "id").select("bucket", "low", "high", "own", "id", "signature")
    likely = met.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high").mapInArrow(
        _likely_edges(fewest), "id_a long, id_b long"
    )
    clusters = connected_components(likely).select("id", "component")

    members = in_blocks(clusters, "component")
    with_sets = (
        texts.join(distinct.join(clusters, "id").select("row_hash"), "row_hash")
        .select("row_hash", "text")
        .dropDuplicates(["row_hash"])
        .mapInArrow(_sets(shingle_size), "set_hash binary, shingles binary")
        .withColumn("id", F.xxhash64("set_hash"))
        .join(distinct.select("id", "signature", "copies"), "id")
    )
    links = new_folder(spark, "links")
    (
        members.join(with_sets, "id")
        .select("component", "low", "high", "own", "id", "signature", "copies", "shingles")
        .repartition("component", "low", "high")
        .sortWithinPartitions("component", "low", "high")
        .mapInArrow(_verified_links(fewest, threshold), "id_a long, id_b long, n_links long")
        .write.parquet(links)
    )
    found = spark.read.parquet(links)
    linked = connected_components(found.select("id_a", "id_b")).select("id", "component")
    smallest = same.join(linked, "id").groupBy("component").agg(F.min("copy_id").alias("class_id"))
    classes = linked.join(smallest, "component")
    counts = found.groupBy(F.col("id_a").alias("id")).agg(F.sum("n_links").alias("links"))
    by_set = same.join(classes, "id", "left").join(counts, "id", "left").select(
        "set_hash",
        "copy_id",
        F.coalesce("component", "id").alias("component"),
        F.coalesce("class_id", "copy_id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    return signed.select("id", "row_hash", "set_hash").join(by_set, "set_hash").drop("set_hash")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each near-duplicate class: one with the smallest id, also where rows repeat an id or have none.

    Rows without words are in no class and all stay.
    """
    found = _classes(_texts(docs, id_col, text_col))
    best = found.groupBy("component").agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row_hash"))["row_hash"].alias("kept_hash"))
    rows = as_rows(docs, id_col, text_col).withColumn("row_hash", F.xxhash64("key", "said"))
    # Equal rows of a kept text have the same hash; rows without words get a number each.
    own = F.when(_has_words(F.col("said")), F.lit(-1)).otherwise(F.monotonically_increasing_id())
    kept = rows.withColumn("own", own).join(best, F.col("row_hash") == F.col("kept_hash"), "left")
    return kept.where(F.col("kept_hash").isNotNull() | (F.col("own") >= 0)).dropDuplicates(["row_hash", "own"]).select("row.*")
