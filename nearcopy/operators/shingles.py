"""Word shingles: each run of ``k`` consecutive words hashed to a 32-bit value.

A document keeps the set of its distinct shingle values. Documents with fewer
than ``k`` words have no set (NULL) and never pair, not even with an identical
twin. Because shingles are hashes, CRC collisions and words containing ``;``
can make different runs equal; both count as overlap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearcopy.functions.hashing import SHINGLE_SEPARATOR, crc32_int


def _check_k(k: int) -> None:
    if k < 1:
        raise ValueError("shingle size k must be at least 1")


def run_texts(words: Column, n_words: Column, k: int) -> Column:
    """The ``n - k + 1`` runs of ``k`` consecutive words, each joined with ``;``.

    Built from ``k`` shifted slices zipped together, so a document costs time
    linear in its length (slicing inside a per-run lambda would copy the whole
    word list once per run).
    """
    runs = F.greatest(n_words - k + 1, F.lit(0))
    texts = F.slice(words, 1, runs)
    for shift in range(1, k):
        texts = F.zip_with(
            texts, F.slice(words, shift + 1, runs), lambda x, y: F.concat(x, F.lit(SHINGLE_SEPARATOR), y)
        )
    return texts


def shingle_set(words: Column, n_words: Column, k: int) -> Column:
    """Distinct shingle values of a word list; NULL when it has fewer than ``k`` words."""
    _check_k(k)
    hashes = F.transform(run_texts(words, n_words, k), crc32_int)
    return F.when(n_words >= k, F.array_distinct(hashes))


def shingle(docs: DataFrame, k: int) -> DataFrame:
    """Add ``shingles array<int>``: the distinct shingles of ``words`` (NULL if too short)."""
    return docs.withColumn("shingles", shingle_set(F.col("words"), F.col("n_words"), k))


def drop_short(docs: DataFrame, k: int) -> DataFrame:
    """Documents that have shingles, with ``shingles`` added.

    The word-count filter runs before the shingle expression, so short
    documents are never hashed.
    """
    _check_k(k)
    return shingle(docs.where(F.col("n_words") >= k), k)


def explode_shingles(shingled: DataFrame) -> DataFrame:
    """One row per document and distinct shingle: ``id, shingle``."""
    # The outer form adds no filter on the array, which would hash every shingle again.
    return shingled.select("id", F.explode_outer("shingles").alias("shingle")).where(F.col("shingle").isNotNull())


def shingle_texts(docs: DataFrame, k: int) -> DataFrame:
    """One row per run of ``k`` words: ``id``, the joined ``text`` and its ``shingle`` value."""
    _check_k(k)
    long_enough = docs.where(F.col("n_words") >= k)
    texts = run_texts(F.col("words"), F.col("n_words"), k)
    exploded = long_enough.select("id", F.explode(texts).alias("text"))
    return exploded.withColumn("shingle", crc32_int(F.col("text")))
