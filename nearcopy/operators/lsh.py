"""Banded locality-sensitive hashing over min-wise signatures.

A signature of ``H`` values is cut into ``ceil(H / r)`` consecutive bands of
``r`` values (the last may be shorter; ``r > H`` gives one band). Each band is
hashed to a bucket; documents sharing a ``(band, bucket)`` in at least one band
are candidates, and candidates whose full signatures agree in a share ``>= t``
are reported. Exact Jaccard is never checked, so false positives stay.

Candidate generation runs on families of identical signatures and uses salted
self-pairs, so a crowded bucket is split over many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearcopy.functions.hashing import band_bucket_unrolled
from nearcopy.operators.joins import _check_threshold, signature_families
from nearcopy.operators.pairs import DEFAULT_HOT_ROWS, Families, expand, self_pairs
from nearcopy.operators.scoring import agreement_of, attach_sides

# A band hash takes the band's values (an array column) and returns an int column.
BandHash = Callable[[Column], Column]


def band_count(num_hashes: int, band_size: int) -> int:
    """Number of bands: ``ceil(num_hashes / band_size)``."""
    if num_hashes < 1 or band_size < 1:
        raise ValueError("num_hashes and band_size must be at least 1")
    return math.ceil(num_hashes / band_size)


def band_keys(
    signatures: DataFrame,
    band_size: int,
    num_hashes: int,
    band_hash_funcs: Sequence[BandHash] | None = None,
) -> DataFrame:
    """``id, band, bucket``: one row per document and band, bands counted from 0.

    The built-in bucket is the signed CRC-32 of ``List(band, v1, v2, ...)``.
    ``band_hash_funcs`` supplies one function per band instead, each applied to
    that band's values.
    """
    n_bands = band_count(num_hashes, band_size)
    if band_hash_funcs is not None and len(band_hash_funcs) != n_bands:
        raise ValueError(f"need {n_bands} band hash functions, got {len(band_hash_funcs)}")
    sig = F.col("signature")
    entries = []
    for band in range(n_bands):
        start = band * band_size
        stop = min(num_hashes, start + band_size)
        if band_hash_funcs is None:
            bucket = band_bucket_unrolled(band, [F.get(sig, p) for p in range(start, stop)])
        else:
            bucket = band_hash_funcs[band](F.slice(sig, start + 1, stop - start))
        entries.append(F.struct(F.lit(band).alias("band"), bucket.cast("int").alias("bucket")))
    return signatures.select("id", F.inline(F.array(*entries)))


def lsh_buckets(bands: DataFrame) -> DataFrame:
    """``band, bucket, n_docs, ids``: every bucket with its members in ascending order.

    One-member buckets are kept. A bucket's member list is one row, so this is a
    report for inspection; the pair jobs never gather buckets.
    """
    distinct = bands.select("band", "bucket", "id").distinct()
    return distinct.groupBy("band", "bucket").agg(
        F.count(F.lit(1)).alias("n_docs"), F.array_sort(F.collect_list("id")).alias("ids")
    )


def shared_buckets(bands: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """``band, id_a, id_b``: one row per band in which two documents share a bucket."""
    return self_pairs(bands, ["band", "bucket"], hot_rows=hot_rows).select("band", "id_a", "id_b")


def lsh_candidates(bands: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """``id_a, id_b``: pairs sharing a bucket in at least one band, each once."""
    return shared_buckets(bands, hot_rows).select("id_a", "id_b").distinct()


def candidate_pairs(
    signatures: DataFrame,
    band_size: int,
    num_hashes: int,
    band_hash_funcs: Sequence[BandHash] | None = None,
    families: Families | None = None,
    hot_rows: int = DEFAULT_HOT_ROWS,
) -> DataFrame:
    """LSH candidates of documents, computed on signature families and expanded."""
    if families is None:
        families = signature_families(signatures)
    bands = band_keys(families.reps, band_size, num_hashes, band_hash_funcs)
    return expand(lsh_candidates(bands, hot_rows), families, within_sim=None).unionByName(
        self_pairs(families.shared_members, ["rep"], hot_rows=hot_rows).select("id_a", "id_b")
    )


def lsh_join(
    signatures: DataFrame,
    band_size: int,
    t: float,
    num_hashes: int,
    band_hash_funcs: Sequence[BandHash] | None = None,
    candidates: DataFrame | None = None,
    families: Families | None = None,
    hot_rows: int = DEFAULT_HOT_ROWS,
) -> DataFrame:
    """``id_a, id_b, sim``: LSH candidates whose signatures agree in a share ``>= t``.

    With ``candidates`` given, those pairs are scored instead of banding.
    """
    _check_threshold(t)
    if candidates is not None:
        sides = attach_sides(candidates.select("id_a", "id_b"), signatures, "signature")
        scored = sides.select(
            "id_a", "id_b", agreement_of(F.col("signature_a"), F.col("signature_b")).alias("sim")
        )
        return scored.where(F.col("sim") >= F.lit(t))
    if families is None:
        families = signature_families(signatures)
    bands = band_keys(families.reps, band_size, num_hashes, band_hash_funcs)
    reps_candidates = lsh_candidates(bands, hot_rows)
    sides = attach_sides(reps_candidates, families.reps, "signature")
    scored = sides.select(
        "id_a", "id_b", agreement_of(F.col("signature_a"), F.col("signature_b")).alias("sim")
    ).where(F.col("sim") >= F.lit(t))
    within = 1.0 if t <= 1 else None
    return expand(scored, families, within_sim=within)
