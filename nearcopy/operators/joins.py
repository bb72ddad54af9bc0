"""Exact similarity self-joins without a cartesian product.

``jaccard_join`` returns every pair with exact Jaccard ``>= t``; ``minhash_join``
every pair whose signatures agree in a share ``>= t`` of positions. Both are
exact for ``0 < t``: they only prune pairs that provably cannot qualify.

**Jaccard, prefix and position.** Order every set's shingles from rare to common.
If ``J(A, B) >= t`` then the first ``|A| - floor(t|A|) + 1`` shingles of ``A`` and
the first ``|B| - floor(t|B|) + 1`` of ``B`` share at least one (Bayardo, Ma and
Srikant, WWW 2007). Only these prefixes are joined, so a shingle held by a large
part of the corpus (a shared footer) is almost never joined on. Any order that is
the same for all sets will do. Shingles of stored sets are therefore counted in a
fixed number of slots while the join is planned, and every task orders its sets by
these counts: only prefixes are shuffled, not all shingles. Other sets are ordered by
exact document frequency inside the plan, which starts no job.
Where a shared shingle stands in both sets bounds what can still follow it in
both (Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate
Detection", WWW 2008). Every set also has a small bitmap, and the bits in which two
bitmaps differ are a lower bound of the shingles that only one set has (Sandes,
Teodoro and Melo, "Bitmap Filter: Speeding up Exact Set Similarity Joins with
Bitwise Operations", 2020). Pairs that can no longer reach the threshold leave
where they meet, before they are shuffled or any set is fetched, and the rest are
verified on the full sets.

**Estimate, pigeonhole blocks.** With ``H`` positions and ``m`` the least
integer with ``m/H >= t``, a qualifying pair differs in at most ``H - m``
positions, so among ``H - m + 1`` disjoint blocks at least one is identical.
Pairs sharing a whole block are verified on the full signature. At a loose
threshold blocks shrink to single positions and hardly select anything; then
pairs are joined on position and value instead, and a few bits of every value,
carried along, show at once which pairs agree too rarely.

Both run on families of identical values (see ``pairs.collapse``) and expand
the result afterwards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nearcopy.operators.pairs import DEFAULT_HOT_ROWS, Families, collapse, expand, self_pairs
from nearcopy.operators.scoring import agreement_of, attach_sides

# Columns of a set's bitmap. With 256 bits, unrelated sets of up to about 500 shingles are told apart at Jaccard 0.8.
BITMAP = ["bits0", "bits1", "bits2", "bits3"]

# Slots in which shingles are counted, a power of two.
SLOTS = 1 << 20

# Largest number of shingles ordered at once inside one task, unless one set has more.
_CHUNK_VALUES = 1 << 20


def _check_threshold(t: float) -> None:
    if t <= 0:
        raise ValueError(
            "threshold must be above 0: at t <= 0 every pair qualifies, which is the full "
            "cartesian product of the corpus"
        )


def _sets(shingled: DataFrame) -> DataFrame:
    """Documents with a non-empty shingle set.

    Sets keep their text order: collapsing identical values is only a saving,
    so copies in the same order (the common case) are enough to merge.
    """
    valid = shingled.where(F.coalesce(F.size("shingles"), F.lit(0)) > 0)
    return valid.select("id", "shingles")


def _size_ratio_ok(t: float):
    # Jaccard never exceeds min(|A|,|B|) / max(|A|,|B|), and rounding keeps that order.
    return F.least("n_a", "n_b") / F.greatest("n_a", "n_b") >= F.lit(t)


def prefix_length(n, t: float):
    """Shingles of a set of size ``n`` that its prefix must keep at threshold ``t``.

    ``floor`` of a slightly lowered ``t*n`` errs on the long, always-safe side.
    """
    return F.least(n, n - F.floor(F.lit(t) * n - F.lit(1e-9)) + 1)


def prefix_rows(reps: DataFrame, t: float) -> DataFrame:
    """``id, n, x, place, df``: the shared shingles in each set's prefix, where they stand in the set, and how many sets have them."""
    tokens = reps.select("id", F.size("shingles").alias("n"), F.explode("shingles").alias("x"))
    frequency = tokens.groupBy("x").agg(F.count(F.lit(1)).alias("df")).where(F.col("df") > 1)
    own = Window.partitionBy("id")
    # Shingles that no other document has come first.
    place = F.col("n") - F.count(F.lit(1)).over(own) + F.row_number().over(own.orderBy("df", "x"))
    ranked = tokens.join(frequency, "x").select("id", "n", "x", place.alias("place"), "df")
    return ranked.where(F.col("place") <= prefix_length(F.col("n"), t))


def slot_counts(reps: DataFrame) -> np.ndarray:
    """How many shingles of all sets fall into each of the ``SLOTS`` slots."""
    slot = F.col("x").bitwiseAND(F.lit(SLOTS - 1)).cast("int").alias("slot")
    found = reps.select(F.explode("shingles").alias("x")).groupBy(slot).agg(F.count(F.lit(1)).alias("n")).toArrow()
    counts = np.zeros(SLOTS, dtype=np.int64)
    counts[found["slot"].to_numpy()] = found["n"].to_numpy()
    return counts


def _cut_prefixes(counts: Broadcast, t: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows ``id, n, x, place`` of the prefixes of sets ``id, shingles``, whose shingles are ordered by slot count and value."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sets = batch.column(0), batch.column(1)
            offsets = sets.offsets.to_numpy().astype(np.int64)
            values = sets.values.to_numpy(zero_copy_only=False)
            first = 0
            while first < len(sets):
                last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + _CHUNK_VALUES, "right")) - 1)
                x, starts = values[offsets[first] : offsets[last]], offsets[first:last] - offsets[first]
                n = np.diff(offsets[first : last + 1])
                owner = np.repeat(np.arange(last - first), n)
                seen = counts.value[x & (SLOTS - 1)]
                order = np.lexsort((x, seen, owner))
                place = np.arange(1, len(x) + 1) - starts[owner]
                length = np.minimum(n, n - np.floor(t * n - 1e-9).astype(np.int64) + 1)
                # A shingle that is alone in its slot is in no other set; it only takes up a place.
                kept = (place <= length[owner]) & (seen[order] > 1)
                owner = owner[kept]
                columns = [ids.take(pa.array(owner + first)), pa.array(n[owner].astype(np.int32)), pa.array(x[order[kept]]), pa.array(place[kept].astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "n", "x", "place"])
                first = last

    return cut


def shared_prefixes(reps: DataFrame, t: float) -> DataFrame:
    """``id, n, x, place, df``: the shingles in each set's prefix that are in other prefixes too, and in how many."""
    counts = reps.sparkSession.sparkContext.broadcast(slot_counts(reps))
    sets = reps.select("id", "shingles")
    schema = T.StructType([sets.schema["id"], T.StructField("n", T.IntegerType()), T.StructField("x", sets.schema["shingles"].dataType.elementType), T.StructField("place", T.IntegerType())])
    rows = sets.mapInArrow(_cut_prefixes(counts, t), schema)
    return rows.withColumn("df", F.count(F.lit(1)).over(Window.partitionBy("x"))).where(F.col("df") > 1)


def set_bitmaps(reps: DataFrame) -> DataFrame:
    """``id`` and the columns ``BITMAP``: 64 bits each, one bit flipped by every shingle of the set."""

    def bits(word: int):
        flip = f"if(shiftrightunsigned(x, 6) % {len(BITMAP)} = {word}, shiftleft(1L, x & 63), 0L)"
        return F.expr(f"aggregate(shingles, 0L, (bits, x) -> bits ^ {flip})")

    return reps.select("id", *[bits(word).alias(name) for word, name in enumerate(BITMAP)])


def rep_pairs(families: Families, t: float, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """``id_a, id_b, inter, union_size, sim``: pairs of family representatives with exact Jaccard ``>= t``."""
    prefixes = shared_prefixes if families.counted else prefix_rows
    rows = prefixes(families.reps, t).join(set_bitmaps(families.reps), "id")
    met = self_pairs(rows, ["x"], carry=["n", "place", *BITMAP], hot_rows=hot_rows, size_col="df")
    # J >= t needs this many common shingles; slightly less errs on the safe side.
    needed = F.lit(t / (1 + t)) * (F.col("n_a") + F.col("n_b")) - F.lit(1e-6)
    upto, behind = F.least("place_a", "place_b"), F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b"))
    # Shingles that only one of the sets has, at least.
    apart = sum((F.bit_count(F.col(f"{c}_a").bitwiseXOR(F.col(f"{c}_b"))) for c in BITMAP), F.lit(0))
    candidates = (
        met.where(_size_ratio_ok(t) & (upto + behind >= needed) & (apart + 2 * needed <= F.col("n_a") + F.col("n_b")))
        .groupBy("id_a", "id_b", "n_a", "n_b")
        .agg(F.count(F.lit(1)).alias("met"), F.max("place_a").alias("place_a"), F.max("place_b").alias("place_b"))
        .where(F.col("met") + behind >= needed)
        .select("id_a", "id_b")
    )
    sides = attach_sides(candidates, families.reps, "shingles")
    inter = F.size(F.array_intersect("shingles_a", "shingles_b"))
    union = F.size("shingles_a") + F.size("shingles_b") - inter
    scored = sides.select("id_a", "id_b", inter.alias("inter"), union.alias("union_size"))
    return scored.withColumn("sim", F.col("inter") / F.col("union_size")).where(F.col("sim") >= F.lit(t))


def jaccard_links(families: Families, t: float, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """``id_a, id_b``: links that connect the same documents as all pairs with Jaccard ``>= t`` do.

    Representatives are linked to each other and every other member to its own
    representative, so a family of ``F`` copies adds ``F - 1`` links instead of
    ``F(F-1)/2`` pairs. A document has a link exactly if it is in some pair.
    """
    _check_threshold(t)
    across = rep_pairs(families, t, hot_rows).select("id_a", "id_b")
    if t > 1:
        return across
    within = families.shared_members.where(F.col("rep") != F.col("id"))
    return across.unionByName(within.select(F.col("rep").alias("id_a"), F.col("id").alias("id_b")))


def jaccard_pairs(
    shingled: DataFrame,
    t: float,
    families: Families | None = None,
    hot_rows: int = DEFAULT_HOT_ROWS,
) -> DataFrame:
    """``id_a, id_b, inter, union_size, sim`` for every pair with Jaccard ``>= t``.

    ``inter`` and ``union_size`` are the exact intersection and union sizes.
    """
    _check_threshold(t)
    if families is None:
        families = collapse(_sets(shingled), "shingles")
    across = expand(rep_pairs(families, t, hot_rows), families, within_sim=None)
    if t > 1:
        return across
    sizes = families.reps.select(F.col("id").alias("rep"), F.size("shingles").alias("_n"))
    within = (
        self_pairs(families.shared_members, ["rep"], hot_rows=hot_rows)
        .join(sizes, "rep")
        .select(
            "id_a",
            "id_b",
            F.col("_n").alias("inter"),
            F.col("_n").alias("union_size"),
            F.lit(1.0).alias("sim"),
        )
    )
    return across.unionByName(within)


def jaccard_join(
    shingled: DataFrame,
    t: float,
    families: Families | None = None,
    hot_rows: int = DEFAULT_HOT_ROWS,
) -> DataFrame:
    """``id_a, id_b, sim``: every pair of documents with exact Jaccard ``>= t``.

    ``shingled`` has ``id`` and ``shingles``; documents without shingles take
    no part. Each pair appears once with ``id_a < id_b``.
    """
    return jaccard_pairs(shingled, t, families, hot_rows).select("id_a", "id_b", "sim")


def least_agreeing(num_hashes: int, t: float) -> int | None:
    """The least ``m`` with ``m / num_hashes >= t`` in doubles, or None if there is none."""
    for m in range(num_hashes + 1):
        if m / num_hashes >= t:
            return m
    return None


def signature_blocks(num_hashes: int, t: float) -> list[tuple[int, int]] | None:
    """``(start, length)`` of the disjoint blocks that pigeonhole filtering joins on."""
    m = least_agreeing(num_hashes, t)
    if m is None:
        return None
    n_blocks = num_hashes - m + 1
    bounds = [num_hashes * i // n_blocks for i in range(n_blocks + 1)]
    return [(bounds[i], bounds[i + 1] - bounds[i]) for i in range(n_blocks)]


def signature_families(signatures: DataFrame) -> Families:
    """Families of documents with identical signatures."""
    return collapse(signatures.select("id", "signature"), "signature")


def _agreeing_reps(reps: DataFrame, t: float, num_hashes: int, hot_rows: int) -> DataFrame:
    """``id_a, id_b`` of representatives that can agree in a share ``>= t`` of positions, joined on position and value.

    Rows carry 15 bits of every value, four values to a number. Pairs in which too
    many of these differ leave where they meet, before any pair is shuffled.
    """
    packed = []
    for start in range(0, num_hashes, 4):
        values = [F.get("signature", F.lit(p)).bitwiseAND(F.lit(0x7FFF)).cast("long") for p in range(start, min(start + 4, num_hashes))]
        packed.append(reduce(Column.bitwiseOR, [F.shiftleft(value, 15 * place) for place, value in enumerate(values)]).alias(f"bits{start}"))
    bits = [f"bits{start}" for start in range(0, num_hashes, 4)]
    rows = reps.select("id", *packed, F.posexplode("signature").alias("position", "value"))
    met = self_pairs(rows, ["position", "value"], carry=bits, hot_rows=hot_rows)
    top = sum(1 << (15 * place + 14) for place in range(4))
    low = F.lit(sum(0x3FFF << (15 * place) for place in range(4)))

    def differing(name: str) -> Column:
        # Adding carries into the top bit of each 15 unless the lower 14 are all zero.
        x = F.col(f"{name}_a").bitwiseXOR(F.col(f"{name}_b"))
        return F.bit_count((x.bitwiseAND(low) + low).bitwiseOR(x).bitwiseAND(F.lit(top)))

    most = num_hashes - least_agreeing(num_hashes, t)
    return met.where(reduce(Column.__add__, map(differing, bits)) <= most).select("id_a", "id_b")


def minhash_join(
    signatures: DataFrame,
    t: float,
    num_hashes: int,
    families: Families | None = None,
    hot_rows: int = DEFAULT_HOT_ROWS,
) -> DataFrame:
    """``id_a, id_b, sim``: every pair whose signatures agree in a share ``>= t``.

    No qualifying pair is missed, whether or not it shares an LSH bucket.
    """
    _check_threshold(t)
    if families is None:
        families = signature_families(signatures)
    blocks = signature_blocks(num_hashes, t)
    if blocks is None:
        empty = families.reps.sparkSession.createDataFrame([], "id_a string, id_b string, sim double")
        return empty
    if num_hashes < 2 * len(blocks):
        # A pair is left once for each position at which it agrees.
        met = _agreeing_reps(families.reps, t, num_hashes, hot_rows).groupBy("id_a", "id_b")
        scored = met.agg((F.count(F.lit(1)) / F.lit(num_hashes)).alias("sim")).where(F.col("sim") >= F.lit(t))
        return expand(scored, families, within_sim=1.0)
    keyed = F.array(
        *[
            F.struct(
                F.lit(i).alias("block"),
                F.xxhash64(F.slice("signature", start + 1, length)).alias("key"),
            )
            for i, (start, length) in enumerate(blocks)
        ]
    )
    block_rows = families.reps.select("id", F.inline(keyed))
    shared = self_pairs(block_rows, ["block", "key"], hot_rows=hot_rows)
    candidates = shared.select("id_a", "id_b").distinct()
    sides = attach_sides(candidates, families.reps, "signature")
    scored = sides.select(
        "id_a", "id_b", agreement_of(F.col("signature_a"), F.col("signature_b")).alias("sim")
    ).where(F.col("sim") >= F.lit(t))
    return expand(scored, families, within_sim=1.0)
