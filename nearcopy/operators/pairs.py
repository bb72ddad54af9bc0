"""Pair generation that holds up under skew.

Two tools shared by every similarity join:

* **Families.** Documents with an identical value (shingle set or signature)
  are collapsed to one representative, the smallest id, before any pairing. A
  copy family of ``F`` documents then costs one row in the candidate joins
  instead of ``F`` rows in every key it touches. Pairs found between
  representatives are expanded back to members afterwards, and members of one
  family pair with each other at similarity 1. Expansion uses inner joins
  against a member row for every document, so adaptive execution can split a
  huge family on either side of the join.
* **Dealt self-pairs.** Rows sharing a key are paired with an equi-join on the
  key. One aggregate counts the rows of every key, and the counts are joined
  back: rows that are alone with their key leave there. A key with more than
  ``hot_rows`` rows is dealt into ``g`` chunks by a hash of the id; each row is
  copied once per chunk, keyed by the chunk pair, so one hot key becomes
  ``g(g+1)/2`` join keys of bounded size and each pair is still produced exactly
  once. All of this is part of the plan: nothing runs before the caller's action,
  and nothing reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows per chunk of a hot key in salted self-pairs.
DEFAULT_HOT_ROWS = 2048


@dataclass
class Families:
    """Documents grouped by identical value.

    ``reps`` has ``id`` (the smallest member id) and the value column.
    ``members`` has ``rep, id, shared`` for every document (a document alone
    in its family is its own ``rep``); ``shared`` marks families of two or more.
    ``counted`` allows joins to count the values of stored ``reps`` while planning.
    """

    reps: DataFrame
    members: DataFrame
    counted: bool = False

    @property
    def shared_members(self) -> DataFrame:
        """``rep, id`` of the documents in families of two or more."""
        return self.members.where(F.col("shared")).select("rep", "id")


# Seed of the second fingerprint hash; any constant other than xxhash64's own works.
_SECOND_SEED = 0x5BD1E995


def fingerprint(value: str) -> list:
    """Columns that identify a value (an array): two 64-bit hashes and its size.

    The second hash takes its seed before the value: hashing folds its arguments
    in order, so a seed behind the value would only rehash the first result. Two
    different values agree on all three with probability about 2**-128 per pair.
    """
    return [
        F.xxhash64(F.col(value)).alias("_h1"),
        F.xxhash64(F.lit(_SECOND_SEED), F.col(value)).alias("_h2"),
        F.size(F.col(value)).alias("_len"),
    ]


def collapse(df: DataFrame, value_col: str) -> Families:
    """Group the documents of ``df`` (``id`` and ``value_col``) by identical value.

    Only the fingerprint of each value is shuffled to find families; the values
    themselves stay where they are, and representatives are kept with an
    anti-join against the (usually small) set of other members.
    """
    keys = ["_h1", "_h2", "_len"]
    prints = df.select("id", *fingerprint(value_col))
    shared = (
        prints.groupBy(*keys)
        .agg(F.min("id").alias("rep"), F.count(F.lit(1)).alias("_n_members"))
        .where(F.col("_n_members") > 1)
    )
    members = prints.join(shared, keys, "left").select(
        F.coalesce(F.col("rep"), F.col("id")).alias("rep"), "id", F.col("rep").isNotNull().alias("shared")
    )
    others = members.where(F.col("id") != F.col("rep")).select("id")
    reps = df.select("id", value_col).join(others, "id", "left_anti")
    return Families(reps, members)


def self_pairs(
    df: DataFrame,
    keys: Sequence[str],
    carry: Sequence[str] = (),
    hot_rows: int = DEFAULT_HOT_ROWS,
    size_col: str | None = None,
) -> DataFrame:
    """Pairs of rows of ``df`` that share ``keys``, with ``id_a < id_b``.

    Returns the key columns, ``id_a``, ``id_b`` and each ``carry`` column as
    ``<name>_a`` and ``<name>_b``. A pair sharing several keys appears once per
    key. Keys with many rows are dealt out as described in the module docstring.
    Where a column of ``df`` already bounds how many rows share the row's key,
    ``size_col`` names it and nothing is counted.
    """
    keys = list(keys)
    if size_col is None:
        sized = df.join(df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1), keys)
    else:
        sized = df.withColumnRenamed(size_col, "_n")
    dealt = (
        sized.withColumn("_g", F.ceil(F.col("_n") / F.lit(hot_rows)).cast("int"))
        .withColumn("_c", F.pmod(F.xxhash64(F.col("id")), F.col("_g")).cast("int"))
        .withColumn("_j", F.explode(F.sequence(F.lit(0), F.col("_g") - 1)))
        .select(*keys, "id", *carry, "_c", F.least("_c", "_j").alias("_lo"), F.greatest("_c", "_j").alias("_hi"))
    )

    def side(suffix: str) -> DataFrame:
        renamed = {c: f"{c}_{suffix}" for c in ("id", "_c", *carry)}
        return dealt.withColumnsRenamed(renamed)

    # Within a chunk pair, rows of one chunk meet those of the other; within a chunk's own pair, all meet.
    apart = (F.col("_c_a") != F.col("_c_b")) | (F.col("_lo") == F.col("_hi"))
    joined = side("a").join(side("b"), [*keys, "_lo", "_hi"]).where((F.col("id_a") < F.col("id_b")) & apart)
    return joined.select(*keys, "id_a", "id_b", *[f"{c}_{s}" for c in carry for s in ("a", "b")])


def matching_rows(left: DataFrame, right: DataFrame, keys: Sequence[str], hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Rows of ``left`` joined with the rows of ``right`` that share their ``keys``.

    Apart from the keys, column names must differ. Of ``right``, only rows whose
    keys ``left`` has take part. Where such a key has more than ``hot_rows`` rows
    they are dealt into chunks, and the key's rows of ``left`` are copied to each.
    """
    keys = list(keys)
    met = right.join(left.select(*keys).distinct(), keys, "left_semi")
    sizes = met.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / F.lit(hot_rows)).cast("int").alias("_g"))
    own = [F.col(c) for c in right.columns if c not in keys]
    dealt = met.join(sizes, keys).withColumn("_c", F.pmod(F.xxhash64(*own), F.col("_g")).cast("int")).drop("_g")
    copied = left.join(sizes, keys).withColumn("_c", F.explode(F.sequence(F.lit(0), F.col("_g") - 1))).drop("_g")
    return copied.join(dealt, [*keys, "_c"]).drop("_c")


def expand(rep_pairs: DataFrame, families: Families, within_sim: float | None = 1.0) -> DataFrame:
    """Turn pairs of representatives into pairs of documents.

    ``rep_pairs`` has ``id_a, id_b`` (representatives) and any further columns,
    which every expanded pair inherits. Members of one family also pair with
    each other; those pairs get ``sim = within_sim`` (and no other extra column
    is allowed then), or are left out when ``within_sim`` is ``None``.
    Output pairs are ordered ``id_a < id_b``.
    """
    extra = [c for c in rep_pairs.columns if c not in ("id_a", "id_b")]
    left = families.members.select(F.col("rep").alias("id_a"), F.col("id").alias("_x"))
    right = families.members.select(F.col("rep").alias("id_b"), F.col("id").alias("_y"))
    across = (
        rep_pairs.join(left, "id_a")
        .join(right, "id_b")
        .select(
            F.least("_x", "_y").alias("id_a"),
            F.greatest("_x", "_y").alias("id_b"),
            *extra,
        )
    )
    if within_sim is None:
        return across
    if extra != ["sim"]:
        raise ValueError("pairs inside a family can only carry a sim column")
    within = self_pairs(families.shared_members, ["rep"]).select(
        "id_a", "id_b", F.lit(float(within_sim)).alias("sim")
    )
    return across.unionByName(within)
