"""Score given pairs: exact Jaccard of shingle sets, or signature agreement.

Both keep the pairs and their order as given and apply no threshold. The two
sides are fetched with equi-joins on id, so a document that sits in very many
pairs is a skewed join key that adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MISSING_SET = "cannot score a document without shingles"


def jaccard_of(a: Column, b: Column) -> Column:
    """``|A and B| / |A or B|`` of two distinct-value arrays, as a double."""
    inter = F.size(F.array_intersect(a, b))
    return inter / (F.size(a) + F.size(b) - inter)


def agreement_of(a: Column, b: Column) -> Column:
    """Share of positions where two signatures agree, divided by the left length.

    With unequal lengths only the overlap is compared.
    """
    equal = F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda v: v)
    return F.size(equal) / F.size(a)


def attach_sides(pairs: DataFrame, values: DataFrame, value_col: str) -> DataFrame:
    """Add ``<value_col>_a`` and ``<value_col>_b`` for each pair's ``id_a`` and ``id_b``."""
    left = values.select(F.col("id").alias("id_a"), F.col(value_col).alias(f"{value_col}_a"))
    right = values.select(F.col("id").alias("id_b"), F.col(value_col).alias(f"{value_col}_b"))
    return pairs.join(left, "id_a").join(right, "id_b")


def _present(col: Column) -> Column:
    ok = F.coalesce(F.size(col), F.lit(0)) > 0
    return F.when(ok, F.lit(True)).otherwise(F.raise_error(F.lit(_MISSING_SET)))


def score_jaccard(pairs: DataFrame, shingled: DataFrame) -> DataFrame:
    """``id_a, id_b, sim``: exact Jaccard of each given pair's shingle sets.

    A pair whose document has no shingle set fails the job.
    """
    sides = attach_sides(pairs.select("id_a", "id_b"), shingled, "shingles")
    checked = sides.where(_present(F.col("shingles_a")) & _present(F.col("shingles_b")))
    return checked.select("id_a", "id_b", jaccard_of(F.col("shingles_a"), F.col("shingles_b")).alias("sim"))


def score_minhash(pairs: DataFrame, signatures: DataFrame) -> DataFrame:
    """``id_a, id_b, sim``: signature agreement of each given pair."""
    sides = attach_sides(pairs.select("id_a", "id_b"), signatures, "signature")
    return sides.select(
        "id_a", "id_b", agreement_of(F.col("signature_a"), F.col("signature_b")).alias("sim")
    )
