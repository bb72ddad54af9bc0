"""Line up the pair sets of the three methods and format them as a report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearcopy.functions.hashing import score_text

METHODS = ("jaccard", "minhash", "lsh")
MISSING = "---"


def _named(pairs: DataFrame | None, name: str, spark: SparkSession) -> DataFrame:
    if pairs is None:
        return spark.createDataFrame([], f"id_a string, id_b string, {name} double")
    return pairs.select("id_a", "id_b", F.col("sim").cast("double").alias(name))


def compare_methods(
    jaccard: DataFrame | None = None,
    minhash: DataFrame | None = None,
    lsh: DataFrame | None = None,
) -> DataFrame:
    """``id_a, id_b, jaccard, minhash, lsh``: one row per pair any method reported.

    Pairs are matched on both ids. A score is NULL when its method did not
    report the pair or was not run (passed as ``None``).
    """
    given = [df for df in (jaccard, minhash, lsh) if df is not None]
    if not given:
        raise ValueError("at least one method's pairs are needed")
    spark = given[0].sparkSession
    frames = [_named(df, name, spark) for df, name in zip((jaccard, minhash, lsh), METHODS)]
    joined = frames[0]
    for frame in frames[1:]:
        joined = joined.join(frame, ["id_a", "id_b"], "full")
    return joined.select("id_a", "id_b", *METHODS)


def format_report(comparison: DataFrame) -> DataFrame:
    """``pair, jaccard, minhash, lsh`` as text, sorted by ``pair``.

    ``pair`` is ``id_a,id_b``; scores are floored to five decimals and printed
    with exactly five, and ``---`` marks a pair a method did not report.
    """
    # format_string prints NULL as the text "null", so test for NULL first.
    cols = [
        F.when(F.col(m).isNull(), F.lit(MISSING)).otherwise(score_text(F.col(m))).alias(m)
        for m in METHODS
    ]
    pair = F.concat_ws(",", F.col("id_a").cast("string"), F.col("id_b").cast("string"))
    return comparison.select(pair.alias("pair"), *cols).orderBy("pair")
