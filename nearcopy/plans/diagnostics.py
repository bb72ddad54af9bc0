"""Sizing and skew diagnostics: what drives the cost of the joins.

Common shingles drive exact Jaccard; crowded buckets drive LSH candidate
pairs. These jobs measure both so that thresholds, band sizes and salting can
be planned before a large run.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nearcopy.functions.hashing import hash_coefficients
from nearcopy.operators.lsh import band_keys, lsh_buckets, shared_buckets
from nearcopy.operators.pairs import expand, self_pairs
from nearcopy.operators.shingles import drop_short, explode_shingles, shingle_texts
from nearcopy.plans.corpora import line_documents
from nearcopy.plans.line_jobs import line_run
from nearcopy.sources.tables import read_table


def corpus_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One row: documents, words, short documents, non-ASCII documents and shingle spread."""
    docs = line_documents(spark, folder)
    non_ascii = F.exists("words", lambda w: w.rlike("[^\\x00-\\x7F]"))
    per_doc = docs.agg(
        F.count(F.lit(1)).cast("long").alias("n_documents"),
        F.coalesce(F.sum("n_words"), F.lit(0)).cast("long").alias("n_words"),
        F.max("n_words").cast("int").alias("max_words"),
        F.count(F.when(F.col("n_words") < 3, 1)).cast("long").alias("n_short"),
        F.count(F.when(non_ascii, 1)).cast("long").alias("n_non_ascii"),
    )
    per_shingle = explode_shingles(drop_short(docs, 3)).groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
    spread = per_shingle.agg(
        F.count(F.lit(1)).cast("long").alias("n_distinct_shingles"),
        F.max("n").cast("long").alias("max_docs_per_shingle"),
    )
    per_text = docs.groupBy("words").agg(F.count(F.lit(1)).alias("n"))
    copies = per_text.agg(
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("long").alias("n_identical_texts")
    )
    # The parts have different grains; each one-row aggregate is turned into
    # (metric, value) rows and the union is folded back into one row.
    parts = [per_doc, spread, copies]
    metrics = [name for part in parts for name in part.columns]
    tall = None
    for part in parts:
        rows = part.select(
            F.inline(F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("long").alias("value")) for c in part.columns]))
        )
        tall = rows if tall is None else tall.unionByName(rows)
    folded = tall.agg(*[F.max(F.when(F.col("metric") == m, F.col("value"))).alias(m) for m in metrics])
    return folded.select(*[F.col(m).cast("int" if m == "max_words" else "long").alias(m) for m in metrics])


def _bucket_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return lsh_buckets(line_run(spark, folder, persist=False).bands()).select("band", "bucket", "n_docs")


def largest_lsh_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 most crowded buckets, with the pairs each one generates."""
    ordering = [F.col("n_docs").desc(), F.col("band").asc(), F.col("bucket").asc()]
    top = _bucket_sizes(spark, folder).orderBy(*ordering).limit(100)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*ordering)))
    return ranked.select(
        F.col("rank").cast("int"),
        "band",
        "bucket",
        F.col("n_docs").cast("long"),
        (F.col("n_docs") * (F.col("n_docs") - 1) / 2).cast("long").alias("n_pairs"),
    )


def bucket_size_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Per band and bucket size: how many buckets have that many members."""
    sizes = _bucket_sizes(spark, folder)
    return sizes.groupBy("band", F.col("n_docs").cast("long").alias("n_docs")).agg(
        F.count(F.lit(1)).cast("long").alias("n_buckets")
    )


def candidate_pairs_per_band(spark: SparkSession, folder: str) -> DataFrame:
    """Per band: distinct pairs sharing a bucket in that band, zero included.

    Counted from bucket sizes as ``n(n-1)/2`` per bucket, without forming a pair.
    """
    run = line_run(spark, folder, persist=False)
    sizes = lsh_buckets(run.bands()).select("band", "n_docs")
    per_band = sizes.groupBy("band").agg(F.sum(F.col("n_docs") * (F.col("n_docs") - 1) / 2).alias("_n"))
    bands = spark.range(run.settings.n_bands).select(F.col("id").cast("int").alias("band"))
    return bands.join(per_band, "band", "left").select(
        "band", F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("n_pairs")
    )


def common_shingles(spark: SparkSession, folder: str) -> DataFrame:
    """The 1,000 shingles held by the most documents."""
    shingles = explode_shingles(drop_short(line_documents(spark, folder), 3))
    counts = shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("n_docs"))
    ordering = [F.col("n_docs").desc(), F.col("shingle").asc()]
    top = counts.orderBy(*ordering).limit(1000)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*ordering)))
    return ranked.select(F.col("rank").cast("int"), "shingle", F.col("n_docs").cast("long"))


def colliding_shingle_hashes(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle values reached by two or more distinct word-run texts.

    A value whose texts all have one 64-bit hash stands for one text. Only the
    others, very few, have their texts compared.
    """
    runs = shingle_texts(line_documents(spark, folder), 3).select("shingle", "text")
    said = F.xxhash64("text")
    mixed = runs.groupBy("shingle").agg(F.min(said).alias("least"), F.max(said).alias("most")).where("least <> most")
    texts = runs.join(mixed.select("shingle"), "shingle", "left_semi").distinct()
    counts = texts.groupBy("shingle").agg(F.count(F.lit(1)).cast("long").alias("n_texts"))
    return counts.where(F.col("n_texts") > 1)


def shared_band_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per LSH candidate pair: in how many bands the two documents share a bucket."""
    run = line_run(spark, folder)
    families = run.families
    bands = band_keys(families.reps, run.settings.band_size, run.num_hashes)
    counted = shared_buckets(bands).groupBy("id_a", "id_b").agg(F.count(F.lit(1)).cast("int").alias("n_bands"))
    across = expand(counted, families, within_sim=None)
    within = self_pairs(families.shared_members, ["rep"]).select(
        "id_a", "id_b", F.lit(run.settings.n_bands).cast("int").alias("n_bands")
    )
    return across.unionByName(within)


def stored_hash_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """``hash_count, position, a, b``: the signature hash functions of every signature length in the run settings."""
    lengths = read_table(spark, folder, "run_settings").where("hash_count > 0").select("hash_count").distinct()

    def coefficients(batches):
        for frame in batches:
            for count in frame["hash_count"].tolist():
                a, b = hash_coefficients(count)
                yield pd.DataFrame({"hash_count": count, "position": range(count), "a": a, "b": b})

    return lengths.mapInPandas(coefficients, "hash_count int, position int, a bigint, b bigint")
