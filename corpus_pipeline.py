"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame. Its result is
written as Parquet and read again as the next stage's ``docs``, so a lost
executor never costs more than the stage it was working on. All stages but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearcopy.llm.jaccard_join import keep_one_of_each
from nearcopy.llm.mixing import mixed_rows
from nearcopy.llm.packing import pack
from nearcopy.llm.passages import without_repeats
from nearcopy.llm.quality_rules import keep_good
from nearcopy.sources.tables import read_table
from nearcopy.sources.workspace import new_folder


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the strict quality policy rejects."""
    return keep_good(docs, "strict")


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each(docs)


def shared_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut out passages that an earlier document already has."""
    return without_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their weights."""
    return mixed_rows(docs)


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return pack(docs)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_copies),
    ("shared passages", shared_passages),
    ("source mix", source_mix),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; the packed sequences."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        stored = new_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(stored)
        docs = spark.read.parquet(stored)
    return docs
