"""Named jobs over a folder of Parquet tables, each a function of ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearcopy.llm.collocations import collocations
from nearcopy.llm.decontamination import benchmark_matches
from nearcopy.llm.jaccard_join import near_duplicates
from nearcopy.llm.main_text import main_texts
from nearcopy.llm.mixing import mix
from nearcopy.llm.packing import pack
from nearcopy.llm.passages import repeated_passages
from nearcopy.llm.quality_rules import passes, quality_ledger
from nearcopy.llm.quality_votes import quality_scores
from nearcopy.llm.repeated_bytes import without_repeated_bytes
from nearcopy.llm.top_k import top_k
from nearcopy.sources.tables import read_table


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, with a checksum of each piece's ids."""
    pieces = pack(read_table(spark, folder, "documents"))
    return pieces.select(
        F.col("id").alias("doc_id"),
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        F.col("example_tokens").alias("doc_tokens"),
        "sequence_id",
        "offset",
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of the documents' sources, weighted 1, 2, 3 in turn, takes from each document."""
    mixed = mix(read_table(spark, folder, "documents"))
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "source", "finish_time")


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measurements, failed rules and verdicts of the base and the strict policy."""
    ledger = quality_ledger(read_table(spark, folder, "documents"))
    return ledger.select(
        "row.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~passes("base")).alias("base_failed"),
        passes("strict").alias("kept"),
        "failures",
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    found = top_k(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's near-duplicate class and number of links at Jaccard 0.8 of five-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def repeated_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of 50 words or more that resembles an earlier one, with the one it repeats."""
    found = repeated_passages(read_table(spark, folder, "documents"))
    return found.withColumnsRenamed({"id": "doc_id", "of_id": "of_doc_id"})


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, learned from the labelled documents that are not held out."""
    scores = quality_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return scores.select(F.col("id").alias("doc_id"), "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    texts = main_texts(read_table(spark, folder, "pages"))
    return texts.select(F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document when all 200-byte strings that occur twice are removed."""
    kept = without_repeated_bytes(read_table(spark, folder, "documents"))
    removed = F.aggregate(F.zip_with("ends", "starts", lambda e, s: e - s), F.lit(0).cast("long"), lambda a, b: a + b)
    return kept.select(
        F.col("id").alias("doc_id"),
        (F.octet_length("kept") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("starts").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many of its words stand in benchmark passages, and of which items."""
    found = benchmark_matches(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    n_hit = F.aggregate("matches", F.lit(0).cast("long"), lambda n, m: n + m["n_words"])
    return found.select(
        "row.doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2,000 strongest collocations among phrases that occur 100 times or more."""
    return collocations(read_table(spark, folder, "documents"))
