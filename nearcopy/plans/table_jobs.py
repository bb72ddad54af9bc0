"""Jobs over table-form collections: ``articles`` (with ``sites``) and ``documents``.

Ids are the numeric keys written as decimal strings, so pairs order as
strings (``'10' < '9'``). Words come from the text column split on single
spaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearcopy.operators.components import connected_components
from nearcopy.operators.shingles import drop_short, explode_shingles
from nearcopy.operators.signatures import signature_positions
from nearcopy.plans.corpora import article_documents, shared_documents
from nearcopy.plans.pipeline import SimilarityRun
from nearcopy.sources.lines import read_lines, record_lines, write_lines
from nearcopy.sources.tables import read_table
from nearcopy.sources.workspace import new_folder


# The same result as plain SQL (DuckDB dialect) over a view named articles: table-form words.
ARTICLE_WORDS_SQL = """
SELECT CAST(article_id AS VARCHAR) AS id, CAST(len(words) AS INTEGER) AS n_words, words
FROM (
    SELECT article_id, list_filter(string_split(coalesce(body, ''), ' '), lambda x: x <> '') AS words
    FROM articles
)
"""

# The same result as plain SQL: articles as one '<id> <text>' line each, line breaks turned into spaces.
ARTICLE_LINES_SQL = """
SELECT CAST(article_id AS VARCHAR) || ' ' || regexp_replace(coalesce(body, ''), '\r\n|\r|\n', ' ', 'g') AS value
FROM articles
"""


def tokenize_articles(spark: SparkSession, folder: str) -> DataFrame:
    """``id, n_words, words`` of every article body."""
    return article_documents(spark, folder)


def shingle_articles(spark: SparkSession, folder: str) -> DataFrame:
    """``id, shingle``: distinct 3-word shingles of every article with at least 3 words."""
    return explode_shingles(drop_short(article_documents(spark, folder), 3))


def jaccard_join_articles(spark: SparkSession, folder: str) -> DataFrame:
    """``id_a, id_b, sim``: article pairs with exact Jaccard at least 0.8."""
    return SimilarityRun(article_documents(spark, folder)).jaccard()


def minhash_signatures_articles(spark: SparkSession, folder: str) -> DataFrame:
    """``id, position, value``: ``H=100`` signatures of article bodies."""
    return signature_positions(SimilarityRun(article_documents(spark, folder), persist=False).signatures)


def minhash_join_articles(spark: SparkSession, folder: str) -> DataFrame:
    """``id_a, id_b, sim``: every article pair with signature agreement at least 0.8."""
    return SimilarityRun(article_documents(spark, folder)).minhash()


def lsh_join_articles(spark: SparkSession, folder: str) -> DataFrame:
    """``id_a, id_b, sim``: LSH article pairs at ``r=4, t=0.8``."""
    return SimilarityRun(article_documents(spark, folder)).lsh()


def export_article_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write articles as a line corpus folder and read it back: one ``<id> <text>`` line each.

    Line breaks inside a body become spaces, so every article is exactly one line.
    """
    articles = read_table(spark, folder, "articles")
    path = write_lines(record_lines(articles, "article_id", "body"), new_folder(spark, "article-lines"))
    return read_lines(spark, path)


def _site_of_articles(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "articles").select(
        F.col("article_id").cast("string").alias("id"), "site_id"
    )


def site_duplicate_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per site: articles, articles with a near copy anywhere, and their share."""
    links = SimilarityRun(article_documents(spark, folder)).links()
    linked = links.select(F.col("id_a").alias("id")).union(links.select("id_b"))
    flagged = _site_of_articles(spark, folder).join(
        linked.distinct().withColumn("_copy", F.lit(1)), "id", "left"
    )
    per_site = flagged.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("n_articles"), F.count("_copy").alias("n_with_copy")
    )
    sites = read_table(spark, folder, "sites").select("site_id", "host")
    joined = sites.join(per_site, "site_id", "left")
    n_articles = F.coalesce(F.col("n_articles"), F.lit(0)).cast("long")
    n_with_copy = F.coalesce(F.col("n_with_copy"), F.lit(0)).cast("long")
    return joined.select(
        F.col("site_id").cast("long"),
        "host",
        n_articles.alias("n_articles"),
        n_with_copy.alias("n_with_copy"),
        F.when(n_articles > 0, n_with_copy / n_articles).alias("share"),
    )


def cross_site_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copy article pairs on different sites, with both site ids."""
    pairs = jaccard_join_articles(spark, folder)
    sites = _site_of_articles(spark, folder)
    left = sites.select(F.col("id").alias("id_a"), F.col("site_id").alias("site_a"))
    right = sites.select(F.col("id").alias("id_b"), F.col("site_id").alias("site_b"))
    joined = pairs.join(left, "id_a").join(right, "id_b")
    return joined.where(F.col("site_a") != F.col("site_b")).select(
        "id_a", "id_b", F.col("site_a").cast("long"), F.col("site_b").cast("long"), "sim"
    )


def site_copy_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Who republishes whom: per source and copying site, the distinct articles copied and their sources.

    A near-copy pair points from the earlier published article to the later one;
    pairs without two different publication times have no direction.
    """
    published = read_table(spark, folder, "articles").select(F.col("article_id").cast("string").alias("id"), "published_at")
    first = published.select(F.col("id").alias("id_a"), F.col("published_at").alias("at_a"))
    second = published.select(F.col("id").alias("id_b"), F.col("published_at").alias("at_b"))
    pairs = cross_site_pairs(spark, folder).join(first, "id_a").join(second, "id_b").where("at_a <> at_b")
    forward = F.col("at_a") < F.col("at_b")
    return (
        pairs.select(
            F.when(forward, F.col("site_a")).otherwise(F.col("site_b")).alias("source_site"),
            F.when(forward, F.col("site_b")).otherwise(F.col("site_a")).alias("copy_site"),
            F.when(forward, F.col("id_b")).otherwise(F.col("id_a")).alias("copy"),
            F.when(forward, F.col("id_a")).otherwise(F.col("id_b")).alias("source"),
        )
        .groupBy("source_site", "copy_site")
        .agg(F.countDistinct("copy").alias("n_copies"), F.countDistinct("source").alias("n_sources"))
    )


def near_duplicate_components_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Story families: connected groups of articles linked by Jaccard at least 0.8."""
    components = connected_components(SimilarityRun(article_documents(spark, folder)).links())
    sites = _site_of_articles(spark, folder)
    with_sites = components.join(sites, "id")
    n_sites = with_sites.groupBy("component").agg(F.countDistinct("site_id").alias("n_sites"))
    return components.join(n_sites, "component").select(
        "id", "component", "size", F.col("n_sites").cast("long")
    )


def jaccard_join_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``id_a, id_b, sim``: documents at least 80% alike by exact 3-word-shingle Jaccard."""
    return SimilarityRun(shared_documents(spark, folder)).jaccard()


def minhash_signatures_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``id, position, value``: ``H=100`` signatures of the shared documents."""
    return signature_positions(SimilarityRun(shared_documents(spark, folder), persist=False).signatures)


def lsh_join_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``id_a, id_b, sim``: LSH pairs of the shared documents at ``r=4, t=0.8``."""
    return SimilarityRun(shared_documents(spark, folder)).lsh()
