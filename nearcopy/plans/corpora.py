"""Load the document collections of a table folder as ``id, n_words, words``.

* The line corpus: landing lines of ``article_lines``, one document per id
  (the latest usable line wins).
* Articles: ``article_id`` and ``body`` of ``articles``.
* Shared documents: ``doc_id`` and ``text`` of ``documents``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from nearcopy.operators.text import line_corpus, tokenize
from nearcopy.sources.tables import read_table, spread


def landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The raw ``article_lines`` table."""
    return read_table(spark, folder, "article_lines")


def line_documents(
    spark: SparkSession,
    folder: str,
    delimiter: str = " ",
    strict: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """The line corpus: one document per id from ``article_lines``."""
    return line_corpus(landing_lines(spark, folder), delimiter=delimiter, strict=strict, keep=keep)


def article_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Articles as documents: ``id`` is ``article_id`` in decimal, words from ``body``."""
    articles = spread(read_table(spark, folder, "articles"), "article_id")
    return tokenize(articles, "article_id", "body")


def shared_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shared ``documents`` table as documents: ``id`` is ``doc_id`` in decimal."""
    documents = spread(read_table(spark, folder, "documents"), "doc_id")
    return tokenize(documents, "doc_id", "text")
