"""Jobs over the line corpus of a table folder (``article_lines``).

Each job takes ``(spark, folder)`` and returns a DataFrame. Unless a job says
otherwise it uses the default parameters ``k=3, H=100, r=4, t=0.8`` and ids
compare as binary strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearcopy.operators.lsh import lsh_buckets
from nearcopy.operators.report import compare_methods
from nearcopy.operators.scoring import score_jaccard, score_minhash
from nearcopy.operators.shingles import drop_short, explode_shingles
from nearcopy.operators.signatures import signature_positions
from nearcopy.operators.text import duplicate_ids, quarantine
from nearcopy.plans.corpora import landing_lines, line_documents
from nearcopy.plans.pipeline import Settings, SimilarityRun
from nearcopy.sources.workspace import new_folder

# The same result as plain SQL (DuckDB dialect) over a view named article_lines: the line corpus.
LINE_CORPUS_SQL = """
WITH used AS (
    SELECT *, list_filter(string_split(value, ' '), lambda x: x <> '') AS tokens
    FROM article_lines
    WHERE value IS NOT NULL AND contains(value, ' ')
), ranked AS (
    SELECT tokens[1] AS id, tokens[2:] AS words,
           row_number() OVER (PARTITION BY tokens[1]
                              ORDER BY ingested_at DESC, batch_id DESC, path DESC, line_no DESC) AS rn
    FROM used
    WHERE len(tokens) > 0
)
SELECT id, CAST(len(words) AS INTEGER) AS n_words, words FROM ranked WHERE rn = 1
"""

# The same result as plain SQL: ids on more than one landing line, with line and distinct-text counts.
DUPLICATE_IDS_SQL = """
WITH used AS (
    SELECT list_filter(string_split(value, ' '), lambda x: x <> '') AS tokens
    FROM article_lines
    WHERE value IS NOT NULL AND contains(value, ' ')
)
SELECT tokens[1] AS id, COUNT(*) AS n_rows, COUNT(DISTINCT tokens[2:]) AS n_texts
FROM used
WHERE len(tokens) > 0
GROUP BY tokens[1]
HAVING COUNT(*) > 1
"""

# The same result as plain SQL: rejected landing lines with the first reason that applies.
QUARANTINE_SQL = """
WITH lines AS (
    SELECT DISTINCT path, batch_id, line_no, value, ingested_at FROM article_lines
), tokenized AS (
    SELECT *,
           CASE WHEN value IS NOT NULL AND contains(value, ' ')
                THEN list_filter(string_split(value, ' '), lambda x: x <> '') END AS tokens
    FROM lines
), early AS (
    SELECT path, batch_id, line_no,
           CASE WHEN value IS NULL THEN 'null'
                WHEN NOT contains(value, ' ') THEN 'no_delimiter'
                WHEN len(tokens) = 0 THEN 'no_tokens' END AS reason
    FROM tokenized
), ranked AS (
    SELECT path, batch_id, line_no, len(tokens) - 1 AS n_words,
           row_number() OVER (PARTITION BY tokens[1]
                              ORDER BY ingested_at DESC, batch_id DESC, path DESC, line_no DESC) AS rn
    FROM tokenized
    WHERE tokens IS NOT NULL AND len(tokens) > 0
)
SELECT path, batch_id, line_no, reason FROM early WHERE reason IS NOT NULL
UNION ALL
SELECT path, batch_id, line_no, CASE WHEN rn > 1 THEN 'superseded' ELSE 'short' END AS reason
FROM ranked
WHERE rn > 1 OR n_words < 3
"""

DEFAULT = Settings()
# The loose setting, where the three methods disagree and the last band is short.
LOOSE = Settings(threshold=0.15, shingle_size=2, num_hashes=20, band_size=3)


def line_run(spark: SparkSession, folder: str, settings: Settings = DEFAULT, persist: bool = True) -> SimilarityRun:
    """A similarity run over the line corpus."""
    return SimilarityRun(line_documents(spark, folder), settings, persist=persist)


def parse_line_records(spark: SparkSession, folder: str) -> DataFrame:
    """One document per id: ``id, n_words, words``."""
    return line_documents(spark, folder)


def strict_parse_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The line corpus parsed in strict mode: a line of delimiters only fails the job."""
    return line_documents(spark, folder, strict=True)


def quarantine_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landing lines the corpus does not use, or uses without shingles, with the reason.

    The rejected lines are written to a new quarantine table in the shared
    scratch space and read back.
    """
    rejected = quarantine(landing_lines(spark, folder), shingle_size=3)
    path = new_folder(spark, "quarantine")
    rejected.write.parquet(path)
    return spark.read.parquet(path)


def duplicate_line_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids on more than one landing line, with line and distinct-text counts."""
    return duplicate_ids(landing_lines(spark, folder))


def shingle_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``id, shingle``: distinct 3-word shingles of every line-corpus document."""
    return explode_shingles(drop_short(line_documents(spark, folder), 3))


def drop_short_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``id, n_words, n_shingles`` of documents with shingles at ``k=3``."""
    shingled = drop_short(line_documents(spark, folder), 3)
    return shingled.select("id", "n_words", F.size("shingles").cast("int").alias("n_shingles"))


def minhash_signatures_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``id, position, value``: ``H=100`` signatures of the line corpus."""
    return signature_positions(line_run(spark, folder, persist=False).signatures)


def band_keys_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``id, band, bucket`` at ``H=100, r=4``: 25 bands per document."""
    return line_run(spark, folder, persist=False).bands()


def band_keys_short_band_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``id, band, bucket`` at ``k=2, H=20, r=3``: seven bands, the last of two values."""
    return line_run(spark, folder, LOOSE, persist=False).bands()


def lsh_buckets_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``band, bucket, n_docs, ids`` for every LSH bucket."""
    return lsh_buckets(line_run(spark, folder, persist=False).bands())


def lsh_candidates_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``id_a, id_b``: pairs sharing a bucket in at least one band."""
    return line_run(spark, folder).candidates()


def lsh_join_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``id_a, id_b, sim``: LSH candidates with agreement at least 0.8."""
    return line_run(spark, folder).lsh()


def lsh_join_loose_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``id_a, id_b, sim``: LSH at ``k=2, H=20, r=3, t=0.15``."""
    return line_run(spark, folder, LOOSE).lsh()


def jaccard_join_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``id_a, id_b, sim``: exact Jaccard of 3-word shingle sets at least 0.8."""
    return line_run(spark, folder).jaccard()


def jaccard_join_word_shingles_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``id_a, id_b, sim``: exact Jaccard of single-word sets at least 0.8."""
    return line_run(spark, folder, Settings(shingle_size=1)).jaccard()


def minhash_join_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``id_a, id_b, sim``: every pair with signature agreement at least 0.8."""
    return line_run(spark, folder).minhash()


def minhash_join_loose_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``id_a, id_b, sim``: every pair with agreement at least 0.15 at ``k=2, H=20``."""
    return line_run(spark, folder, LOOSE).minhash()


def score_jaccard_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """``id_a, id_b, sim``: exact Jaccard of every LSH candidate, no threshold."""
    run = line_run(spark, folder)
    return score_jaccard(run.candidates(), run.shingled)


def score_minhash_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """``id_a, id_b, sim``: signature agreement of every LSH candidate, no threshold."""
    run = line_run(spark, folder)
    return score_minhash(run.candidates(), run.signatures)


def compare_methods_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``id_a, id_b, jaccard, minhash, lsh``: the three pair sets lined up, unrounded."""
    run = line_run(spark, folder)
    return compare_methods(run.jaccard(), run.minhash(), run.lsh())
