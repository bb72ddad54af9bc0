"""Turn raw lines or table rows into documents: an id, its words and their count.

Line form: each line is ``<id><delim><word><delim><word>...``. Lines without the
delimiter are skipped, the line is split on the delimiter, empty tokens are
dropped, the first token is the id and the rest are the words (repeats kept).
There is no case folding, trimming or Unicode normalisation.

Table form: the id and the text come from two columns and there is no line filter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns that order competing lines of one id; the greatest wins.
LANDING_ORDER = ("ingested_at", "batch_id", "path", "line_no")


def split_pattern(delimiter: str, regex: bool = False) -> str:
    """The Java regular expression that splits on ``delimiter``.

    By default the delimiter is literal: every character that is not a letter or
    digit is escaped.
    """
    if not delimiter:
        raise ValueError("delimiter must not be empty")
    if regex:
        return delimiter
    return "".join(c if c.isalnum() else "\\" + c for c in delimiter)


def split_tokens(text: Column, delimiter: str, regex: bool = False) -> Column:
    """Split ``text`` on the delimiter and drop empty tokens."""
    return F.array_remove(F.split(text, split_pattern(delimiter, regex), -1), "")


def _has_token(text: Column, delimiter: str, regex: bool) -> Column:
    if regex:
        return F.size(split_tokens(text, delimiter, regex=True)) > 0
    return F.length(F.replace(text, F.lit(delimiter), F.lit(""))) > 0


def line_ids(
    lines: DataFrame,
    value_col: str = "value",
    delimiter: str = " ",
    regex: bool = False,
    strict: bool = False,
) -> DataFrame:
    """The usable lines with their id, before any line is chosen per id.

    A line is usable when it is not NULL, contains the delimiter and holds at
    least one token. A line of delimiters only is dropped, or fails the job with
    ``strict=True``. All input columns are kept; ``id`` is added.
    """
    value = F.col(value_col)
    used = lines.where(value.contains(delimiter))
    if strict:
        check = F.when(_has_token(value, delimiter, regex), F.lit(True)).otherwise(
            F.raise_error(F.lit("a line holds nothing but delimiters"))
        )
        used = used.where(check)
    else:
        used = used.where(_has_token(value, delimiter, regex))
    return used.withColumn("id", F.get(split_tokens(value, delimiter, regex), 0))


def words_of_line(value: Column, delimiter: str = " ", regex: bool = False) -> Column:
    """The words of a line: its tokens after the id."""
    tokens = split_tokens(value, delimiter, regex)
    return F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0)))


def with_words(
    df: DataFrame, value_col: str = "value", delimiter: str = " ", regex: bool = False
) -> DataFrame:
    """Add ``words`` and ``n_words`` parsed from the line in ``value_col``."""
    return df.withColumn("words", words_of_line(F.col(value_col), delimiter, regex)).withColumn(
        "n_words", F.size("words").cast("int")
    )


def parse_records(
    lines: DataFrame,
    value_col: str = "value",
    delimiter: str = " ",
    regex: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Line form without choosing a line per id: ``id, n_words, words`` per usable line."""
    parsed = with_words(line_ids(lines, value_col, delimiter, regex, strict), value_col, delimiter, regex)
    return parsed.select("id", "n_words", "words")


def keep_latest(
    lines: DataFrame,
    order_cols: Sequence[str] = LANDING_ORDER,
    carry: Sequence[str] = ("value",),
) -> DataFrame:
    """One row per ``id``: the line with the greatest ``order_cols``.

    This is a max aggregate over a struct, so each map task first reduces its own
    lines per id (identical repeated rows collapse there), and an id with very
    many lines never has to travel to one task whole.
    """
    winner = F.max(F.struct(*[F.col(c) for c in order_cols], *[F.col(c) for c in carry]))
    return lines.groupBy("id").agg(winner.alias("_kept")).select("id", "_kept.*")


def line_corpus(
    lines: DataFrame,
    delimiter: str = " ",
    regex: bool = False,
    strict: bool = False,
    order_cols: Sequence[str] = LANDING_ORDER,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Landing lines to one document per id: ``id, n_words, words`` (+ ``keep`` columns).

    Among the usable lines of an id, the one with the greatest ``order_cols``
    wins; ``keep`` names further columns of the winning line to return.
    """
    used = line_ids(lines, "value", delimiter, regex, strict)
    carry = ["value"] + [c for c in keep if c not in order_cols]
    kept = keep_latest(used, order_cols, carry)
    docs = with_words(kept, "value", delimiter, regex)
    return docs.select("id", "n_words", "words", *keep)


def tokenize(df: DataFrame, id_col: str, text_col: str, delimiter: str = " ", regex: bool = False) -> DataFrame:
    """Table form: ``id`` (as a string), ``n_words`` and ``words`` from two columns.

    A NULL, empty or all-delimiter text gives zero words and an empty list.
    """
    words = split_tokens(F.coalesce(F.col(text_col), F.lit("")), delimiter, regex)
    return df.select(
        F.col(id_col).cast("string").alias("id"),
        F.size(words).cast("int").alias("n_words"),
        words.alias("words"),
    )


def quarantine(
    lines: DataFrame,
    shingle_size: int = 3,
    delimiter: str = " ",
    order_cols: Sequence[str] = LANDING_ORDER,
    key_cols: Sequence[str] = ("path", "batch_id", "line_no"),
) -> DataFrame:
    """Every landing line the corpus does not use, or uses without shingles, with a reason.

    Reasons, first that applies: ``null``, ``no_delimiter``, ``no_tokens``,
    ``superseded`` (another line of the id wins) and ``short`` (the kept line has
    fewer than ``shingle_size`` words). Identical repeated rows count once.
    """
    value = F.col("value")
    early = (
        F.when(value.isNull(), F.lit("null"))
        .when(~value.contains(delimiter), F.lit("no_delimiter"))
        .when(~_has_token(value, delimiter, False), F.lit("no_tokens"))
    )
    flagged = lines.withColumn("reason", early)
    rejected_early = flagged.where(F.col("reason").isNotNull()).select(*key_cols, "reason")

    used = line_ids(flagged.where(F.col("reason").isNull()).drop("reason"), "value", delimiter)
    order = F.struct(*[F.col(c) for c in order_cols])
    winners = (
        used.groupBy("id")
        .agg(F.max(F.struct(order.alias("_order"), F.col("value"))).alias("_w"))
        .select("id", F.col("_w._order").alias("_win_order"), F.col("_w.value").alias("_win_value"))
    )
    judged = used.withColumn("_order", order).join(winners, "id")
    n_words = F.size(words_of_line(F.col("_win_value"), delimiter))
    late = F.when(F.col("_order") != F.col("_win_order"), F.lit("superseded")).when(
        n_words < shingle_size, F.lit("short")
    )
    rejected_late = judged.withColumn("reason", late).where(F.col("reason").isNotNull())
    rejected = rejected_early.unionByName(rejected_late.select(*key_cols, "reason"))
    return rejected.dropDuplicates(list(key_cols))


def duplicate_ids(lines: DataFrame, delimiter: str = " ") -> DataFrame:
    """Ids on more than one landing line: ``id, n_rows, n_texts``.

    ``n_rows`` counts every line of the id, repeats included, and ``n_texts`` the
    distinct word lists among them (case, order and bytes matter).
    """
    parsed = with_words(line_ids(lines, "value", delimiter), "value", delimiter)
    per_text = parsed.groupBy("id", "words").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_text.groupBy("id")
        .agg(F.sum("_n").cast("long").alias("n_rows"), F.count(F.lit(1)).cast("long").alias("n_texts"))
        .where(F.col("n_rows") > 1)
    )


def check_unique_ids(docs: DataFrame) -> DataFrame:
    """Fail if any ``id`` occurs twice; return ``docs`` unchanged otherwise.

    Every pair job assumes one row per id. The check is one grouped count whose
    result stops at the first repeated id.
    """
    repeated = docs.groupBy("id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    found = repeated.select("id").limit(1).collect()
    if found:
        raise ValueError(f"document id {found[0]['id']!r} occurs more than once")
    return docs
