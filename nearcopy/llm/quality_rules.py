"""Quality rules as a bitmask ledger.

Every rule is evaluated once per document. The ledger keeps the measurements
and one ``failures`` bit per failed rule, so a policy (a set of rules that
reject) is applied later with one bitwise AND, older policies stay
reproducible, and the effect of leaving a rule out is an aggregate over the
ledger instead of another pass over the texts. Only built-in functions are
used, and nothing is shuffled: each document is measured where it is read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Words per window when repeated wording is measured.
WINDOW = 3

# Rule name and the condition on the measurements under which a document fails
# it. The position in the list is the rule's bit, so rules are only appended.
RULES = [
    ("few_words", "n_words < 50"),
    ("repeated_words", "100 * n_repeat_words > 50 * n_words"),
    ("short_words", "word_chars < 3 * n_words"),
    ("long_words", "word_chars > 12 * n_words"),
    ("symbols", "10 * n_symbols > n_words"),
    ("repeated_lines", "2 * n_dup_lines > n_lines"),
    ("capitals", "10 * n_capitals > 4 * word_chars"),
]

# Versioned policies: the rules that reject a document.
POLICIES = {
    "base": ["few_words", "repeated_words"],
    "strict": [name for name, _ in RULES],
}


def policy_mask(policy: str) -> int:
    """The bits of the rules that ``policy`` rejects on."""
    bits = {name: 1 << bit for bit, (name, _) in enumerate(RULES)}
    return sum(bits[name] for name in POLICIES[policy])


def _count_of(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without its other columns than the measured text's row, plus the measurements.

    The result is ``row`` (a struct of all input columns, so that no input name
    can clash) and the measurements, all ``long``: ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_capitals``, ``n_lines`` (lines with a word),
    ``n_dup_lines`` (of those, equal to an earlier one) and ``n_repeat_words``
    (words inside a window of three words that occurs twice or more in the
    text). A NULL text measures as an empty one: all zero.
    """
    text = F.col("text")
    spaced = F.translate(text, WHITE_SPACE, " " * len(WHITE_SPACE))
    split = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"),
    ).select(
        "row",
        "text",
        F.array_remove(F.split(spaced, " "), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
    )
    # The last two entries reach past the end of the text and are cut off.
    windows = F.transform(F.col("words"), lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)))
    counted = split.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.translate(text, WHITE_SPACE, "")).cast("long").alias("word_chars"),
        _count_of(text, SYMBOLS).alias("n_symbols"),
        _count_of(text, CAPITALS).alias("n_capitals"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.slice(windows, F.lit(1), F.greatest(F.size("words") - (WINDOW - 1), F.lit(0))).alias("windows"),
    ).withColumn(
        # Most texts repeat no window, and then there is nothing to sort.
        "sorted",
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    )
    # Equal windows are neighbours now. Each start that repeats covers three words, less what the one before covers.
    repeats = counted.withColumn(
        "starts",
        F.sort_array(
            F.transform(
                F.filter(
                    F.col("sorted"),
                    lambda x, j: F.coalesce(x["h"] == F.get("sorted", j + 1)["h"], F.lit(False))
                    | F.coalesce(x["h"] == F.get("sorted", j - 1)["h"], F.lit(False)),
                ),
                lambda x: x["i"],
            )
        ),
    )
    covered = F.aggregate(
        F.col("starts"),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-WINDOW).alias("last")),
        lambda s, i: F.struct((s["n"] + F.least(F.lit(WINDOW), i - s["last"])).alias("n"), i.alias("last")),
        lambda s: s["n"],
    )
    # The always true condition on the partition keeps the optimizer from moving a caller's filter below this
    # point, where it would repeat the whole calculation for every mention of a measurement.
    once = F.when(F.spark_partition_id() >= 0, F.coalesce(covered, F.lit(0).cast("long"))).otherwise(0)
    return repeats.withColumn("n_repeat_words", once).drop("windows", "sorted", "starts")


def quality_ledger(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The measurements of :func:`measure` and ``failures``, a ``long`` with one bit per failed rule."""
    failures = reduce(
        lambda mask, bit: mask.bitwiseOR(bit),
        [F.when(F.expr(condition), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long") for bit, (_, condition) in enumerate(RULES)],
    )
    return measure(docs, text_col).withColumn("failures", failures)


def passes(policy: str) -> Column:
    """Whether a ledger row passes ``policy``."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy))) == 0


def rule_ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of ``policy``: ``n_failed``, and ``n_only``, the documents that only this rule rejects.

    ``n_only`` is what dropping the rule from the policy would let back in.
    """
    mask = policy_mask(policy)
    rejected = F.col("failures").bitwiseAND(F.lit(mask))
    counts, rows = [], []
    for bit, (name, _) in enumerate(RULES):
        if name in POLICIES[policy]:
            counts += [
                F.count_if(rejected.bitwiseAND(F.lit(1 << bit)) != 0).alias(f"{name}_failed"),
                F.count_if(rejected == (1 << bit)).alias(f"{name}_only"),
            ]
            rows.append(F.struct(F.lit(name).alias("rule"), F.col(f"{name}_failed").alias("n_failed"), F.col(f"{name}_only").alias("n_only")))
    return ledger.agg(*counts).select(F.inline(F.array(*rows)))


def keep_good(docs: DataFrame, policy: str = "strict", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass ``policy``, with their columns as they were."""
    return quality_ledger(docs, text_col).where(passes(policy)).select("row.*")
