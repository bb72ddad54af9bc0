"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of its documents in a shuffled but repeatable order. A
document's virtual finish time is the number of words its source has served up
to its end, divided by the source's target. Served in order of that time, every
source is as far along as its weight says at any moment, and the queue is cut
when the total budget is spent (virtual time 1). A source whose target exceeds
its size is served again, up to ``max_repeats`` times.

Running totals are made in two levels (totals of small hash slots, then within
a slot), so a source that holds a third of all rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearcopy.llm.quality_rules import WORD
from nearcopy.llm.words import as_rows

# Hash slots per source for the two-level running totals.
SLOTS = 4096


def word_count(text: Column) -> Column:
    """Words of ``text``, as ``long``; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(source: Column, cycle: int = 3) -> Column:
    """Weights 1, 2, ..., ``cycle`` in turn over the sources in code point order, NULL last."""
    return ((F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1) % cycle + 1).cast("double")


def source_targets(sizes: DataFrame, max_repeats: int = 3) -> DataFrame:
    """Words to take from each source: ``sizes`` plus ``target``.

    ``sizes`` has one row per source with ``source_size`` and ``weight``. The
    targets share the sum of all sizes by weight, but none exceeds
    ``max_repeats`` times its source's size; the excess is shared among the
    others by weight until none is above. Sources reach their limit in order of
    limit / weight, so one ordered pass finds the final share.
    """
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    shares = (
        sizes.withColumn("limit", (F.lit(max_repeats) * F.col("source_size")).cast("double"))
        .withColumn("budget", F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        .withColumn("others", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("share", F.col("budget") / F.col("others"))
        .withColumn("open", F.col("limit") > F.col("share") * F.col("weight"))
    )
    # The first source below its limit fixes the share for itself and all after it.
    final = F.min(F.when(F.col("open"), F.struct(F.col("limit") / F.col("weight"), F.col("share").alias("share")))).over(everything)["share"]
    return shares.withColumn("target", F.least(F.col("limit"), F.coalesce(final * F.col("weight"), F.col("limit")))).drop(
        "limit", "budget", "others", "share", "open"
    )


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", max_repeats: int = 3) -> DataFrame:
    """How much of each document the mix takes, one row per row of ``docs``.

    Returns ``id``, ``text_hash`` (tells texts apart that share an id or have none), ``source``, ``size`` (words), ``source_size``, ``target``
    (words wanted from its source), ``taken`` (words served, repeats counted)
    and ``finish_time`` (virtual time at which its first pass ends; order by it
    to read the mix evenly). The document being served when the budget ends is
    taken in part, so each source meets its target to the word. Documents
    without words are never taken. Rows that repeat an id are separate rows.
    """
    sized = docs.select(
        F.col(f"`{id_col}`").alias("id"), F.col(f"`{source_col}`").alias("source"), word_count(F.col(f"`{text_col}`")).alias("size"),
        F.xxhash64(F.col(f"`{text_col}`")).alias("text_hash"),
    ).withColumn("order", F.xxhash64("id", "text_hash"))
    slot = F.pmod(F.col("order"), F.lit(SLOTS)).cast("int")
    sized = sized.withColumn("slot", slot)

    slots = sized.groupBy("source", "slot").agg(F.sum("size").alias("slot_size"))
    sizes = slots.groupBy("source").agg(F.sum("slot_size").alias("source_size"))
    targets = source_targets(sizes.withColumn("weight", cyclic_weights(F.col("source"))), max_repeats)
    served = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        slots.withColumn("slot_start", F.coalesce(F.sum("slot_size").over(served), F.lit(0)))
        .alias("s")
        .join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
        .select(F.col("s.source").alias("of_source"), F.col("slot").alias("of_slot"), "slot_start", "source_size", "target")
    )
    in_slot = Window.partitionBy("source", "slot").orderBy("order", "id", "text_hash").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    queued = (
        sized.withColumn("served", F.sum("size").over(in_slot))
        .join(starts, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("slot") == F.col("of_slot")))
        .withColumn("start", F.col("slot_start") + F.col("served") - F.col("size"))
    )
    # Pass e of a document runs from e * source_size + start; the budget ends at the target.
    words = F.round("target").cast("long")
    taken = sum(
        (F.least(F.greatest(words - F.col("source_size") * e - F.col("start"), F.lit(0)), F.col("size")) for e in range(max_repeats)),
        F.lit(0).cast("long"),
    )
    return queued.select(
        "id",
        "text_hash",
        "source",
        "size",
        "source_size",
        "target",
        taken.alias("taken"),
        F.when(F.col("target") > 0, (F.col("start") + F.col("size")) / F.col("target")).alias("finish_time"),
    )


def mixed_rows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", max_repeats: int = 3) -> DataFrame:
    """``docs`` as the mix reads them: each row as often as :func:`mix` takes it, to the nearest whole document.

    Columns stay as they are. Rows without an id take part like all others. Rows
    that share both id and text are taken equally often.
    """
    takes = (
        mix(docs, id_col, text_col, source_col, max_repeats)
        .where(F.col("taken") > 0)
        .groupBy(F.col("id").alias("taken_id"), "text_hash")
        .agg(F.max(F.round(F.col("taken") / F.col("size")).cast("int")).alias("passes"))
        .where(F.col("passes") > 0)
    )
    rows = as_rows(docs, id_col, text_col).select("key", F.xxhash64("said").alias("said_hash"), "row")
    copies = rows.join(takes, F.col("key").eqNullSafe(F.col("taken_id")) & (F.col("said_hash") == F.col("text_hash")))
    return copies.select("row", F.explode(F.sequence(F.lit(1), F.col("passes")))).select("row.*")
