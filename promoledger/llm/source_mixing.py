"""Mixing sources to target weights by weighted fair queueing.

Each source queues its documents in a fixed shuffled order, up to
``max_passes`` times over. A document's virtual finish time is the number of
words its source has queued up to and including it, divided by the source's
target. Taking documents in the order of that time fills every source in
proportion to its target; the mix ends when the word budget is spent.

Within a source, finish times follow the shuffled order. So what the mix takes
from a source in one pass is everything up to one document, and the outcome is
a small table of these last documents. It is applied to the documents
without moving their texts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promoledger.session import broadcast_if_small, materialize

WEIGHTS = (5, 2, 1)
MAX_PASSES = 3
#: Virtual time is cut into this many slots per unit; only the slot in which the budget ends is sorted.
TIME_SLOTS = 1 << 15
#: Each source's shuffled order is cut into 2^12 ranges, which are summed up separately.
RANGE_SHIFT = 52
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """Share the total of ``source_size`` out by weight, no source above ``max_passes`` times its size.

    ``sizes`` has one row per source (``source``, ``source_size``). Sources in
    code point order, null last, get the weights in turn. What a full source
    leaves goes to the others by weight: all of them are filled to one common
    level (words per weight), which is the first at which no further source
    is full.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy("full_at", "source_no")
    above = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    below = by_level.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    limit = F.col("source_size") * float(max_passes)
    left = F.col("total") - F.coalesce(F.sum(limit).over(below), F.lit(0.0))
    return (
        sizes.withColumn("source_no", F.row_number().over(by_name))
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_no") - 1) % len(weights) + 1))
        .withColumn("full_at", limit / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("level", left / F.sum("weight").over(above))
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "source_no", "level"))).over(everything)["level"])
        .select("source", "source_no", "source_size", "total", F.least(limit, F.col("level") * F.col("weight")).alias("target"))
    )


def _queued(docs: DataFrame, seed: int) -> DataFrame:
    """Each document's source, size and place in the shuffled order."""
    return docs.select(
        "source",
        F.col("doc_id").cast("long").alias("doc_id"),
        word_count(F.col("text")).alias("size"),
        F.xxhash64(F.lit(seed), F.col("doc_id").cast("long")).alias("place"),
    )


def _position(size: Column) -> Column:
    return F.struct("place", F.coalesce("doc_id", F.lit(-1)).alias("doc_id"), size.alias("size"))


def _last_taken(queued: DataFrame, targets: DataFrame, max_passes: int) -> DataFrame:
    """Per source, ``cuts``: for every pass, the last position that the mix takes (null: none)."""
    span = F.shiftright("place", RANGE_SHIFT)
    rows = queued.join(targets, queued["source"].eqNullSafe(targets["source"])).where("size > 0").select(
        "source_no", "source_size", "total", "target", "doc_id", "size", "place", span.alias("span")
    )
    spans = rows.groupBy("source_no", "span").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source_no").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select("source_no", "span", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("source_no", "span").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    times = F.transform(
        F.sequence(F.lit(0), F.lit(max_passes - 1)),
        lambda p: F.struct(p.alias("pass"), ((p * F.col("source_size") + F.col("words")) / F.col("target")).alias("time")),
    )
    passes = materialize(
        rows.join(spans, ["source_no", "span"])
        .withColumn("words", F.col("before") + F.sum("size").over(inside))
        .select("source_no", "total", "doc_id", "size", "place", F.inline(times))
        .withColumn("slot", F.floor(F.least("time", F.lit(2.0)) * TIME_SLOTS))
    )
    # The slot in which the budget ends; earlier slots are taken whole.
    in_time = Window.orderBy("slot")
    slots = passes.groupBy("slot").agg(F.sum("size").alias("words"), F.first("total").alias("total"))
    slots = slots.withColumn("until", F.sum("words").over(in_time))
    end = slots.where("until > total").orderBy("slot").select("slot", (F.col("total") - F.col("until") + F.col("words")).alias("left")).first()
    if end is None:
        taken = passes
    else:
        order = Window.partitionBy("slot").orderBy("time", "source_no", "place", "doc_id", "size", "pass")
        last = passes.where(F.col("slot") == end["slot"])
        last = last.withColumn("until", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        taken = passes.where(F.col("slot") < end["slot"]).unionByName(last.where(F.col("until") <= end["left"]).drop("until"))
    cuts = taken.groupBy("source_no", "pass").agg(F.max(_position(F.col("size"))).alias("cut"))
    return cuts.groupBy("source_no").agg(F.collect_list("cut").alias("cuts"))


def _with_passes(docs: DataFrame, weights: Sequence[float], max_passes: int, seed: int) -> DataFrame:
    """``docs`` as ``doc``, with ``size``, ``source_size``, ``target`` and ``passes``, the times it is taken."""
    queued = materialize(_queued(docs, seed))
    sizes = queued.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = broadcast_if_small(materialize(source_targets(sizes, weights, max_passes)), BROADCAST_SOURCES)
    cuts = _last_taken(queued, targets, max_passes)
    plan = materialize(targets.join(cuts, "source_no", "left").select(F.col("source").alias("of"), "source_size", "target", "cuts"))
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
        "source",
        F.col("doc_id").cast("long").alias("doc_id"),
        word_count(F.col("text")).alias("size"),
        F.xxhash64(F.lit(seed), F.col("doc_id").cast("long")).alias("place"),
    )
    rows = rows.join(broadcast_if_small(plan, BROADCAST_SOURCES), F.col("source").eqNullSafe(F.col("of")))
    times = F.size(F.filter(F.coalesce("cuts", F.array()), lambda cut: _position(F.col("size")) <= cut))
    return rows.select("doc", "size", "source_size", "target", F.when(F.col("size") > 0, times).otherwise(0).alias("passes"))


def mix_sizes(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_passes: int = MAX_PASSES, seed: int = 7) -> DataFrame:
    """What the mix takes: ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken``, one row per document.

    ``docs`` has ``doc_id``, ``source`` and ``text``; other columns are
    ignored. Sizes count words. ``taken`` is the document's size times the
    passes in which it is taken. Null sources form one source of their own;
    documents without words take 0. Equal rows are taken alike. The same rows
    and ``seed`` give the same mix. An empty table gives an empty result.
    """
    return _with_passes(docs.select("doc_id", "source", "text"), weights, max_passes, seed).select(
        "doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("passes")).alias("taken")
    )


def mix_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_passes: int = MAX_PASSES, seed: int = 7) -> DataFrame:
    """The mixed documents with their own columns, each repeated as often as the mix takes it.

    Documents without words are left out. See :func:`mix_sizes` for the rest.
    """
    mixed = _with_passes(docs, weights, max_passes, seed)
    return mixed.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("passes")))).select("doc.*")
