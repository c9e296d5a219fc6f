"""Mix a corpus from its sources in chosen proportions.

Weighted fair queueing. Every source is a queue of its documents in shuffled
order and has a target, the number of words the mix should take from it. A
document's virtual finish time is the number of words its queue has served up to
and including it, divided by the target. The mix reads all queues in one global
order of finish times and stops when it has read as many words as the targets add
up to, so every prefix of it is close to the wanted proportions. That is at virtual
time 1, when a queue has served its target; the document it is serving then counts
with the words served so far. A queue that ends early starts again, up to
``max_passes`` times.

Only built-in DataFrame functions are used. Running totals never put a source, or
the global order, in one task: rows are split over ranges of their place in the
order, ranges are summed first, and each row then adds up within its range only.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcube.llm.columns import own_columns
from reelcube.sources.storage import run_dir, write_parquet

WORD = r"[^\x20\x09-\x0D]+"
SEED = 17


def word_count() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), max_passes: int = 3) -> DataFrame:
    """Target words per source, from rows ``(source, source_size)``.

    Sources in code-point order, null last, get ``weights`` in turn and share the
    words of all sources by weight. No target exceeds ``max_passes`` times its
    source; what a full source can't take is shared by weight among the others.
    ``budget`` is the words of all sources. There is one input row per source, so the
    ordered windows here are small.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("turn") + 1)
    cap = F.col("source_size") * F.lit(float(max_passes))
    # In order of room per weight, full sources come first. ``level`` is what a unit of
    # weight gets if exactly the sources before this one are full.
    leveled = (
        sizes.withColumn("turn", (F.row_number().over(by_name) - 1) % len(weights))
        .withColumn("weight", weight)
        .withColumn("cap", cap)
        .withColumn("room", F.col("cap") / F.col("weight"))
        .withColumn("place", F.row_number().over(by_room))
        .withColumn("full_before", F.sum("cap").over(by_room.rowsBetween(Window.unboundedPreceding, 0)) - F.col("cap"))
        .withColumn("weight_left", F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("budget", F.sum("source_size").over(everything))
        .withColumn("level", (F.col("budget") - F.col("full_before")) / F.col("weight_left"))
    )
    settled = F.min(F.when(F.col("level") <= F.col("room"), F.struct("place", "level"))).over(everything)
    return leveled.withColumn("settled", settled).select(
        "source",
        "source_size",
        F.when(F.col("place") >= F.col("settled.place"), F.col("weight") * F.col("settled.level"))
        .otherwise(F.col("cap"))
        .alias("target"),
        "budget",
    )


def mixture(
    documents: DataFrame,
    weights: Sequence[float] = (1, 2, 3),
    max_passes: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """How many words of each document the mix takes, in reading order.

    Returns a row per row of ``documents``: doc_id, source, size (words), source_size,
    target, taken (words, passes added up) and finish_time (of its first pass; null in
    a source without words). Null text counts as empty, a null source is a source of
    its own, a null doc_id is an ordinary value. Rows that repeat an id stay
    separate rows; the order, and so the result, depends on ids and sizes only.
    """
    sized = documents.select(
        "doc_id",
        "source",
        word_count().alias("size"),
        F.xxhash64(F.lit(seed), "doc_id").alias("shuffle"),
        F.monotonically_increasing_id().alias("row"),
    )
    sized = write_parquet(sized, run_dir(documents.sparkSession, "mixture"))
    shares = _shares(sized, ("doc_id", "size"), weights, max_passes)
    return shares.select("doc_id", "source", "size", "source_size", "target", "taken", "finish_time").orderBy(
        "finish_time", "doc_id"
    )


def _queued(sized: DataFrame, bits: int, ties: Sequence[str], weights: Sequence[float], max_passes: int) -> DataFrame:
    """Every row with its source's size and target, and ``start``, the words its queue serves before it."""
    slotted = sized.withColumn("slot", F.shiftright("shuffle", 64 - bits))
    slots = slotted.groupBy("source", "slot").agg(F.sum("size").alias("slot_size"))
    targets = source_targets(slots.groupBy("source").agg(F.sum("slot_size").alias("source_size")), weights, max_passes)
    earlier = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, 0)
    offsets = slots.withColumn("slot_start", F.sum("slot_size").over(earlier) - F.col("slot_size"))
    offsets = offsets.alias("o").join(targets.alias("t"), F.col("o.source").eqNullSafe(F.col("t.source")))
    offsets = offsets.select("o.source", "o.slot", "slot_start", "source_size", "target", "budget")
    within = (
        Window.partitionBy("source", "slot")
        .orderBy("shuffle", *ties)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        slotted.withColumn("served", F.sum("size").over(within))
        .alias("d")
        .join(offsets.alias("o"), F.col("d.source").eqNullSafe(F.col("o.source")) & (F.col("d.slot") == F.col("o.slot")))
        .select("d.*", "source_size", "target", "budget", (F.col("slot_start") + F.col("served") - F.col("size")).alias("start"))
    )


def _pieces(max_passes: int) -> Column:
    """What a queue serves of a row up to virtual time 1, a piece for each pass.

    The document in service at that time gives another word, for the fraction of a word
    that its source's target still lacks.
    """
    pieces = []
    for number in range(max_passes):
        start = F.col("start") + F.lit(number) * F.col("source_size")
        words = F.least(F.greatest(F.floor("target") - start, F.lit(0)), F.col("size"))
        in_service = (words < F.col("size")) & (start <= F.floor("target")) & (start + words < F.col("target"))
        for served, length in ((words, words), (words + 1, in_service.cast("long"))):
            time = (start + served) / F.col("target")
            pieces.append(F.when(length > 0, F.struct(time.alias("time"), length.alias("words"))))
    return F.array_compact(F.array(*pieces))


def _shares(sized: DataFrame, ties: Sequence[str], weights: Sequence[float], max_passes: int) -> DataFrame:
    """What the mix takes of each stored row with source, size, shuffle and row; ``ties`` order equal shuffles."""
    # About as many ranges as rows in a range.
    bits = max(6, math.ceil(math.log2(sized.count() + 1) / 2))
    queued = _queued(sized, bits, ties, weights, max_passes)
    queued = write_parquet(queued, run_dir(sized.sparkSession, "mixture"))
    # Rows that the mix doesn't reach have no piece. They are dealt over ranges of their own.
    span = F.coalesce(F.floor(F.col("time") * 2**bits), -1 - F.shiftrightunsigned("shuffle", 64 - bits))
    pieces = queued.select("*", F.inline_outer(_pieces(max_passes))).withColumn("span", span)
    spans = pieces.groupBy("span").agg(F.coalesce(F.sum("words"), F.lit(0)).alias("span_words"))
    earlier = Window.orderBy("span").rowsBetween(Window.unboundedPreceding, 0)
    spans = spans.withColumn("span_start", F.sum("span_words").over(earlier) - F.col("span_words"))
    in_order = Window.partitionBy("span").orderBy("time", "shuffle", *ties).rowsBetween(Window.unboundedPreceding, 0)
    left = F.col("budget") - F.col("span_start") - (F.sum("words").over(in_order) - F.col("words"))
    taken = F.least(F.greatest(left, F.lit(0)), F.col("words"))
    read = pieces.join(spans, "span").withColumn("taken", taken)
    kept = [c for c in queued.columns if c not in ("slot", "budget")]
    shares = read.groupBy(*kept).agg(F.coalesce(F.sum("taken"), F.lit(0)).cast("long").alias("taken"))
    finish = F.when(F.col("target") > 0, (F.col("start") + F.col("size")) / F.col("target"))
    return shares.withColumn("finish_time", finish)


def mixed_corpus(documents: DataFrame, weights: Sequence[float] = (1, 2, 3), max_passes: int = 3) -> DataFrame:
    """The documents of the mix with all their columns, a row for each pass that takes it.

    ``mix_pass`` counts the passes of a document from 1 and ``mix_words`` is the number of
    its words; a column that has one of these names already stays as it is. Texts stay whole: the
    document at which a source's share ends is taken or left, whichever comes nearer to the target. Every row has a share of its own, also
    without a doc_id or with a repeated one.
    """
    # Rows without an id are shuffled by their text.
    shuffle = F.xxhash64(F.lit(SEED), "doc_id", F.when(F.col("doc_id").isNull(), F.col("text")))
    keyed = documents.withColumns({"__size": word_count(), "__shuffle": shuffle, "__row": F.monotonically_increasing_id()})
    keyed = write_parquet(keyed, run_dir(documents.sparkSession, "mixture"))
    sized = keyed.select("doc_id", "source", F.col("__size").alias("size"), F.col("__shuffle").alias("shuffle"), F.col("__row").alias("row"))
    shares = _shares(sized, ("doc_id", "size", "row"), weights, max_passes).where("size > 0")
    # The mix reads every queue from its start. All rows up to the last one read in the
    # latest pass are thus taken equally often, and those after it once less or as often.
    passes = F.floor(F.col("taken") / F.col("size") + 0.5).cast("int")
    last = F.max(F.struct(passes.alias("passes"), F.struct("shuffle", "doc_id", "size", "row").alias("place")))
    ends = shares.groupBy(F.col("source").alias("__source")).agg(last.alias("__last"), F.min(passes).alias("__fewest"))
    # With a stored row for each source, Spark knows that the texts needn't be moved to meet them.
    ends = write_parquet(ends, run_dir(documents.sparkSession, "mixture"))
    place = F.struct("__shuffle", "doc_id", "__size", "__row")
    passes = F.when(place <= F.col("__last.place"), F.col("__last.passes")).otherwise(F.col("__fewest"))
    queues = keyed.where("__size > 0").join(ends, F.col("source").eqNullSafe(F.col("__source")))
    taken = queues.where(passes > 0).withColumn("__pass", F.explode(F.sequence(F.lit(1), passes)))
    added = {"mix_pass": "__pass", "mix_words": "__size"}
    new = [F.col(held).alias(name) for name, held in added.items() if name not in documents.columns]
    return taken.select(*own_columns(documents), *new)
