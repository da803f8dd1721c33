"""Mix documents of several sources to target weights by weighted fair queueing.

Every source's documents stand in a shuffled queue. A document's virtual finish
time is the number of its source's words up to its end, divided by the source's
target; a source that is to give more than it has starts its queue again. All
documents are then sorted by finish time, whatever their source, and taken until
the budget of the whole mix is spent. This keeps all sources at their shares all
along, and leaves each within about a document of its target.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import isqrt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kwaal.llm.shared import written

WORD = "[^\\x20\\x09-\\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
BUDGET_SHARE = 1.5
MAX_REPEATS = 2
# A queue is summed up in runs of at most about this many rows, so that no task
# holds a whole queue and runs stay alike as the corpus grows.
RUN_ROWS = 1 << 14


def _queue(source: Column) -> Column:
    """The source as a key that is never null, so that joins and windows share one shuffle."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def word_count(text: Column) -> Column:
    """Number of words, by ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[float], budget_share: float, max_repeats: float
) -> DataFrame:
    """Target of every source from its ``source_size``: columns ``source``, ``source_size``, ``target``.

    Sources in code-point order, null last, take the weights in turn and share
    ``budget_share`` of all words by weight. A target stops at ``max_repeats``
    times the source's size; the excess goes to the others by weight.
    """
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("place"), F.lit(len(weights))) + 1).cast("int"))
    placed = sizes.withColumn(
        "place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ).withColumn("weight", weight)
    # Sources in the order in which a rising water level fills them.
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), "place")
    before, everyone = filling.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    full = F.coalesce(F.sum("source_size").over(before), F.lit(0)) * max_repeats
    open_weight = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = (F.sum("source_size").over(everyone) * budget_share - full) / open_weight
    cap = F.col("source_size") * max_repeats
    # The right level is the first one that leaves its source unfilled, which is also the highest.
    levels = placed.withColumn("level", F.when(level * F.col("weight") <= cap, level))
    return levels.withColumn("level", F.max("level").over(everyone)).select(
        "source",
        "source_size",
        F.coalesce(F.least(cap.cast("double"), F.col("level") * F.col("weight")), cap.cast("double")).alias("target"),
    )


def _run(key: Column, runs: int) -> Column:
    """Runs are ranges of the key, so that the order is the same for any number of them."""
    return F.least(F.floor((key / 2.0**64 + 0.5) * runs), F.lit(runs - 1))


def _with_ends(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """``rows`` (``queue``, ``run``, ``key``, ``size``) with the words of their queue up to their end."""
    queue = (
        Window.partitionBy("queue", "run")
        .orderBy("key", "size")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return rows.join(runs, ["queue", "run"]).withColumn("end", F.col("before_run") + F.sum("size").over(queue))


def _finish(copy: Column | int) -> Column:
    """Virtual time at which a copy ends: the first copy is 0, the next one a whole queue later."""
    return F.try_divide(F.col("end") + copy * F.col("source_size"), "target")


class Cut(NamedTuple):
    """The last copy that the budget reaches, and how many of its words fit in."""

    time: float
    key: int
    queue: str
    words: int

    def words_taken(self, copy: Column | int) -> Column:
        """Words that the mix takes from a copy of each row."""
        place = F.struct(_finish(copy).alias("time"), "key", "queue")
        last = F.struct(F.lit(self.time).alias("time"), F.lit(self.key).alias("key"), F.lit(self.queue).alias("queue"))
        return F.when(place < last, F.col("size")).when(place == last, F.lit(self.words)).otherwise(0).cast("long")


def _find_cut(ended: DataFrame, budget: int, max_repeats: int, rows: int) -> Cut:
    """Sort all copies by finish time and sum up their words until ``budget`` is spent."""
    copies = (
        ended.where("size > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
        .select(_finish(F.col("copy")).alias("time"), "key", "queue", "size")
    )
    order = ["time", "key", "queue"]
    # Pieces are ranges of the sorted order, numbered as they are written. Both their number and
    # their size grow with the root of the rows: 100 billion documents make 20,000 pieces.
    pieces = 1 + isqrt(rows) // 16
    ranged = copies.repartitionByRange(pieces, *order).withColumn("piece", F.spark_partition_id())
    ranged = written(ranged, "finish_times")
    up_to = Window.orderBy("piece").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pieces_summed = ranged.groupBy("piece").agg(F.sum("size").alias("words")).withColumn("total", F.sum("words").over(up_to))
    piece = pieces_summed.where(F.col("total") >= budget).orderBy("piece").first()
    left = budget - (piece["total"] - piece["words"])
    within = Window.partitionBy("piece").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = ranged.where(F.col("piece") == piece["piece"]).withColumn("total", F.sum("size").over(within))
    last = summed.where(F.col("total") >= left).orderBy(*order).first()
    return Cut(last["time"], last["key"], last["queue"], left - (last["total"] - last["size"]))


def mix_sources(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: Sequence[float] = WEIGHTS,
    budget_share: float = BUDGET_SHARE,
    max_repeats: int = MAX_REPEATS,
    keep: Sequence[str] = ("*",),
) -> DataFrame:
    """How much of every document the mix takes.

    Returns a row for every input row: ``doc`` (its columns ``keep`` as a struct),
    ``size`` (words), ``source_size``, ``target``, ``taken`` (words the mix
    takes, repeats counted), ``copies`` (the words taken from each copy) and
    ``finishes``, the virtual times at which the copies end. The mix has
    ``budget_share`` times the words of all documents, to the word: the last
    copy is taken in part.

    The shuffle goes by a hash of the id and text, so reruns agree. Null ids,
    texts and sources are ordinary values; a source without words has target 0.
    """
    key, size = F.xxhash64(id_column, text_column), word_count(F.col(text_column))
    queue = _queue(F.col(source_column)).alias("queue")
    # Queues are ordered and cut on these few numbers; the texts join in afterwards.
    sized = written(
        documents.select(F.col(source_column).alias("source"), queue, key.alias("key"), size.alias("size")), "document_sizes"
    )
    rows, words = sized.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    n_runs = 1 + rows // RUN_ROWS
    sized = sized.withColumn("run", _run(F.col("key"), n_runs))
    loads = written(sized.groupBy("source", "queue", "run").agg(F.sum("size").alias("words")), "source_runs")
    targets = source_targets(
        loads.groupBy("source").agg(F.sum("words").alias("source_size")), weights, budget_share, max_repeats
    )
    earlier = Window.partitionBy("queue").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    before = loads.select("queue", "run", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before_run"))
    targets = targets.select(_queue(F.col("source")).alias("queue"), "source_size", "target")
    runs = written(before.join(targets, "queue"), "queue_runs")

    budget = int(min(budget_share, max_repeats) * words)
    cut = Cut(0.0, 0, "", 0)
    if budget:
        cut = _find_cut(_with_ends(sized, runs), budget, max_repeats, rows)
    queued = documents.select(
        F.struct(*keep).alias("doc"), queue, key.alias("key"), size.alias("size"), _run(key, n_runs).alias("run")
    )
    ended = _with_ends(queued, runs)
    copies = F.array(*(F.when(F.col("size") > 0, cut.words_taken(i)).otherwise(0) for i in range(max_repeats)))
    return ended.select(
        "doc",
        "size",
        "source_size",
        "target",
        F.aggregate(copies, F.lit(0).cast("long"), lambda total, n: total + n).alias("taken"),
        copies.alias("copies"),
        F.array(*map(_finish, range(max_repeats))).alias("finishes"),
    )


def taken_documents(documents: DataFrame, text_column: str = "text", **settings) -> DataFrame:
    """The mix itself: a row for every copy taken, in the order of virtual finish times.

    Has the columns of ``documents``; the text of the very last copy ends with
    the last word that the budget allows. ``settings`` are those of
    ``mix_sources``. Documents without words are not taken.
    """
    mixed = mix_sources(documents, text_column=text_column, **settings).where("taken > 0")
    copies = mixed.select("doc", "size", F.explode(F.arrays_zip("copies", "finishes")).alias("copy")).where("copy.copies > 0")
    words = F.col("copy.copies").cast("int")
    text = F.col("doc").getField(text_column)
    # Cut behind the last word taken; all copies but one are whole.
    cut = F.when(words == F.col("size"), text).otherwise(
        F.array_join(F.slice(F.regexp_extract_all(text, F.lit("[\\x20\\x09-\\x0D]*" + WORD), F.lit(0)), F.lit(1), words), "")
    )
    ordered = copies.withColumn("cut", cut).orderBy("copy.finishes", F.xxhash64(text))
    return ordered.select(*(F.col("cut").alias(c) if c == text_column else F.col("doc").getField(c).alias(c) for c in documents.columns))


def source_mix_report(documents: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``size``, its source's ``source_size`` and ``target``, and ``taken``."""
    return mix_sources(documents, keep=["doc_id"]).select("doc.doc_id", "size", "source_size", "target", "taken")
