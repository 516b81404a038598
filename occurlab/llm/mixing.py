"""Interleave sources by target weights, so that any stretch of the order is mixed as intended.

Each source's documents form blocks, and blocks fill the slots of the order one by one. If all sources
advanced evenly, by their weights and each until it runs out, a block would begin and end at certain
moments: the slot in which it begins is its release time, the one in which it ends its deadline. The
released block with the earliest deadline goes first. At every point of the order each source is then
less than one block away from its share.

That rule looks at one slot after the other, so it runs on segments of the order, many at a time. A
first deal of blocks into segments can be a little off where two segments meet; a second round, with
segments that lie across those borders, puts that right. All of it is column expressions in the JVM.

Documents are numbered in a random but repeatable order; numbers and places come from range sorts, so a
source of any size is spread over tasks. Every document gets a place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from occurlab.llm.common import free_name, read_table
from occurlab.operators.ranking import running_total_below
from occurlab.session import materialize

BLOCK_DOCS = 8
SEGMENT_BLOCKS = 256
WHOLE = 2 ** 50  # weights are whole parts of this


def target_weight(parts: dict | None) -> Column:
    """The weight of a row (source, count): that of ``parts``, 1 where one is missing; without
    ``parts`` the square root of the source's documents."""
    if parts is None:
        return F.sqrt("count")
    return F.coalesce(*[F.when(F.col("source").eqNullSafe(F.lit(source)), F.lit(float(weight)))
                        for source, weight in parts.items()], F.lit(1.0))


def with_windows(blocks: DataFrame, sources: DataFrame) -> DataFrame:
    """``blocks`` (name, own_block) with the moments ``begins`` and ``ends`` of even progress, in slots.

    ``sources`` has each name's ``part`` of ``WHOLE`` and its number of ``blocks``. A source is done at
    the time blocks / part. Until any time u, the sources done by then have filled their own blocks, and
    the others u times their parts; both sums are running totals over the times at which sources end."""
    total = sources.agg(F.sum("part")).first()[0] or 1
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    share = F.col("part") / total
    edges = blocks.join(sources.select("name", share.alias("share")), "name").select(
        "name", "own_block", F.inline(F.array(*[
            F.struct(F.lit(edge).alias("edge"), ((F.col("own_block") + edge) / F.col("share")).alias("time"))
            for edge in (0, 1)])))
    marks = edges.select("name", "own_block", "edge", "time", none.alias("part"), none.alias("blocks")).unionByName(
        sources.select("name", (-one).alias("own_block"), F.lit(0).alias("edge"),
                       (F.col("blocks") / share).alias("time"), "part", "blocks"))
    twice = marks.select("name", "own_block", "edge", "time", F.inline(F.array(
        F.struct(F.lit("part").alias("what"), F.col("part").alias("amount")),
        F.struct(F.lit("blocks").alias("what"), F.col("blocks").alias("amount")))))
    done = running_total_below(twice, ["what"], ["time", "name", "own_block", "edge"], weight="amount", out="done")
    moment = (F.max("time") * (1 - F.max(F.when(F.col("what") == "part", F.col("done"))) / total)
              + F.max(F.when(F.col("what") == "blocks", F.col("done"))))
    moments = done.filter("own_block >= 0").groupBy("name", "own_block", "edge").agg(moment.alias("moment"))
    return moments.groupBy("name", "own_block").agg(
        F.max(F.when(F.col("edge") == 0, F.col("moment"))).alias("begins"),
        F.max(F.when(F.col("edge") == 1, F.col("moment"))).alias("ends"))


def earliest_deadline_first(placed: DataFrame, shift: int, segment: int = SEGMENT_BLOCKS) -> DataFrame:
    """``placed`` (place, deadline, release, name, own_block) with new places inside each segment; the
    borders of segments lie ``shift`` places before the multiples of their length."""
    job = F.struct("deadline", "release", "name", "own_block")
    number = F.floor((F.col("place") + shift) / segment)
    segments = placed.groupBy(number.alias("segment")).agg(
        F.sort_array(F.collect_list(job)).alias("open"), F.min("place").alias("first"))
    empty = F.filter("open", lambda j: F.lit(False))

    def next_slot(state: Column, slot: Column) -> Column:
        released = F.array_min(F.filter(state.open, lambda j: j.release <= slot))
        soonest = F.array_min(F.transform(state.open, lambda j: j.release))
        chosen = F.coalesce(released, F.array_min(F.filter(state.open, lambda j: j.release == soonest)))
        return F.struct(F.array_remove(state.open, chosen).alias("open"),
                        F.concat(state.done, F.array(chosen)).alias("done"))

    slots = F.sequence(F.col("first"), F.col("first") + F.size("open") - 1)
    order = F.aggregate(slots, F.struct(F.col("open"), empty.alias("done")), next_slot, lambda state: state.done)
    return segments.select("first", F.posexplode(order).alias("nth", "job")).select(
        (F.col("first") + F.col("nth")).alias("place"), "job.*")


def mix_order(docs: DataFrame, parts: dict | None = None, block_docs: int = BLOCK_DOCS) -> DataFrame:
    """``doc_id``, ``source`` and ``position`` of every row, plus ``block`` (its block's place in
    the order). ``parts`` maps sources to positive weights, 1 where one is missing; without it,
    targets follow the square root of each source's size. A null source is a source of its own.
    Positions rise without repeats; a source's last block may be short and leave a gap."""
    # Joins drop null keys, so each source also has a name that is never null.
    named = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    slim = docs.select("doc_id", "source", named.alias("name"), F.xxhash64("doc_id", F.lit(1)).alias("chance"))
    weights = materialize(slim.groupBy("source", "name").count().select(
        "name", target_weight(parts).alias("weight"), F.ceil(F.col("count") / block_docs).alias("blocks")))
    every = weights.agg(F.sum("weight")).first()[0] or 1.0
    sources = weights.select("name", "blocks", F.greatest(
        F.lit(1), F.round(F.col("weight") / every * WHOLE)).cast("long").alias("part"))
    numbered = materialize(
        running_total_below(slim, ["name"], ["chance", "doc_id"], out="nth")
        .select("doc_id", "source", "name", F.floor(F.col("nth") / block_docs).alias("own_block"),
                F.pmod("nth", F.lit(block_docs)).alias("inside")))
    windows = with_windows(numbered.filter("inside = 0").select("name", "own_block"), sources)
    # Sources take their first places at different points of their windows; otherwise those of equal
    # weight would all come at once. What rounding adds to a whole slot doesn't count.
    phase = F.pmod(F.xxhash64("name"), F.lit(2 ** 20)) / 2 ** 20
    jobs = windows.select(
        "name", "own_block", (F.col("begins") + (F.col("ends") - F.col("begins")) * phase).alias("wish"),
        F.floor(F.round("begins", 5)).alias("release"), F.ceil(F.round("ends", 5)).alias("deadline"))
    placed = running_total_below(jobs, [], ["wish", "name", "own_block"], out="place")
    for shift in (0, SEGMENT_BLOCKS // 2):
        placed = materialize(earliest_deadline_first(placed, shift))
    return (numbered.join(placed.select("name", "own_block", F.col("place").alias("block")), ["name", "own_block"])
            .select("doc_id", "source", (F.col("block") * block_docs + F.col("inside")).alias("position"), "block"))


def mixed_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in the mixed order."""
    return mix_order(read_table(spark, data_dir, "documents"))


def in_mixed_order(docs: DataFrame, parts: dict | None = None, block_docs: int = BLOCK_DOCS) -> DataFrame:
    """``docs`` sorted into the mixed order, with their place in it as ``position`` (a column of that
    name is replaced), as files don't keep the order of rows. Rows that share a ``doc_id`` share a
    position; rows without one come first, at 0."""
    docs, key = docs.drop("position"), free_name(docs, "position_id")
    order = materialize(mix_order(docs, parts, block_docs).groupBy(F.col("doc_id").alias(key))
                        .agg(F.min("position").alias("position")))
    return (docs.join(order, docs["doc_id"] == order[key], "left")
            .withColumn("position", F.coalesce("position", F.lit(0).cast("long")))
            .repartitionByRange("position").sortWithinPartitions("position").select(*docs.columns, "position"))
