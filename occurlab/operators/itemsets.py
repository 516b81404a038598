"""Sets of items that occur together in a large share of all baskets.

Sets grow by one item at a time, from those of the size before that are frequent and differ in their last
item only. To count them, every batch of baskets keeps a row of bits for each frequent item, one bit a
basket; the baskets that hold a whole set are the bits that all its items have. Baskets are therefore
packed once and never shuffled, and a task holds one batch and one chunk of sets however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from occurlab.session import materialize

CHUNK = 1024  # sets that a task counts at once


def _packed(baskets: DataFrame, names: list[str]) -> DataFrame:
    """``bits``: for each batch of baskets, a row of bits for every item of ``names``."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = batch.column(0)
            place = pc.index_in(pc.list_flatten(items), value_set=pa.array(names, items.type.value_type))
            basket = pc.list_parent_indices(items).filter(place.is_valid())
            held = np.zeros((len(names), len(items)), bool)
            held[place.drop_null().to_numpy(), basket.to_numpy()] = True
            yield pa.record_batch([pa.array([np.packbits(held, axis=1).tobytes()], pa.binary())], ["bits"])

    return baskets.mapInArrow(pack, "bits binary")


def _counted(sets: DataFrame, packed: DataFrame, items: int) -> DataFrame:
    """``sets`` (arrays of places, all of one size) with ``freq``, the baskets that hold all their items."""
    chunk = F.pmod(F.xxhash64("places"), F.lit(sets.count() // CHUNK + 1))
    chunks = sets.groupBy(chunk.alias("chunk")).agg(F.collect_list("places").alias("sets"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for bits, sets in zip(batch["bits"], batch["sets"]):
                held = np.frombuffer(bits, np.uint8).reshape(items, -1)
                places = np.stack(sets)
                both = held[places[:, 0]]
                for column in places.T[1:]:
                    both &= held[column]
                yield pd.DataFrame({"places": list(places), "freq": np.bitwise_count(both).sum(axis=1, dtype=np.int64)})

    return packed.crossJoin(chunks.select("sets")).mapInPandas(count, "places array<int>, freq bigint").groupBy(
        "places").agg(F.sum("freq").alias("freq"))


def frequent_sets(baskets: DataFrame, items: str = "items", least_percent: int = 5) -> DataFrame:
    """``(items, events, share, lift)``: every set of two or more items that at least ``least_percent``
    percent of the baskets have in full. ``items`` is an array without nulls or repeats in each basket;
    an empty one counts as a basket. ``lift`` is the share divided by what it would be if the items
    occurred independently."""
    baskets = materialize(baskets.select(F.col(items).alias("items")))
    spark, total = baskets.sparkSession, baskets.count()
    enough = F.col("freq") * 100 >= total * least_percent
    # No more than 100 / least_percent times the items of an average basket.
    single = {r.item: r.freq for r in baskets.select(F.explode("items").alias("item")).groupBy("item").agg(
        F.count(F.lit(1)).alias("freq")).where(enough).orderBy("item").collect()}
    names = list(single)
    if not names:
        return spark.createDataFrame([], "items array<string>, events bigint, share double, lift double")
    packed = materialize(_packed(baskets, names))
    last = spark.createDataFrame([([i],) for i in range(len(names))], "places array<int>")
    found = spark.createDataFrame([], "places array<int>, freq bigint")
    while not last.isEmpty():
        start, end = F.slice("places", 1, F.size("places") - 1), F.element_at("places", -1)
        ends = last.select(start.alias("start"), end.alias("end"))
        longer = materialize(ends.join(ends.withColumnRenamed("end", "next"), "start").where("end < next").select(
            F.concat("start", F.array("end", "next")).alias("places")))
        if longer.isEmpty():
            break
        last = materialize(_counted(longer, packed, len(names)).where(enough))
        found = found.unionByName(last)
    table = F.array(*[F.struct(F.lit(n).alias("item"), F.lit(c / total).alias("share")) for n, c in single.items()])
    held = F.transform("places", lambda i: table[i])
    chance = F.aggregate(held, F.lit(1.0), lambda product, one: product * one["share"])
    return found.select(F.transform(held, lambda one: one["item"]).alias("items"), F.col("freq").alias("events"),
                        (F.col("freq") / total).alias("share"), (F.col("freq") / total / chance).alias("lift"))
