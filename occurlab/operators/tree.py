"""A readable decision tree over categories, grown level by level.

Rows are first counted by their combination of features, label and split; all levels work on these
counts. A level is one aggregation: the weight of every label for every value of every feature in
every node, from which the best test of each node follows. Only the chosen tests reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from occurlab.session import materialize

TIE = 1e-9


def _leaf(tests: dict[int, tuple[str, str]], node: int = 1) -> Column:
    """The last node that a row reaches, as an expression over its features."""
    if node not in tests:
        return F.lit(node)
    feature, value = tests[node]
    return F.when(F.col(feature) == value, _leaf(tests, 2 * node)).otherwise(_leaf(tests, 2 * node + 1))


def _best_tests(counts: DataFrame, features: Sequence[str], label: str) -> dict[int, tuple[str, str]]:
    """For every node the test that lowers impurity most, if one does by more than ``TIE``."""
    long = counts.select("node", label, "weight", F.inline(F.array(*[
        F.struct(F.lit(i).alias("place"), F.col(f).alias("value")) for i, f in enumerate(features)])))
    whole = counts.groupBy("node", label).agg(F.sum("weight").alias("all"))
    passing = long.groupBy("node", "place", "value", label).agg(F.sum("weight").alias("part"))
    sizes = whole.groupBy("node").agg(F.sum("all").alias("w"), F.sum(F.col("all") * F.col("all")).alias("squares"))
    sums = passing.join(whole, ["node", label]).groupBy("node", "place", "value").agg(
        F.sum("part").alias("p"), F.sum(F.col("part") * F.col("part")).alias("pp"),
        F.sum(F.col("part") * F.col("all")).alias("pa")).join(sizes, "node")
    rest = F.col("w") - F.col("p")
    after = (F.col("pp") / F.col("p")
             + (F.col("squares") - 2 * F.col("pa") + F.col("pp")) / F.when(rest > TIE * F.col("w"), rest))
    gains = sums.withColumn("gain", after - F.col("squares") / F.col("w")).where(F.col("gain") > TIE)
    top = F.max("gain").over(Window.partitionBy("node"))
    best = gains.withColumn("top", top).where(F.col("gain") >= F.col("top") - TIE).groupBy("node").agg(
        F.min(F.struct("place", "value")).alias("test"))
    return {r.node: (features[r.test.place], r.test.value) for r in best.collect()}  # a row per node


def grow_tree(rows: DataFrame, features: Sequence[str], label: str, split: str = "split",
              depth: int = 5) -> tuple[DataFrame, Column]:
    """The tree learnt from the rows whose ``split`` is 'train', and the leaf of a row as a column of
    its features.

    Node 1 holds all rows; those that pass node i's test 'feature = value' go to node 2i, others to
    2i + 1. A row weighs 1 / (train rows of its label), so rare labels count fully. One row per node:
    its test (null for a leaf), train rows, the label of most weight, test rows, and those of them
    that have this label. Features and label must not be null.
    """
    counted = rows.groupBy(*features, label, split).agg(F.count(F.lit(1)).alias("n"))
    totals = rows.where(F.col(split) == "train").groupBy(label).agg(F.count(F.lit(1)).alias("_total"))
    work = materialize(counted.join(totals, label, "left").withColumn("weight", F.col("n") / F.col("_total")))
    train = work.where(F.col(split) == "train")
    tests: dict[int, tuple[str, str]] = {}
    for level in range(depth):
        newest = _best_tests(train.withColumn("node", _leaf(tests)).where(F.col("node") >= 2 ** level),
                             features, label)
        if not newest:
            break
        tests |= newest
    return _node_rows(work, tests, label, split, depth), _leaf(tests)


def _node_rows(work: DataFrame, tests: dict[int, tuple[str, str]], label: str, split: str, depth: int) -> DataFrame:
    """One row per node; every row counts in its leaf and in all nodes above."""
    above = F.transform(F.sequence(F.lit(0), F.lit(depth)), lambda i: F.floor(F.col("_leaf") / F.pow(F.lit(2), i)).cast("int"))
    counts = (work.withColumn("_leaf", _leaf(tests)).withColumn("node", F.explode(above))
              .where("node > 0").groupBy("node", F.col(label).alias("label")).agg(
                  F.sum(F.when(F.col(split) == "train", F.col("n")).otherwise(0)).alias("train"),
                  F.sum(F.when(F.col(split) == "test", F.col("n")).otherwise(0)).alias("test"),
                  F.sum(F.when(F.col(split) == "train", F.col("weight")).otherwise(0)).alias("weight")))
    most = F.max("weight").over(Window.partitionBy("node"))  # a row per node and label
    choice = counts.withColumn("most", most).groupBy("node").agg(
        F.min(F.when((F.col("weight") >= F.col("most") - TIE) & (F.col("train") > 0), F.col("label"))).alias("predicted"),
        F.sum("train").alias("train_rows"), F.sum("test").alias("test_rows"))
    right = counts.join(choice, "node").groupBy("node", "predicted", "train_rows", "test_rows").agg(
        F.sum(F.when(F.col("label") == F.col("predicted"), F.col("test")).otherwise(0)).alias("test_right"))
    chosen = work.sparkSession.createDataFrame(
        [(node, *test) for node, test in tests.items()], "node int, feature string, value string")
    return right.where("train_rows > 0").join(F.broadcast(chosen), "node", "left").select(
        "node", "feature", "value", "train_rows", "predicted", "test_rows", "test_right")
