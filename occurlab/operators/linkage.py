"""Records probably filed twice: pairs that agree on more than chance explains, matched one to one.

Only records of one block (such as a date) are compared. A fact on which two records agree scores
log2(records / records with that value), so agreement on something rare says more. A pair counts if
its score is above log2(all pairs within blocks), which chance rarely reaches.

Pairs are found by joins on the values they share, once for each combination of facts. Only records
whose own values score enough take part in such a join; since frequent values score little, groups of
records that agree on them never meet, and the joined groups stay small.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import combinations
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from occurlab.session import materialize


def plain_text(col: str) -> Column:
    """Upper case without outer white space, and one space for each run of it."""
    return F.upper(F.trim(F.regexp_replace(F.col(col).cast("string"), r"\s+", " ")))


def likely_copies(records: DataFrame, key: str, block: str, facts: Mapping[str, Sequence[str]]) -> DataFrame:
    """``(key, other_<key>, score)``: pairs taken from the highest score down, each record at most once
    (equal scores: smaller keys first). ``facts`` names each fact's columns; a null in any of them is
    agreement with nothing, and so is a null block."""
    names = list(facts)
    values = {f: F.when(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]),
                        F.to_json(F.array(*[plain_text(c) for c in cols]))) for f, cols in facts.items()}
    slim = materialize(records.select(F.col(key).alias("a"), F.col(block).alias("block"),
                                      *[v.alias(f) for f, v in values.items()]))
    sizes = slim.where(F.col("block").isNotNull()).groupBy("block").agg(F.count(F.lit(1)).alias("n"))
    pairs = sizes.agg(F.sum(F.col("n") * (F.col("n") - 1) / 2)).first()[0] or 0
    schema = f"{key} string, other_{key} string, score double"
    if not pairs:
        return records.sparkSession.createDataFrame([], schema)
    total = slim.count()
    scored = slim.where(F.col("block").isNotNull())
    for f in names:
        weights = slim.where(F.col(f).isNotNull()).groupBy(f).agg(
            (F.log2(F.lit(float(total)) / F.count(F.lit(1)))).alias(f"w_{f}"))
        scored = scored.join(weights, f, "left")
    scored = materialize(scored)

    found = []
    for size in range(1, len(names) + 1):
        for shared in combinations(names, size):
            score = reduce(lambda a, b: a + b, [F.col(f"w_{f}") for f in shared])
            side = scored.withColumn("score", score).where(F.col("score") > log2(pairs))
            others = [f for f in names if f not in shared]
            left = side.select("a", "block", "score", *names)
            right = side.select(F.col("a").alias("b"), "block", *shared, *[F.col(f).alias(f"b_{f}") for f in others])
            pair = left.join(right, ["block", *shared]).where("a < b")
            for f in others:  # pairs that share more are found with all that they share
                pair = pair.where(~F.coalesce(F.col(f) == F.col(f"b_{f}"), F.lit(False)))
            found.append(pair.select("a", "b", "score"))
    taken = one_to_one(reduce(DataFrame.union, found))
    return taken.toDF(key, f"other_{key}", "score")


def one_to_one(pairs: DataFrame, digits: int = 9) -> DataFrame:
    """Of the pairs ``(a, b, score)``, those taken by going from the highest score down and skipping
    pairs with a member already taken.

    A pair that is the best of both its members is taken whatever comes later, so each round takes all
    of these at once and drops the pairs they exclude."""
    rest, taken = materialize(pairs), []
    while not rest.isEmpty():
        order = F.struct((-F.round("score", digits)).alias("s"), "a", "b")
        members = rest.select(F.explode(F.array("a", "b")).alias("member"), order.alias("pair"))
        best = members.groupBy("member").agg(F.min("pair").alias("pair"))
        mutual = best.groupBy("pair").agg(F.count(F.lit(1)).alias("n")).where("n = 2")
        chosen = materialize(rest.join(mutual.select("pair.a", "pair.b"), ["a", "b"], "left_semi"))
        taken.append(chosen)
        gone = chosen.select(F.explode(F.array("a", "b")).alias("member"))
        rest = materialize(rest.join(gone, F.col("a") == F.col("member"), "left_anti")
                           .join(gone, F.col("b") == F.col("member"), "left_anti"))
    return reduce(DataFrame.union, taken) if taken else rest
