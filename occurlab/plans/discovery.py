"""Jobs that look for what nobody listed beforehand: accident hot spots, events filed twice, conditions
that occur together, rules that tell event types apart, and topics of the cause texts.

Each is a function of ``(spark, data_dir)`` over the distinct events or rows of the master table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occurlab.operators.density import area_summary, dense_areas
from occurlab.operators.itemsets import frequent_sets
from occurlab.operators.linkage import likely_copies
from occurlab.operators.ranking import stratified_split
from occurlab.operators.textmine import document_tokens
from occurlab.operators.topics import learn_topics
from occurlab.operators.tree import grow_tree
from occurlab.plans.analysis import KEY
from occurlab.plans.master import master_rows, master_table
from occurlab.plans.models import (CLASSIFIER_FEATURES, CLASSIFIER_TARGET, SPLIT_SEED, TEST_SHARE,
                                   classifier_rows)
from occurlab.plans.text_jobs import master_documents
from occurlab.session import materialize, new_run_folder
from occurlab.sources.csv_io import write_csv
from occurlab.sources.raw import read_table

CONDITIONS = ("light_cond", "damage", "acft_make", "ev_type", "ev_highest_injury")


def distinct_events(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Every event of the master table once, however many narratives it has."""
    return master_rows(spark, data_dir).select("ev_id", *columns).dropDuplicates(["ev_id"])


def accident_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas with at least five events within ten kilometres, with the events that belong to each.
    Writes the events, and a summary with each hot spot's centre and size."""
    events = materialize(distinct_events(spark, data_dir, "latitude", "longitude"))
    members = materialize(dense_areas(events, "ev_id", "latitude", "longitude", 10.0, 5))
    out = new_run_folder(spark, "hot_spots")
    write_csv(members, f"{out}/events")
    write_csv(area_summary(members, events), f"{out}/summary")
    return members


def refiled_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of events of one date that agree so closely on time, place and aircraft that they are
    probably one accident filed under two keys."""
    facts = {"time": ["ev_time"], "place": ["ev_city", "ev_country"], "aircraft": ["acft_make", "acft_model"]}
    columns = [c for cols in facts.values() for c in cols]
    return likely_copies(distinct_events(spark, data_dir, "ev_date", *columns), "ev_id", "ev_date", facts)


def condition_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conditions, aircraft makes and cause words that at least a twentieth of all events share."""
    events = distinct_events(spark, data_dir, *CONDITIONS)
    named = F.array_compact(F.array(*[F.concat(F.lit(f"{c}="), F.col(c)) for c in CONDITIONS]))
    words = document_tokens(master_table(spark, data_dir), "narr_cause", read_table(spark, data_dir, "stop_terms"),
                            keep=["ev_id"])
    causes = words.select("ev_id", F.explode("words").alias("word")).groupBy("ev_id").agg(
        F.collect_set(F.concat(F.lit("cause="), "word")).alias("causes"))
    baskets = events.select("ev_id", named.alias("named")).join(causes, "ev_id", "left").select(
        F.concat("named", F.coalesce("causes", F.array().cast("array<string>"))).alias("items"))
    return frequent_sets(baskets, "items", 5)


def event_type_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """A decision tree that tells event types apart by light, damage, make and country, with its hits on
    the held-out rows. Writes the tree, and the actual and predicted type of every test row."""
    rows = materialize(stratified_split(classifier_rows(master_rows(spark, data_dir)), CLASSIFIER_TARGET,
                                        KEY, TEST_SHARE, SPLIT_SEED))
    nodes, leaf = grow_tree(rows, CLASSIFIER_FEATURES, CLASSIFIER_TARGET)
    nodes = materialize(nodes)
    out = new_run_folder(spark, "event_type_tree")
    write_csv(nodes.coalesce(1), f"{out}/tree")
    predicted = rows.where(F.col("split") == "test").withColumn("node", leaf).join(
        nodes.select("node", "predicted"), "node", "left")
    write_csv(predicted.select(*KEY, F.col(CLASSIFIER_TARGET).alias("actual"), "predicted"), f"{out}/test_rows")
    return nodes


def cause_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten topics of the cause texts, each a weighted list of words that tend to occur together (also
    written as CSV)."""
    topics = materialize(learn_topics(master_documents(spark, data_dir), "words", KEY, 10))
    write_csv(topics.coalesce(1), f"{new_run_folder(spark, 'cause_topics')}/topics")
    return topics
