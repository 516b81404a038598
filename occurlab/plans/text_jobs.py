"""Narrative text jobs as ``(spark, data_dir)`` functions: the cleaning steps over the raw
narratives, and term counts over the master table's narratives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from occurlab.functions import text as X
from occurlab.operators import textmine as TM
from occurlab.plans.analysis import KEY
from occurlab.plans.master import derived_once, master_table
from occurlab.session import materialize, new_run_folder
from occurlab.sources.csv_io import write_csv
from occurlab.sources.raw import read_table


def fold_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each narrative folded to lower-case ASCII ('missing' for null)."""
    return read_table(spark, data_dir, "narratives").select(
        "row_id", X.fold("narr_cause").alias("folded"))


def strip_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folded narratives without edit notes, dissent lines and stock causal phrases."""
    return read_table(spark, data_dir, "narratives").select(
        "row_id", X.strip_boilerplate(X.fold("narr_cause")).alias("stripped"))


def clean_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully cleaned narratives: letters, digits and single spaces."""
    return read_table(spark, data_dir, "narratives").select(
        "row_id", X.normalise("narr_cause").alias("clean"))


def narrative_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept words of every narrative line with their positions."""
    docs = TM.document_tokens(read_table(spark, data_dir, "narratives"), "narr_cause",
                              read_table(spark, data_dir, "stop_terms"), keep=["row_id"])
    return TM.token_rows(docs, ["row_id"])


def master_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenised narratives of the master rows (one document per row), written once and read by every
    count of terms."""
    return derived_once(spark, data_dir, "documents", lambda: materialize(TM.document_tokens(
        master_table(spark, data_dir), "narr_cause", read_table(spark, data_dir, "stop_terms"),
        keep=[*KEY, "ev_type"])), also=("stop_terms",))


def top_unigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 200 most frequent cause words (also written as CSV)."""
    top = materialize(TM.top_unigrams(master_documents(spark, data_dir), 200))
    write_csv(top.coalesce(1), f"{new_run_folder(spark, 'terms')}/top_unigrams")
    return top


def top_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 200 most frequent word pairs in at least three documents (also written as CSV)."""
    top = materialize(TM.top_bigrams(master_documents(spark, data_dir), 3, 200))
    write_csv(top.coalesce(1), f"{new_run_folder(spark, 'terms')}/top_bigrams")
    return top


def term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-cloud weights of the top words and the top pairs."""
    return TM.term_weights(master_documents(spark, data_dir), 200, 3)


def top_terms_by_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent cause words per event type."""
    return TM.top_terms_by_group(master_documents(spark, data_dir), "ev_type", 20)


def approx_top_unigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top cause words from a frequent-items sketch."""
    return TM.approx_top_unigrams(master_documents(spark, data_dir), 200)
