"""The whole project in one run: build the master table, run every published analysis on it and
write each result as a CSV table with a header."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from occurlab.plans import analysis, master, models, text_jobs
from occurlab.session import new_run_folder
from occurlab.sources.csv_io import read_csv, write_csv

PUBLISHED = {
    "build_master": master.build_master_job,
    "describe_numeric": analysis.describe_numeric,
    "summary_by_country": analysis.summary_by_country,
    "summary_by_event_type": analysis.summary_by_event_type,
    "summary_by_make_model": analysis.summary_by_make_model,
    "kruskal_screening": analysis.kruskal_screening,
    "injury_regression_fit": analysis.injury_regression_fit,
    "injury_regression_metrics": analysis.injury_regression_metrics,
    "injury_regression_predictions": analysis.injury_regression_predictions,
    "knn_report": models.knn_report,
    "knn_prediction_sample": models.knn_prediction_sample,
    "kmeans_position": models.kmeans_position,
    "monthly_trend_fit": analysis.monthly_trend_fit,
    "monthly_forecast": analysis.monthly_forecast,
    "top_unigrams": text_jobs.top_unigrams,
    "top_bigrams": text_jobs.top_bigrams,
}


def publish_analyses(spark: SparkSession, data_dir: str, analyses: dict = PUBLISHED) -> DataFrame:
    """Run and write every analysis; returns ``(result, rows)`` with the rows read back from each
    written table. One that fails is logged and has null rows; the others still run."""
    out, written = new_run_folder(spark, "published"), []
    for name, run in analyses.items():
        try:
            result = run(spark, data_dir)
            path = write_csv(result, f"{out}/{name}")
            written.append((name, read_csv(spark, path, result.schema).count()))
        except Exception:  # whatever stops one analysis must not stop the rest
            logging.getLogger(__name__).exception("analysis %s failed", name)
            written.append((name, None))
    return spark.createDataFrame(written, "result string, rows bigint")
