"""Classification and clustering jobs over the master table, as ``(spark, data_dir)`` functions.

Classification predicts the event type from four category codes with five nearest neighbours
(exact search, see ``operators.classify``); clustering runs k-means on position, and on
position plus aircraft age.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occurlab.operators import classify as C
from occurlab.operators.cluster import kmeans, nearest_centre, within_cluster_squares
from occurlab.operators.ranking import encode, factorize, stratified_split
from occurlab.plans.analysis import KEY, completeness, with_aircraft_age
from occurlab.plans.master import derived_once, master_rows
from occurlab.session import materialize, new_run_folder
from occurlab.sources.csv_io import write_csv

CLASSIFIER_FEATURES = ("light_cond", "damage", "acft_make", "ev_country")
CLASSIFIER_TARGET = "ev_type"
NEIGHBOURS = 5
TEST_SHARE = 0.25
SPLIT_SEED = 42
UNKNOWN_LABEL = "DESCONOCIDO"
CODE_COLUMNS = tuple(f"{c}_code" for c in CLASSIFIER_FEATURES)

# Fixed position centres (latitude, longitude) for labelling rows by region, indexed 0..3.
POSITION_CENTRES = ((30.0, -120.0), (42.0, -95.0), (35.0, -80.0), (10.0, 20.0))


def classifier_rows(master: DataFrame) -> DataFrame:
    cols = [*CLASSIFIER_FEATURES, CLASSIFIER_TARGET]
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return master.where(cond).select(*KEY, *cols)


class ClassifierData:
    """Encoded, split classifier rows and their code dictionary for one master table."""

    def __init__(self, master: DataFrame):
        rows = classifier_rows(master)
        cols = [*CLASSIFIER_FEATURES, CLASSIFIER_TARGET]
        self.dictionary = materialize(factorize(rows, cols, KEY))
        encoded = encode(rows, self.dictionary, cols)
        self.rows = materialize(stratified_split(encoded, CLASSIFIER_TARGET, KEY, TEST_SHARE,
                                                 SPLIT_SEED))
        self.train = self.rows.where(F.col("split") == "train")
        self.test = self.rows.where(F.col("split") == "test")

    def labels(self, column: str) -> DataFrame:
        return self.dictionary.where(F.col("column_name") == column).select("level", "code")

    def decode(self, df: DataFrame, code_col: str, column: str, out: str) -> DataFrame:
        d = self.labels(column).select(F.col("code").alias("_dc"), F.col("level").alias("_dl"))
        joined = df.join(d, F.col(code_col) == F.col("_dc"), "left")
        return joined.withColumn(out, F.coalesce(F.col("_dl"), F.lit(UNKNOWN_LABEL))).drop(
            "_dc", "_dl")

    def predictions(self) -> DataFrame:
        pred = C.knn_classify(self.train, self.test, CODE_COLUMNS, KEY,
                              f"{CLASSIFIER_TARGET}_code", NEIGHBOURS)
        pred = self.decode(pred, "predicted_code", CLASSIFIER_TARGET, "predicted")
        return pred.withColumn("actual", F.col(CLASSIFIER_TARGET))

    @cached_property
    def written_predictions(self) -> DataFrame:
        """The predictions as a written table, for jobs that read them more than once."""
        return materialize(self.predictions())

    def confusion(self, predictions: DataFrame) -> DataFrame:
        return C.confusion_matrix(predictions, "actual", "predicted",
                                  self.labels(CLASSIFIER_TARGET))

    def report(self, confusion: DataFrame) -> DataFrame:
        order = self.labels(CLASSIFIER_TARGET).select(F.col("level").alias("label"),
                                                     F.col("code").alias("_pos"))
        return C.classification_report(confusion, order)


def _data(spark, data_dir) -> ClassifierData:
    return derived_once(spark, data_dir, "classifier", lambda: ClassifierData(master_rows(spark, data_dir)))


def factorize_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of the classifier's categories and target in order of first appearance."""
    return _data(spark, data_dir).dictionary


def stratified_split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/test assignment of the classifier rows keeping each event type's share."""
    return _data(spark, data_dir).rows.select(*KEY, CLASSIFIER_TARGET, "split")


def knn_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest training rows of every test row."""
    d = _data(spark, data_dir)
    return C.knn_neighbours(d.train, d.test, CODE_COLUMNS, KEY, NEIGHBOURS)


def knn_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted event type per test row by majority vote of five neighbours."""
    return _data(spark, data_dir).predictions().select(*KEY, "actual", "predicted")


def knn_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix of the classifier on the test rows, zero cells included."""
    d = _data(spark, data_dir)
    return d.confusion(d.written_predictions)


def knn_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per class, with accuracy and averages."""
    d = _data(spark, data_dir)
    return d.report(d.confusion(d.written_predictions))


def prediction_sample(d: ClassifierData, predictions: DataFrame, n: int = 20) -> DataFrame:
    first = predictions.orderBy(*[F.col(c).asc_nulls_first() for c in KEY]).limit(n)
    out = first
    for c in CLASSIFIER_FEATURES:
        out = d.decode(out, f"{c}_code", c, f"_{c}_label")
    return out.select(*KEY, *[F.col(f"_{c}_label").alias(c) for c in CLASSIFIER_FEATURES],
                      "actual", "predicted")


def knn_prediction_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first twenty test rows with categories, actual and predicted labels (also CSV)."""
    d = _data(spark, data_dir)
    sample = materialize(prediction_sample(d, d.written_predictions))
    write_csv(sample.coalesce(1), f"{new_run_folder(spark, 'classifier')}/prediction_sample")
    return sample


def classify_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole classification job; writes the code dictionary, the prediction sample and
    the report, and returns the report."""
    d = _data(spark, data_dir)
    out = new_run_folder(spark, "classifier")
    predictions = d.written_predictions
    report = materialize(d.report(d.confusion(predictions)))
    write_csv(d.dictionary.coalesce(1), f"{out}/dictionary")
    write_csv(prediction_sample(d, predictions).coalesce(1), f"{out}/prediction_sample")
    write_csv(report.coalesce(1), f"{out}/report")
    return report


def approx_knn_event_type(spark: SparkSession, data_dir: str, radius: int = 2) -> DataFrame:
    """Event type by a bounded neighbour search: only training vectors in the same grid cell
    of side ``radius`` are considered (one equi-join, no widening rounds), so neighbours can be
    missed near cell borders; a test row without any candidate gets the most common training
    type."""
    d = _data(spark, data_dir)
    feats = list(CODE_COLUMNS)
    label = f"{CLASSIFIER_TARGET}_code"
    reduced = C.reduce_training(d.train, feats, KEY, [label], NEIGHBOURS)
    queries = d.test.select(*feats).distinct()
    probes = queries.select(*[F.col(f).alias(f"q_{f}") for f in feats],
                            *[F.floor(F.col(f) / radius).alias(f"_c{i}")
                              for i, f in enumerate(feats)])
    cells = reduced.select(*[F.col(f).alias(f"t_{f}") for f in feats], label, *KEY,
                           *[F.floor(F.col(f) / radius).alias(f"_c{i}")
                             for i, f in enumerate(feats)])
    cand = probes.join(cells, [f"_c{i}" for i in range(len(feats))])
    d2 = sum(((F.col(f"q_{f}") - F.col(f"t_{f}")) ** 2 for f in feats[1:]),
             (F.col(f"q_{feats[0]}") - F.col(f"t_{feats[0]}")) ** 2)
    from pyspark.sql import Window
    w = Window.partitionBy(*[f"q_{f}" for f in feats]).orderBy(
        d2.asc(), *[F.col(c).asc_nulls_first() for c in KEY])
    near = cand.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= NEIGHBOURS)
    votes = C.majority_vote(near, [f"q_{f}" for f in feats], label)
    fallback = d.train.groupBy(label).count().orderBy(F.col("count").desc(), label).limit(1)
    common = fallback.select(label).scalar()
    pred = d.test.join(votes, [F.col(f) == F.col(f"q_{f}") for f in feats], "left")
    pred = pred.withColumn("predicted_code", F.coalesce(F.col("predicted_code"), common))
    pred = d.decode(pred, "predicted_code", CLASSIFIER_TARGET, "predicted")
    return pred.select(*KEY, F.col(CLASSIFIER_TARGET).alias("actual"), "predicted")


def category_jitter(spark: SparkSession, data_dir: str, sd: float = 0.12, seed: int = 0
                    ) -> DataFrame:
    """Light-condition and damage codes with Gaussian jitter per row, and the event type."""
    master = master_rows(spark, data_dir)
    rows = master.where(F.col("light_cond").isNotNull() & F.col("damage").isNotNull()
                        & F.col("ev_type").isNotNull()).select(*KEY, "light_cond", "damage",
                                                               "ev_type")
    dictionary = factorize(rows, ["light_cond", "damage"], KEY)
    coded = encode(rows, dictionary, ["light_cond", "damage"])
    return coded.select(
        *KEY, "ev_type", F.col("light_cond_code").alias("x_code"),
        F.col("damage_code").alias("y_code"),
        (F.col("light_cond_code") + sd * C.gaussian_noise(KEY, seed, "x")).alias("x"),
        (F.col("damage_code") + sd * C.gaussian_noise(KEY, seed, "y")).alias("y"))


# ---- clustering ------------------------------------------------------------------------------

def _cluster_job(spark, df: DataFrame, features, name: str) -> DataFrame:
    labelled, summary = kmeans(df, features, KEY, k=4, max_iter=15, seed=0)
    out = new_run_folder(spark, name)
    labelled.write.mode("overwrite").parquet(f"{out}/clustered_rows")
    summary = materialize(summary)
    write_csv(summary.coalesce(1), f"{out}/cluster_summary")
    return summary


def kmeans_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four k-means clusters of master rows by latitude and longitude."""
    return _cluster_job(spark, master_rows(spark, data_dir), ["latitude", "longitude"],
                        "kmeans_position")


def kmeans_position_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four k-means clusters by latitude, longitude and aircraft age; also writes the row
    counts before and after dropping incomplete rows."""
    df = with_aircraft_age(master_rows(spark, data_dir))
    feats = ["latitude", "longitude", "aircraft_age"]
    out = new_run_folder(spark, "kmeans_position_age_counts")
    completeness(df, feats).write.mode("overwrite").parquet(f"{out}/row_counts")
    return _cluster_job(spark, df, feats, "kmeans_position_age")


def kmeans_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-cluster sum of squares of one to eight position clusters: where the curve bends, more
    clusters stop paying off."""
    return within_cluster_squares(master_rows(spark, data_dir), ["latitude", "longitude"], KEY,
                                  range(1, 9), max_iter=15, seed=0)


def cluster_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master rows per one-degree cell and position cluster."""
    labelled, _ = kmeans(master_rows(spark, data_dir), ["latitude", "longitude"], KEY, k=4,
                         max_iter=15, seed=0)
    return labelled.groupBy(F.floor("latitude").cast("int").alias("cell_lat"),
                            F.floor("longitude").cast("int").alias("cell_lon"),
                            "cluster").agg(F.count(F.lit(1)).alias("rows"))


def assign_nearest_centre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each master row labelled with the nearest of four fixed position centres."""
    master = master_rows(spark, data_dir)
    return master.select(*KEY, nearest_centre(["latitude", "longitude"], POSITION_CENTRES)
                         .alias("cluster"))
