"""Model jobs over the feature matrix: features, split, regression, classification,
clustering, principal components and anomaly detection."""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.operators import anomaly, clustering, density, features, models
from tablelens.session import new_output_dir
from tablelens.sources.tables import read_table

FEATURES = ["feature1", "feature2", "feature3", "feature4", "feature5"]
ID = "sample_id"


def _samples(spark, base_dir):
    return read_table(spark, base_dir, "feature_samples")


def _points(spark, base_dir, keep=(ID,)):
    return features.prepare_features(_samples(spark, base_dir), FEATURES, list(keep))


def prepare_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return _points(spark, base_dir)


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return _samples(spark, base_dir).select(ID, features.split_column(ID, 0.2, 42).alias("split"))


def _regression(spark, base_dir):
    return models.regression_frame(_samples(spark, base_dir), ID, FEATURES, "outcome")


def _classification(spark, base_dir):
    return models.classification_frame(_samples(spark, base_dir), ID, FEATURES, "cohort")


def linear_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    frame = _regression(spark, base_dir)
    return models.regression_predictions(models.fit_linear(frame), frame, ID)


def forest_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    frame = _regression(spark, base_dir)
    return models.regression_predictions(models.fit_forest_regressor(frame), frame, ID)


def logistic_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    frame, labels = _classification(spark, base_dir)
    return models.class_predictions(models.fit_logistic(frame), frame, ID, labels)


def forest_classification(spark: SparkSession, base_dir: str) -> DataFrame:
    frame, labels = _classification(spark, base_dir)
    return models.class_predictions(models.fit_forest_classifier(frame), frame, ID, labels)


def regression_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holdout MSE and R² of the least-squares model."""
    return models.regression_metrics(linear_regression(spark, base_dir))


def classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return models.classification_report(logistic_regression(spark, base_dir))


def _test_accuracy(pred: DataFrame) -> float | None:
    test = pred.where(F.col("split") == "test")
    return test.agg(F.avg((F.col("actual") == F.col("predicted")).cast("double"))).first()[0]


def compare_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four models on one split; the fits run as concurrent Spark jobs."""
    from concurrent.futures import ThreadPoolExecutor

    reg = _regression(spark, base_dir).persist()
    cls, labels = _classification(spark, base_dir)
    cls = cls.persist()

    def regression(name, fit):
        m = models.regression_metrics(models.regression_predictions(fit(reg), reg, ID)).first()
        return name, "regression", "r2", m["r2"]

    def classification(name, fit):
        return name, "classification", "accuracy", _test_accuracy(models.class_predictions(fit(cls), cls, ID, labels))

    jobs = [
        (regression, "linear_regression", models.fit_linear),
        (regression, "forest_regression", models.fit_forest_regressor),
        (classification, "logistic_regression", models.fit_logistic),
        (classification, "forest_classification", models.fit_forest_classifier),
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        results = list(pool.map(lambda j: j[0](j[1], j[2]), jobs))
    reg.unpersist()
    cls.unpersist()
    return models.compare(results, spark)


def forest_regression_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holdout MSE and R² of the random-forest regressor."""
    return models.regression_metrics(forest_regression(spark, base_dir))


def forest_classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holdout accuracy of the random-forest classifier."""
    pred = forest_classification(spark, base_dir)
    test = pred.where(F.col("split") == "test")
    return test.agg(F.count(F.lit(1)).alias("n"), F.avg((F.col("actual") == F.col("predicted")).cast("double")).alias("accuracy"))


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    return models.importances(models.fit_forest_regressor(_regression(spark, base_dir)), FEATURES, spark)


def kmeans(spark: SparkSession, base_dir: str) -> DataFrame:
    pts = _points(spark, base_dir)
    return clustering.kmeans_labels(clustering.fit_kmeans(pts, 3), pts, ID)


def kmeans_centres(spark: SparkSession, base_dir: str) -> DataFrame:
    """Centres of the three k-means clusters in scaled units, with the inertia."""
    return clustering.kmeans_report(clustering.fit_kmeans(_points(spark, base_dir), 3), spark)


def cluster_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    pts = _points(spark, base_dir)
    labels = clustering.kmeans_labels(clustering.fit_kmeans(pts, 3), pts, ID).dropDuplicates([ID])
    filled = features.mean_filled(_samples(spark, base_dir), FEATURES)
    return clustering.cluster_profile(filled, labels, ID, FEATURES)


def elbow_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    curve = clustering.elbow(_points(spark, base_dir), len(FEATURES), max_k=10)
    return spark.createDataFrame(curve, "k int, inertia double")


def kmeans_auto(spark: SparkSession, base_dir: str) -> DataFrame:
    curve = clustering.elbow(_points(spark, base_dir), len(FEATURES), max_k=10, restarts=10, first_k=2)
    chosen = clustering.choose_k(curve) if curve else None
    return spark.createDataFrame([(k, v, k == chosen) for k, v in curve], "k int, inertia double, chosen boolean")


def kmeans_auto_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows labelled by the k-means model of the k the elbow rule chose."""
    pts = _points(spark, base_dir)
    curve, fitted = clustering.elbow_models(pts, len(FEATURES), max_k=10, restarts=10, first_k=2)
    return clustering.kmeans_labels(fitted[clustering.choose_k(curve)], pts, ID)


def dbscan(spark: SparkSession, base_dir: str) -> DataFrame:
    return density.dbscan(_points(spark, base_dir), ID, eps=0.5, min_samples=5)


def dbscan_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return density.dbscan_summary(dbscan(spark, base_dir))


def _cohort_points(spark, base_dir):
    return _points(spark, base_dir, keep=(ID, "cohort")).where(F.col("cohort").isNotNull())


def silhouette(spark: SparkSession, base_dir: str) -> DataFrame:
    return clustering.silhouette(_cohort_points(spark, base_dir), "cohort", len(FEATURES))


def calinski_harabasz(spark: SparkSession, base_dir: str) -> DataFrame:
    return clustering.calinski_harabasz(_cohort_points(spark, base_dir), "cohort", len(FEATURES))


def pca(spark: SparkSession, base_dir: str) -> DataFrame:
    pts = _points(spark, base_dir)
    vals, vecs, n = clustering.principal_components(pts, len(FEATURES))
    return clustering.project(pts, [ID], vecs, 3)


def pca_loadings(spark: SparkSession, base_dir: str) -> DataFrame:
    vals, vecs, n = clustering.principal_components(_points(spark, base_dir), len(FEATURES))
    return clustering.loadings(vecs, FEATURES, 3, spark)


def pca_variance(spark: SparkSession, base_dir: str) -> DataFrame:
    vals, vecs, n = clustering.principal_components(_points(spark, base_dir), len(FEATURES))
    return clustering.variance_ratios(vals, n, spark)


def cluster_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    pts = _points(spark, base_dir)
    vals, vecs, n = clustering.principal_components(pts, len(FEATURES))
    xy = clustering.project(pts, [ID, "features"], vecs, 2, prefix="pc")
    labels = clustering.fit_kmeans(pts, 3).transform(clustering._vec(xy))
    return labels.select(ID, F.col("pc1").alias("x"), F.col("pc2").alias("y"), F.col("cluster").cast("int"))


def isolation_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    filled = features.mean_filled(_samples(spark, base_dir), FEATURES)
    return anomaly.isolation_forest(filled, ID, FEATURES, contamination=0.1).select(ID, "decision", "is_anomaly")


def anomaly_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return anomaly.anomaly_summary(isolation_forest(spark, base_dir))


def top_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    from tablelens.operators.events import top_k

    flagged = isolation_forest(spark, base_dir).where("is_anomaly").dropDuplicates([ID])
    ranked = top_k(flagged, [F.asc("decision"), F.asc(ID)], 5)
    original = _samples(spark, base_dir).dropDuplicates([ID])
    return ranked.join(original, ID).select("rank", ID, "decision", *FEATURES).orderBy("rank")


SEGMENT_BY = ["age", "income", "spending", "satisfaction"]


def customer_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete customer records with their segment; the curve behind the choice is written beside them."""
    customers = read_table(spark, base_dir, "customer_records")
    points = features.prepare_features(customers, SEGMENT_BY, ["record_id", *SEGMENT_BY], incomplete="drop")
    labelled, curve, chosen = clustering.segment(points, len(SEGMENT_BY))
    folder = new_output_dir(spark, "customer-segments")
    choice = pd.DataFrame([(k, inertia, k == clustering.choose_k(curve), chosen) for k, inertia in curve], columns=["k", "inertia", "chosen", "clusters"])
    types = pa.schema({"k": pa.int32(), "inertia": pa.float64(), "chosen": pa.bool_(), "clusters": pa.int32()})
    spark.createDataFrame(pa.Table.from_pandas(choice, types, preserve_index=False)).coalesce(1).write.parquet(f"{folder}/choice")
    labelled.drop("features").write.parquet(f"{folder}/segments")
    return spark.read.parquet(f"{folder}/segments")
