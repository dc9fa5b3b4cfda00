"""Supervised models: least squares and multinomial logistic regression on MLlib, random
forests, and their holdout metrics."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.operators import forest
from tablelens.operators.features import mean_filled, split_column, with_vector

# Bands of holdout metrics (strictly above each cut) and the warning cuts.
R2_BANDS = ((0.8, "excellent"), (0.6, "good"), (0.4, "moderate"))
ACCURACY_BANDS = ((0.9, "excellent"), (0.8, "good"), (0.7, "moderate"))
R2_WARNING, ACCURACY_WARNING = 0.5, 0.7
FOREST_TREES = 100
FOREST_DEPTH = 10
SEED = 42


def regression_frame(df: DataFrame, id_col: str, features: list[str], target: str, seed: int = SEED) -> DataFrame:
    """Mean-filled features and target, a feature vector and the train/test side."""
    filled = mean_filled(df, features + [target])
    framed = filled.select(id_col, *features, F.col(target).alias("actual"), split_column(id_col, 0.2, seed).alias("split"))
    return with_vector(framed.withColumn("_arr", F.array(*features)), "_arr", "vec")


def classification_frame(df: DataFrame, id_col: str, features: list[str], target: str, seed: int = SEED):
    """Rows with a label; labels of the training side indexed in ascending text order
    (a label found only on the test side can't be predicted, and counts as a miss);
    features mean-filled (means over all rows)."""
    filled = mean_filled(df, features)
    labelled = filled.where(F.col(target).isNotNull())
    framed = labelled.select(id_col, *features, F.col(target).alias("actual"), split_column(id_col, 0.2, seed).alias("split"))
    framed = with_vector(framed.withColumn("_arr", F.array(*features)), "_arr", "vec")
    indexer = StringIndexer(inputCol="actual", outputCol="label", stringOrderType="alphabetAsc", handleInvalid="keep").fit(framed.where(F.col("split") == "train"))
    labels = list(indexer.labels)
    # the classifiers take their classes from the column's metadata, which must not count the unknown ones
    classes = {"ml_attr": {"type": "nominal", "name": "label", "vals": labels}}
    return indexer.transform(framed).withMetadata("label", classes), labels


def fit_linear(frame: DataFrame):
    lr = LinearRegression(featuresCol="vec", labelCol="actual", regParam=0.0, solver="normal", standardization=False)
    return lr.fit(frame.where(F.col("split") == "train"))


def fit_forest_regressor(frame: DataFrame, seed: int = SEED):
    return forest.grow(frame.where(F.col("split") == "train"), "actual", FOREST_TREES, FOREST_DEPTH, seed)


def fit_logistic(frame: DataFrame):
    """Multinomial log-loss summed over train rows plus half the squared weights
    (C = 1): MLlib averages the loss, so the penalty is scaled by 1/n."""
    train = frame.where(F.col("split") == "train")
    n = train.count()
    lr = LogisticRegression(featuresCol="vec", labelCol="label", family="multinomial", regParam=1.0 / max(n, 1),
                            elasticNetParam=0.0, standardization=False, maxIter=1000, tol=1e-10)
    return lr.fit(train)


def fit_forest_classifier(frame: DataFrame, seed: int = SEED):
    """Each split is sought among about the square root of the number of features."""
    classes = len(frame.schema["label"].metadata["ml_attr"]["vals"])
    return forest.grow(frame.where(F.col("split") == "train"), "label", FOREST_TREES, FOREST_DEPTH, seed, classes,
                       lambda features: math.ceil(math.sqrt(features)))


def regression_predictions(model, frame: DataFrame, id_col: str) -> DataFrame:
    return model.transform(frame).select(id_col, "split", "actual", F.col("prediction").cast("double"))


def class_predictions(model, frame: DataFrame, id_col: str, labels: list[str]) -> DataFrame:
    names = F.array(*[F.lit(x) for x in labels])
    pred = model.transform(frame)
    return pred.select(id_col, "split", "actual", F.element_at(names, F.col("prediction").cast("int") + 1).alias("predicted"))


def regression_metrics(pred: DataFrame) -> DataFrame:
    """Holdout MSE and R² = 1 - mse / population variance of the test actuals."""
    test = pred.where(F.col("split") == "test")
    return test.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.pow(F.col("actual") - F.col("prediction"), 2)).alias("mse"),
        F.var_pop("actual").alias("_v"),
    ).select("n", "mse", (1 - F.try_divide(F.col("mse"), F.col("_v"))).alias("r2"))


def classification_report(pred: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support plus macro and weighted means,
    from the (actual, predicted) counts of the test rows (a small grid)."""
    test = pred.where(F.col("split") == "test")
    pairs = test.groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("n")).collect()
    total = sum(r["n"] for r in pairs)
    correct = sum(r["n"] for r in pairs if r["actual"] == r["predicted"])
    classes = sorted({r["actual"] for r in pairs} | {r["predicted"] for r in pairs})
    acc = correct / total if total else 0.0
    rows = []
    for c in classes:
        tp = sum(r["n"] for r in pairs if r["actual"] == c and r["predicted"] == c)
        pp = sum(r["n"] for r in pairs if r["predicted"] == c)
        ap = sum(r["n"] for r in pairs if r["actual"] == c)
        p = tp / pp if pp else 0.0
        rc = tp / ap if ap else 0.0
        f1 = 2 * p * rc / (p + rc) if (p + rc) else 0.0
        rows.append((c, p, rc, f1, ap, acc))
    if rows:
        k = len(rows)
        rows.append(("macro avg", sum(r[1] for r in rows) / k, sum(r[2] for r in rows) / k, sum(r[3] for r in rows) / k, total, acc))
        w = total or 1
        base = rows[:-1]
        rows.append(("weighted avg", sum(r[1] * r[4] for r in base) / w, sum(r[2] * r[4] for r in base) / w,
                     sum(r[3] * r[4] for r in base) / w, total, acc))
    return pred.sparkSession.createDataFrame(
        rows, "class_label string, precision double, recall double, f1 double, support bigint, accuracy double"
    )


def band(value: float | None, bands) -> str | None:
    if value is None:
        return None
    for cut, label in bands:
        if value > cut:
            return label
    return "poor"


def compare(results: list[tuple[str, str, str, float]], spark) -> DataFrame:
    """Rows (model, task, metric, value) banded, with the best model per task
    (ties by name) and a warning for weak models."""
    rows = []
    for model, task, metric, value in results:
        bands = R2_BANDS if metric == "r2" else ACCURACY_BANDS
        warn = None if value is None else (value < R2_WARNING if metric == "r2" else value < ACCURACY_WARNING)
        rows.append([model, task, metric, value, band(value, bands), False, warn])
    for task in {r[1] for r in rows}:
        cands = [r for r in rows if r[1] == task and r[3] is not None]
        if cands:
            best = sorted(cands, key=lambda r: (-r[3], r[0]))[0]
            best[5] = True
    return spark.createDataFrame([tuple(r) for r in rows],
                                 "model string, task string, metric string, metric_value double, band string, best boolean, warning boolean")


def importances(model, features: list[str], spark) -> DataFrame:
    imp = model.featureImportances.toArray().tolist()
    return spark.createDataFrame([(f, float(v)) for f, v in zip(features, imp)], "feature string, importance double")
