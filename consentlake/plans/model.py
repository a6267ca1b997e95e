"""Training a model on the curated training table.

A linear regression relates the phone's acceleration (x, y, z) to the
device's distance reading at the same instant.  The solver is Spark ML's
distributed one (normal equations accumulated with a tree aggregate), so
training scales with the table.  The devices are split by a hash of their
serial number, so no device is on both sides of the error estimate.
"""

from __future__ import annotations

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

FEATURES = ["x", "y", "z"]
LABEL = "distanceFromObject"

RESULT_SCHEMA = StructType(
    [StructField("term", StringType(), False), StructField("value", DoubleType(), True)]
)


def training_frame(training_table: DataFrame) -> DataFrame:
    """Rows with all features and the label present, as a feature vector and label."""
    rows = training_table.select("serialNumber", *[F.col(c).cast("double") for c in FEATURES], F.col(LABEL).cast("double"))
    rows = rows.dropna(subset=[*FEATURES, LABEL])
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)


def train_distance_model(
    training_table: DataFrame, test_fraction: float = 0.2, seed: int = 7, reg_param: float = 0.0
) -> tuple[object, DataFrame]:
    """Fit the model; return it with a (term, value) table of coefficients and metrics.

    Without rows to train on, the model is None and all but the row counts are null.
    """
    data = training_frame(training_table)
    held_out = F.pmod(F.xxhash64("serialNumber", F.lit(seed)), F.lit(1_000)) < int(1_000 * test_fraction)
    train, test = data.where(~held_out), data.where(held_out)
    if train.isEmpty():
        terms = ["intercept", *[f"coef_{name}" for name in FEATURES], "rows_train", "rows_test", "rmse_train", "rmse_test", "r2_test"]
        counts = {"rows_train": 0.0, "rows_test": float(test.count())}
        return None, training_table.sparkSession.createDataFrame([(t, counts.get(t)) for t in terms], RESULT_SCHEMA)
    model = LinearRegression(
        featuresCol="features", labelCol=LABEL, regParam=reg_param, solver="normal"
    ).fit(train)
    evaluator = RegressionEvaluator(labelCol=LABEL, predictionCol="prediction")
    predicted = model.transform(test)
    n_test = predicted.count()
    metrics = [
        ("intercept", float(model.intercept)),
        *[(f"coef_{name}", float(v)) for name, v in zip(FEATURES, model.coefficients.toArray())],
        ("rows_train", float(model.summary.numInstances)),
        ("rows_test", float(n_test)),
        ("rmse_train", float(model.summary.rootMeanSquaredError)),
        ("rmse_test", float(evaluator.evaluate(predicted, {evaluator.metricName: "rmse"})) if n_test else None),
        ("r2_test", float(evaluator.evaluate(predicted, {evaluator.metricName: "r2"})) if n_test > 1 else None),
    ]
    spark = training_table.sparkSession
    return model, spark.createDataFrame(metrics, RESULT_SCHEMA)
