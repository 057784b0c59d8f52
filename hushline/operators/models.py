"""Classifiers, evaluation, saved models and the metrics log.

All classifiers train on features divided by each bin's standard deviation over the training
part (no centring), and a fitted scaler is always saved together with its classifier as one
``PipelineModel``, so scoring anywhere scales exactly as training did.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (GBTClassifier, LogisticRegression,
                                       MultilayerPerceptronClassifier)
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEATURES = "features"
SCALED = "scaled_features"

# Training settings of the three classifier kinds.
LOGISTIC_DEFAULTS = {"maxIter": 3000, "regParam": 0.0001, "elasticNetParam": 0.0}
GBT_SEED = 11
MLP_SEED = 1234
MLP_MAX_ITER = 100

METRICS_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("model", T.StringType()),
    T.StructField("n_train", T.LongType()),
    T.StructField("metric", T.StringType()),
    T.StructField("train_value", T.DoubleType()),
    T.StructField("validation_value", T.DoubleType()),
    T.StructField("params", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()), T.StructField("value", T.StringType())]))),
    T.StructField("model_path", T.StringType()),
    T.StructField("extra_metrics", T.MapType(T.StringType(), T.DoubleType())),
])


def with_features(df: DataFrame, values: str = "intensities") -> DataFrame:
    """Add the ML vector column ``features`` from an array column."""
    return df.withColumn(FEATURES, array_to_vector(F.col(values)))


def scaler() -> StandardScaler:
    """Divide each bin by its sample deviation; constant bins become 0; no centring."""
    return StandardScaler(inputCol=FEATURES, outputCol=SCALED, withMean=False, withStd=True)


def logistic(max_iter: int = 3000, reg_param: float = 0.0001,
             elastic_net_param: float = 0.0) -> LogisticRegression:
    return LogisticRegression(featuresCol=SCALED, labelCol="label", maxIter=max_iter,
                              regParam=reg_param, elasticNetParam=elastic_net_param)


def gbt(max_iter: int, seed: int = GBT_SEED) -> GBTClassifier:
    return GBTClassifier(featuresCol=SCALED, labelCol="label", maxIter=max_iter, seed=seed)


def mlp(layers: Sequence[int], seed: int = MLP_SEED, max_iter: int = MLP_MAX_ITER):
    return MultilayerPerceptronClassifier(featuresCol=SCALED, labelCol="label",
                                          layers=list(layers), seed=seed, maxIter=max_iter)


def ad_probability(scored: DataFrame) -> Column:
    """Probability of class 1 (ad) from a scored frame."""
    return vector_to_array(F.col("probability")).getItem(1)


def has_both_classes(scored: DataFrame) -> bool:
    row = scored.agg(F.count_if(F.col("label") == 1.0).alias("p"),
                     F.count_if(F.col("label") == 0.0).alias("q")).first()
    return bool(row and row.p > 0 and row.q > 0)


def area_under_roc(scored: DataFrame, score_col: str = "probability") -> float | None:
    """Exact area under the ROC curve (no score binning); null without both classes."""
    if not has_both_classes(scored):
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score_col, labelCol="label",
                                              metricName="areaUnderROC", numBins=0)
    return float(evaluator.evaluate(scored))


def weighted_f1(scored: DataFrame) -> float | None:
    """F1 averaged over classes, weighted by class support; null for an empty part."""
    if scored.limit(1).count() == 0:
        return None
    evaluator = MulticlassClassificationEvaluator(predictionCol="prediction", labelCol="label",
                                                  metricName="f1")
    return float(evaluator.evaluate(scored))


def confusion_counts(scored: DataFrame) -> DataFrame:
    """Examples per (label, prediction) pair, the counts behind F1."""
    return scored.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n"))


def timestamped_name(kind: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{kind}_{stamp}_{uuid.uuid4().hex[:6]}"


def save_pipeline(model: PipelineModel, models_dir: str, kind: str) -> str:
    """Save scaler and classifier together under a new timestamped name; return the path."""
    path = f"{models_dir}/{timestamped_name(kind)}"
    model.write().save(path)
    return path


def _hadoop_fs(spark: SparkSession, location: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def latest_model_path(spark: SparkSession, models_dir: str, kind: str) -> str | None:
    """The newest saved pipeline of ``kind`` under ``models_dir``, if any."""
    path, fs = _hadoop_fs(spark, models_dir)
    if not fs.exists(path):
        return None
    names = sorted(s.getPath().getName() for s in fs.listStatus(path)
                   if s.isDirectory() and s.getPath().getName().startswith(f"{kind}_"))
    complete = [n for n in names if fs.exists(
        spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{models_dir}/{n}/metadata/_SUCCESS"))]
    return f"{models_dir}/{complete[-1]}" if complete else None


def load_pipeline(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def sorted_params(params: dict[str, object]) -> list[tuple[str, str]]:
    """Parameters as ``(name, value)`` pairs sorted by name, for the metrics log."""
    return [(k, repr(v) if isinstance(v, float) else str(v)) for k, v in sorted(params.items())]


def append_metrics(spark: SparkSession, metrics_dir: str, rows: Iterable[dict]) -> None:
    """Append rows to the metrics log (Parquet, append-only)."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    records = [
        (r["run_id"], now, r["model"], int(r["n_train"]), r["metric"],
         r.get("train_value"), r.get("validation_value"), r.get("params", []), r.get("model_path"),
         r.get("extra_metrics"))
        for r in rows
    ]
    if records:
        spark.createDataFrame(records, METRICS_SCHEMA).write.mode("append").parquet(metrics_dir)
