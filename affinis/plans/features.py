"""Jobs over the raw LIBSVM feature lines."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinis.functions import vectors as V
from affinis.operators import evaluation as ev
from affinis.sources import storage
from affinis.sources.features import parse_libsvm_lines, read_libsvm, write_libsvm
from affinis.sources.tables import load

NUM_FEATURES = 1000
TEST_SHARE = 0.2
PENALTY = 0.01


def load_libsvm_features(spark: SparkSession, data_dir: str,
                         num_features: int = NUM_FEATURES) -> DataFrame:
    """Labeled sparse vectors with zero-based indices."""
    return parse_libsvm_lines(load(spark, data_dir, "feature_lines"), num_features)


def labeled_vectors_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labeled dense ``array<double>`` feature vectors."""
    rows = load_libsvm_features(spark, data_dir)
    return rows.select("label", V.to_dense("size", "indices", "values").alias("features"))


def vector_element(spark: SparkSession, data_dir: str, index: int = 0) -> DataFrame:
    """One component of every vector, absent sparse entries read as 0.0."""
    rows = load_libsvm_features(spark, data_dir)
    return rows.select("label", V.sparse_element("indices", "values", index).alias("value"))


def label_classifier_holdout(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Train a classifier on the labeled vectors, store it, and measure it on held-out rows.

    A label above 0 is positive.  The side of a row depends on its contents alone, so
    equal rows are never on both.  The measured model is the one loaded back.
    """
    rows = load_libsvm_features(spark, data_dir).withColumn("label", (F.col("label") > 0).cast("double"))
    sided = storage.materialize(ev.assign_split(
        rows.withColumn("row", F.to_json(F.struct("label", "indices", "values"))),
        (1 - TEST_SHARE, TEST_SHARE), keys=("row",)).drop("row"))
    train, test = (read_libsvm(spark, write_libsvm(sided.where(F.col("side") == side), storage.fresh_path(spark, side)),
                               NUM_FEATURES) for side in ("train", "test"))
    counts = sided.agg(F.count(F.when(F.col("side") == "train", 1)).alias("n_train"),
                       F.count(F.when(F.col("side") == "test", 1)).alias("n_test"))
    if train.isEmpty():
        return counts.select("*", *[F.lit(None).cast("double").alias(c) for c in ("accuracy", "auc")])
    path = output or storage.output_path(spark, "label_classifier")
    LogisticRegression(regParam=PENALTY).fit(train).write().overwrite().save(path)
    scored = LogisticRegressionModel.load(path).transform(test).select(
        (F.col("label") > 0).alias("positive"), (F.col("prediction") == F.col("label")).cast("int").alias("right"),
        V.vector_component("probability", 1).alias("score"))
    accuracy = scored.agg(F.avg("right").alias("accuracy"))
    return counts.crossJoin(accuracy).crossJoin(ev.area_under_curve(scored))
