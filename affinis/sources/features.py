"""Load labeled sparse feature vectors from LIBSVM text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinis.functions import vectors as V


def parse_libsvm_lines(lines: DataFrame, num_features: int, column: str = "line") -> DataFrame:
    """``label, size, indices, values`` for each record line of ``lines``.

    Empty and ``#`` comment lines are skipped.  A record whose indices are
    not strictly ascending or fall outside ``1..num_features`` fails the job
    (the check sits in the filter so it is never pruned away).
    """
    records = lines.where(V.is_libsvm_record(column))
    tokens = records.select(V.libsvm_tokens(column).alias("_t"), F.col(column).alias("_line"))
    parsed = tokens.select(
        "_line", V.libsvm_label("_t").alias("label"), V.libsvm_pairs("_t").alias("_p"))
    parsed = parsed.select(
        "_line", "label", F.lit(num_features).cast("int").alias("size"),
        V.libsvm_indices("_p").alias("indices"), V.libsvm_values("_p").alias("values"))
    ok = V.strictly_ascending_within("indices", "size")
    checked = parsed.where(F.when(ok, F.lit(True)).otherwise(F.raise_error(
        F.concat(F.lit("LIBSVM indices not ascending or beyond num_features: "), F.col("_line")))))
    return checked.select("label", "size", "indices", "values")


def read_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """Spark's LIBSVM reader: ``label double, features vector`` with zero-based indices."""
    reader = spark.read.format("libsvm")
    if num_features is not None:
        reader = reader.option("numFeatures", str(num_features))
    return reader.load(path)


def write_libsvm(rows: DataFrame, path: str) -> str:
    """Write ``label, indices, values`` (indices from 0) as LIBSVM text; returns ``path``."""
    entries = F.transform(F.arrays_zip("indices", "values"), lambda e: F.concat_ws(":", e["indices"] + 1, e["values"]))
    rows.select(F.concat_ws(" ", "label", F.array_join(entries, " "))).write.mode("overwrite").text(path)
    return path
