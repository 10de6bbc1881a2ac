"""Small steps that several text operations share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it as files in the session's shared checkpoint folder.

    A lost executor then costs a re-read instead of a recomputation, and steps
    whose values depend on how rows were dealt out are fixed once.  Spark
    removes the files with the DataFrame when
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is set.  The folder is
    the one named by ``spark.checkpoint.dir``; only where neither that nor the
    context names one is a folder beside the SQL warehouse used.
    """
    spark = df.sparkSession
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        context.setCheckpointDir(
            folder or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints")
    return df.checkpoint()


def ascii_lower(text):
    """``text`` with A-Z lower-cased and every other character left alone; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())


def keep_chosen(docs: DataFrame, chosen: DataFrame, key: list[str], row_keys) -> DataFrame:
    """Rows of ``docs`` whose key is in ``chosen``, one row for each key, all columns kept.

    ``row_keys`` are the column expressions of ``docs`` that equal the columns
    ``key`` of ``chosen``; nulls match nulls.  ``chosen`` holds each key once.
    Rows of ``docs`` that repeat a key are copies of each other, and one stays.
    """
    names = [f"__key{i}" for i in range(len(key))]
    left = docs.withColumns(dict(zip(names, row_keys)))
    right = chosen.select(*[F.col(c).alias(f"{n}_chosen") for c, n in zip(key, names)],
                          F.col("copies").alias("__copies"))
    on = [left[n].eqNullSafe(right[f"{n}_chosen"]) for n in names]
    kept = left.join(right, on)
    single = kept.where(F.col("__copies") == 1)
    if not chosen.where("copies > 1").isEmpty():
        single = single.unionByName(kept.where("__copies > 1").dropDuplicates(names))
    return single.select(*[F.col(f"`{c}`") for c in docs.columns])
