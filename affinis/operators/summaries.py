"""Column summaries, counts and top-k reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketches; a 1% sketch
# uses 2^14 registers per group.
DEFAULT_RSD = 0.01


def describe_columns(df: DataFrame, *columns: str) -> DataFrame:
    """One row per column: count, mean, sample standard deviation, min and max.

    All statistics are computed in one aggregation pass (partial aggregates
    per task, merged once), then unpivoted; ``DataFrame.describe`` would
    return strings.
    """
    aggs = []
    for c in columns:
        col = F.col(c).cast("double")
        aggs += [F.count(col).alias(f"{c}__count"), F.avg(col).alias(f"{c}__mean"),
                 F.stddev_samp(col).alias(f"{c}__stddev"), F.min(col).alias(f"{c}__min"),
                 F.max(col).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(
        F.lit(c).alias("column"), F.col(f"{c}__count").cast("long").alias("count"),
        F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__stddev").alias("stddev"),
        F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max")) for c in columns])
    return wide.select(F.inline(rows))


def describe_column(df: DataFrame, column: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of one column, typed as stored."""
    col = F.col(column)
    return df.agg(F.count(col).cast("long").alias("count"), F.avg(col).alias("mean"),
                  F.stddev_samp(col).alias("stddev"), F.min(col).alias("min"),
                  F.max(col).alias("max"))


def sort_descending(df: DataFrame, column: str, limit: int | None = None) -> DataFrame:
    """Sort on a column descending, nulls first; optionally keep the first rows."""
    out = df.orderBy(F.desc_nulls_first(column))
    return out.limit(limit) if limit is not None else out


def top_by_count(df: DataFrame, key: str, k: int, count_name: str = "n") -> DataFrame:
    """The ``k`` most frequent non-null keys, most first, ties by key ascending.

    Counting is a partial aggregation and the top-k is taken per partition
    before a single merge of ``k`` rows per task, so neither step gathers
    more than ``k`` rows per task.
    """
    counts = (df.where(F.col(key).isNotNull()).groupBy(key)
              .agg(F.count(F.lit(1)).alias(count_name)))
    top = counts.orderBy(F.desc(count_name), F.asc(key)).limit(k)
    w = Window.orderBy(F.desc(count_name), F.asc(key))
    return top.select(F.row_number().over(w).alias("rn"), key, count_name)


def approx_distinct_by(df: DataFrame, keys: Sequence[str], value: str, name: str,
                       rsd: float = DEFAULT_RSD, count_name: str | None = None) -> DataFrame:
    """Per group, a HyperLogLog++ estimate of distinct non-null ``value`` and optionally the exact row count."""
    aggs = [F.approx_count_distinct(value, rsd).cast("long").alias(name)]
    if count_name:
        aggs.append(F.count(F.lit(1)).cast("long").alias(count_name))
    return df.groupBy(*keys).agg(*aggs)


def approx_quantiles(df: DataFrame, column: str, quantiles: Sequence[float],
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of a column, each an actual value of the column."""
    qs = list(quantiles)
    values = df.agg(F.percentile_approx(column, qs, accuracy).alias("_v"))
    return values.select(F.inline(F.arrays_zip(
        F.array(*[F.lit(float(q)) for q in qs]).alias("q"),
        F.col("_v").cast("array<bigint>").alias("value"))))
