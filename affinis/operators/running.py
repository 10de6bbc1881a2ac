"""Running values over a sorted table, with a large group shared by several tasks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affinis.operators.pairs import shuffle_partitions
from affinis.sources.storage import materialize

# How the values of a column are summarised, and how two summaries become one.
COMBINE = {
    "max": (F.max, F.greatest),
    "sum": (F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))),
}


def running(rows: DataFrame, group: Sequence[str], order: Sequence[str], values: Mapping[str, str],
            ranges: int | None = None) -> DataFrame:
    """``rows`` with ``running_<column>`` for each of ``values`` (column -> "max" or "sum").

    A row's value covers the rows of its group up to itself in ``order``, which
    must be unique within the group.  Rows are sorted into ranges by group and
    order, and every range adds what the group's earlier ranges hold, so no group
    has to fit one task.  The ranges are written once, since their sampled
    bounds could differ between jobs.
    """
    n = ranges or shuffle_partitions(rows.sparkSession)
    placed = materialize(rows.repartitionByRange(n, *group, *order).withColumn("_range", F.spark_partition_id()))
    own = (Window.partitionBy("_range", *group).orderBy(*order)
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("_range", *group).agg(*[COMBINE[how][0](c).alias(c) for c, how in values.items()])
    # Only the first group of a range can have rows in earlier ones, so this is at most one row per range.
    before = totals.select(
        F.col("_range").alias("_in"), *[F.col(g).alias(f"_of_{g}") for g in group],
        F.count(F.lit(1)).over(earlier).alias("_ranges"),
        *[COMBINE[how][0](c).over(earlier).alias(f"_before_{c}") for c, how in values.items()]).where("_ranges > 0")
    same = F.col("_range") == F.col("_in")
    for g in group:
        same = same & F.col(g).eqNullSafe(F.col(f"_of_{g}"))
    within = placed.withColumns({f"_own_{c}": COMBINE[how][0](c).over(own) for c, how in values.items()})
    return within.join(F.broadcast(before), same, "left").select(
        *[F.col(f"`{c}`") for c in rows.columns],
        *[COMBINE[how][1](F.col(f"_own_{c}"), F.col(f"_before_{c}")).alias(f"running_{c}") for c, how in values.items()])
