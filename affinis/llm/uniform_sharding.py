"""A uniform random shuffle of a table into shards of exact sizes.

How many rows go from each source part to each shard is drawn first, as a
matrix of hypergeometric counts: exactly the numbers that a uniform shuffle of
all rows would give.  Every part then orders its own rows at random and deals
them out by these counts, and every shard orders what it received at random
again.  All orders of the table are equally likely, and shard sizes differ by
one row at most.  No step depends on a key, so equal rows cause no skew.
"""

from __future__ import annotations

import json
import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affinis.llm.work import cut_lineage

#: Source parts of the matrix, and rows that one task orders within a shard.
MOST_PARTS, SLICE_ROWS = 1024, 1 << 20


def hypergeometric(random: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` rows out of ``good + bad`` are good; for counts of any size."""
    low, high = max(0, drawn - bad), min(good, drawn)
    if low == high:
        return low
    total = good + bad
    mean = drawn * good / total
    spread = math.sqrt(mean * (bad / total) * (total - drawn) / max(1, total - 1))
    reach = int(12 * spread) + 40  # beyond it lies less than a double can tell from 0
    low, high = max(low, int(mean) - reach), min(high, int(mean) + reach)
    k = np.arange(low, high, dtype=np.float64)
    steps = np.log(good - k) + np.log(drawn - k) - np.log(k + 1) - np.log(bad - drawn + k + 1)
    weight = np.concatenate(([0.0], np.cumsum(steps)))
    chance = np.cumsum(np.exp(weight - weight.max()))
    return low + int(np.searchsorted(chance, random.random() * chance[-1], side="right"))


def communication_matrix(parts: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows that go from each part to each shard, given the parts' sizes."""
    random, total = np.random.default_rng(seed), sum(parts)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = []
    for size in parts:
        row, left = [], sum(room)
        for s in range(shards):
            n = hypergeometric(random, room[s], left - room[s], size)
            left -= room[s]
            size -= n
            row.append(n)
        room = [a - b for a, b in zip(room, row)]
        matrix.append(row)
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int = 16, seed: int = 7) -> DataFrame:
    """``rows`` with the columns shard (from 0) and slot, the place in the shard from 0 without gaps.

    Columns of ``rows`` stay as they are, nulls and repeated rows included; only the names
    ``shard`` and ``slot`` must be free.  An empty table gives an empty result.
    """
    record = F.struct("*").alias("record")
    numbered = rows.select(record, F.pmod(F.spark_partition_id(), F.lit(MOST_PARTS)).alias("part"),
                           F.rand(seed).alias("first_draw"), F.rand(seed + 1).alias("second_draw"),
                           F.monotonically_increasing_id().alias("row"))
    held = cut_lineage(numbered)
    sizes = {r["part"]: r["count"] for r in held.groupBy("part").count().collect()}
    if not sizes:
        return rows.withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")})
    parts = [sizes.get(p, 0) for p in range(max(sizes) + 1)]
    ends = [np.cumsum(row).tolist() for row in communication_matrix(parts, shards, seed)]
    dealt = F.get(F.from_json(F.lit(json.dumps(ends)), "array<array<bigint>>"), F.col("part"))

    place = F.row_number().over(Window.partitionBy("part").orderBy("first_draw", "row"))
    # The second order is by a random number too; slices of its range are ordered in tasks of their own.
    slices = max(1, sum(parts) // shards // SLICE_ROWS)
    sent = (held.withColumn("place", place)
            .withColumn("shard", F.size(F.filter(dealt, lambda end: end < F.col("place"))))
            .withColumn("slice", F.floor(F.col("second_draw") * slices)))
    within = F.row_number().over(Window.partitionBy("shard", "slice").orderBy("second_draw", "row")).cast("long") - 1
    if slices == 1:
        return sent.withColumn("slot", within).select("record.*", "shard", "slot")
    sent = cut_lineage(sent)
    counts = sent.groupBy("shard", "slice").agg(F.count(F.lit(1)).alias("n"))
    ahead = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("start", F.coalesce(F.sum("n").over(ahead), F.lit(0))).drop("n")
    return (sent.withColumn("within", within).join(starts, ["shard", "slice"])
            .select("record.*", "shard", (F.col("start") + F.col("within")).alias("slot")))
