"""Enumerate pairs of rows that share a group (a user's basket, an item's raters).

Pair enumeration is quadratic in the size of a group, so where a group can
be large the work has to be spread over many tasks instead of landing on
the one task that owns the group's key.  Two strategies are offered:

* :func:`bounded_pairs` gathers each group into one array and expands it
  with generators.  It is the cheapest plan and is used where the caller
  has already bounded the group size (an activity cap).
* :func:`blocked_pairs` is a self-join on the group key that first splits
  every large group into blocks of at most ``block_size`` entries.  Each
  block pair becomes its own join key, so one hot group is processed by
  ``B * (B + 1) / 2`` tasks of bounded size instead of a single task, and
  groups below ``block_size`` entries join exactly as a plain self-join.

Both expect *entries*: rows that are already distinct within the group
(usually pre-aggregated with a multiplicity column), so identical rows cost
one entry instead of one row each.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinis.sources.storage import materialize

# Entries per block of a split group; a block pair yields at most
# block_size ** 2 candidate pairs for one task.
DEFAULT_BLOCK_SIZE = 512


def shuffle_partitions(spark) -> int:
    setting = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        return int(setting)
    except ValueError:
        return spark.sparkContext.defaultParallelism


def bounded_pairs(entries: DataFrame, group: str, fields: Sequence[str],
                  carry: Mapping[str, Column] | None = None) -> DataFrame:
    """All unordered pairs of entries of each group, each entry with itself included.

    Returns ``group, x, y, same`` plus the ``carry`` aggregates of the group,
    where ``x`` and ``y`` are structs of ``fields`` and ``same`` marks the
    pair of an entry with itself.  Only for groups whose size the caller has
    bounded.
    """
    carry = dict(carry or {})
    baskets = entries.groupBy(group).agg(
        F.collect_list(F.struct(*fields)).alias("_e"),
        *[agg.alias(name) for name, agg in carry.items()])
    positioned = baskets.select(group, *carry, "_e", F.posexplode("_e").alias("_i", "x"))
    expanded = positioned.select(
        group, *carry, "_e", "_i", "x",
        F.explode(F.sequence(F.col("_i"), F.size("_e") - 1)).alias("_j"))
    return expanded.select(
        group, *carry, "x", F.col("_e")[F.col("_j")].alias("y"),
        (F.col("_i") == F.col("_j")).alias("same"))


def blocked_pairs(entries: DataFrame, group: str, fields: Sequence[str],
                  order: Sequence[str], size_col: str,
                  block_size: int = DEFAULT_BLOCK_SIZE, materialized: bool = False) -> DataFrame:
    """All unordered pairs of *different* entries of each group, oriented ``x < y``.

    ``order`` names fields that are unique within a group and give each
    pair its direction (``x`` before ``y`` in that order); ``size_col`` holds the number of entries
    of the entry's group.  Returns ``group, x, y`` with ``x`` and ``y``
    structs of ``fields``.  Both sides of the self-join read one written
    copy of the keyed entries (pass ``materialized=True`` when the input is
    already a written table), so the input is computed once and a lost
    executor re-reads files instead of recomputing the input.
    """
    blocks = F.greatest(F.lit(1), F.ceil(F.col(size_col) / F.lit(float(block_size)))).cast("int")
    keyed = (entries
             .withColumn("_nb", blocks)
             .withColumn("_blk", F.pmod(F.xxhash64(*order), F.col("_nb")).cast("int"))
             .withColumn("_rec", F.struct(*fields))
             .withColumn("_key", F.struct(*order)))
    if not materialized:
        keyed = materialize(keyed)
    left = keyed.select(
        group, F.col("_blk").alias("_p"),
        F.explode(F.sequence(F.col("_blk"), F.col("_nb") - 1)).alias("_q"),
        F.col("_rec").alias("x"), F.col("_key").alias("_kx"))
    right = keyed.select(
        group, F.explode(F.sequence(F.lit(0), F.col("_blk"))).alias("_p"),
        F.col("_blk").alias("_q"),
        F.col("_rec").alias("y"), F.col("_key").alias("_ky"))
    # The join's input is small next to its output (a block pair yields up to
    # block_size ** 2 rows), so adaptive coalescing by input size would pack
    # many block pairs into one task.  An explicit partition count is never
    # coalesced: block pairs stay spread over the session's shuffle partitions.
    parts = shuffle_partitions(entries.sparkSession)
    keys = [group, "_p", "_q"]
    joined = left.repartition(parts, *keys).join(right.repartition(parts, *keys), keys)
    # Within a block the filter keeps x < y; across blocks every pair occurs
    # once in either orientation, so orient it by the keys.
    forward = F.col("_kx") < F.col("_ky")
    return (joined
            .where((F.col("_p") < F.col("_q")) | forward)
            .select(group, F.when(forward, F.col("x")).otherwise(F.col("y")).alias("x"),
                    F.when(forward, F.col("y")).otherwise(F.col("x")).alias("y")))


def blocked_match(left: DataFrame, right: DataFrame, key: str, left_id: str, right_id: str,
                  block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Every row of ``left`` with every row of ``right`` that has the same ``key``.

    Rows of a frequent key are split into blocks by their id on both sides, and
    each pair of blocks is joined on its own, as in :func:`blocked_pairs`.  Both
    sides are read twice, so they should be written tables or filters of them.
    """
    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / block_size).cast("int").alias(name))
    counts = blocks(left, "_m").join(blocks(right, "_n"), key)
    parts, keys = shuffle_partitions(left.sparkSession), [key, "_p", "_q"]

    def dealt(rows: DataFrame, id_col: str, own: tuple[str, str], other: tuple[str, str]) -> DataFrame:
        return (rows.join(counts, key)
                .withColumn(own[0], F.pmod(F.xxhash64(id_col), F.col(own[1])).cast("int"))
                .withColumn(other[0], F.explode(F.sequence(F.lit(0), F.col(other[1]) - 1)))
                .drop("_m", "_n").repartition(parts, *keys))
    return (dealt(left, left_id, ("_p", "_m"), ("_q", "_n"))
            .join(dealt(right, right_id, ("_q", "_n"), ("_p", "_m")), keys).drop("_p", "_q"))
