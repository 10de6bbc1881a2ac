"""A rolling install history keyed by (device, app), merged batch by batch.

The history table keeps one row per ``aid, pkg`` with the first and last
install time and the number of install rows.  Merging is an upsert: the
batch is reduced to the same shape, unioned with the current table, and
re-aggregated per key, then keys whose last install is older than the
retention cut-off are expired.  The base is a
:class:`~affinis.sources.versioned.VersionedTable`, so replaying a batch
that was already merged changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from affinis.sources.versioned import EpochDeltas

KEY = ("aid", "pkg")
HISTORY = T.StructType([
    T.StructField("aid", T.StringType()),
    T.StructField("pkg", T.StringType()),
    T.StructField("first_ts", T.TimestampNTZType()),
    T.StructField("last_ts", T.TimestampNTZType()),
    T.StructField("installs", T.LongType()),
])
def complete_installs(events: DataFrame, ts: str) -> DataFrame:
    """Install rows with device, app and time, as ``aid, pkg, ts``."""
    return (events.select("aid", "pkg", F.col(ts).alias("ts"))
            .where(F.col("aid").isNotNull() & F.col("pkg").isNotNull() & F.col("ts").isNotNull()))


def incomplete_installs(events: DataFrame, ts: str) -> DataFrame:
    """Install rows set aside because the device, app or time is missing."""
    return (events.select("aid", "pkg", F.col(ts).alias("ts"))
            .where(F.col("aid").isNull() | F.col("pkg").isNull() | F.col("ts").isNull()))


def summarize_installs(installs: DataFrame) -> DataFrame:
    """Reduce ``aid, pkg, ts`` rows to the history shape."""
    return installs.groupBy(*KEY).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).cast("long").alias("installs"))


def upsert(history: DataFrame, batch: DataFrame, keep_since: dt.datetime | None) -> DataFrame:
    """Merge a batch of ``aid, pkg, ts`` rows into a history table and expire old keys."""
    merged = history.unionByName(summarize_installs(batch)).groupBy(*KEY).agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
        F.sum("installs").cast("long").alias("installs"))
    if keep_since is not None:
        cutoff = F.lit(keep_since).cast("timestamp_ntz")
        merged = merged.where(F.col("last_ts") >= cutoff)
    return merged


def combine(history: DataFrame) -> DataFrame:
    """Fold history-shaped rows with repeated keys into one row per key."""
    return history.groupBy(*KEY).agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
        F.sum("installs").cast("long").alias("installs"))


class InstallHistoryStore:
    """The history under ``root``: a versioned base plus per-epoch deltas.

    Batch jobs :meth:`merge` a batch straight into a new base version (once
    per batch id).  Streams :meth:`add_delta` per epoch, writing only that
    epoch's keys, and :meth:`compact` now and then folds the deltas into the
    base; readers combine the base with the deltas not yet folded in.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.store = EpochDeltas(spark, root, HISTORY, combine)
        self.table = self.store.base

    def current(self, keep_since: dt.datetime | None = None) -> DataFrame:
        """The history, optionally without keys last seen before ``keep_since``."""
        cur = self.store.current()
        if keep_since is not None:
            cur = cur.where(F.col("last_ts") >= F.lit(keep_since).cast("timestamp_ntz"))
        return cur

    def merge(self, batch: DataFrame, batch_id: str, keep_since: dt.datetime | None = None) -> bool:
        """Merge ``aid, pkg, ts`` rows into the base once, expiring keys last seen before ``keep_since``.

        Returns False, changing nothing, for a batch id already merged.
        """
        return self.table.apply(batch_id, lambda cur: upsert(cur, batch, keep_since))

    def add_delta(self, batch: DataFrame, epoch: int) -> None:
        """Store the summary of one epoch's ``aid, pkg, ts`` rows as its delta."""
        self.store.add(summarize_installs(batch), epoch)

    def compact(self, through: int) -> bool:
        """Fold the deltas up to epoch ``through`` into a new base version."""
        return self.store.compact(through)
