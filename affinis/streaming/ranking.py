"""A co-occurrence ranking that follows its log by what each batch changes.

A batch changes the baskets of its own users only.  What these users added to
pair weights and to item popularity before the batch is subtracted, what they
add now is added, and both differences are stored per epoch.  Then only the
lists in which some score may have changed are ranked again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from affinis.operators import affinity as sim
from affinis.sources import schemas
from affinis.sources.storage import materialize
from affinis.sources.versioned import EpochDeltas, VersionedTable

ENTRIES = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("t", T.LongType()),
    T.StructField("c", T.LongType()),
])
PAIRS = T.StructType([
    T.StructField("item_a", T.StringType()),
    T.StructField("item_b", T.StringType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("row_pairs", T.LongType()),
])
POPULARITY = T.StructType([
    T.StructField("item_id", T.StringType()),
    T.StructField("pop", T.LongType()),
])


def sum_entries(entries: DataFrame) -> DataFrame:
    return entries.groupBy("user_id", "item_id", "t").agg(F.sum("c").cast("long").alias("c"))


def sum_pairs(pairs: DataFrame) -> DataFrame:
    """Weights per pair; a pair that no row supports any more is gone, rounding residue included."""
    return pairs.groupBy("item_a", "item_b").agg(
        F.sum("weight").alias("weight"), F.sum("row_pairs").cast("long").alias("row_pairs")).where("row_pairs > 0")


def sum_popularity(counts: DataFrame) -> DataFrame:
    return counts.groupBy("item_id").agg(F.sum("pop").cast("long").alias("pop"))


class RankingUpkeep:
    """The ranking under ``root`` of all entries seen, with bounds as in :func:`affinity.cooccurrence_rank`."""

    def __init__(self, spark: SparkSession, root: str, above: int, below: int, cap: int):
        self.above, self.below, self.cap = above, below, cap
        self.entries = EpochDeltas(spark, f"{root}/entries", ENTRIES, sum_entries)
        self.pairs = EpochDeltas(spark, f"{root}/pairs", PAIRS, sum_pairs)
        self.popularity = EpochDeltas(spark, f"{root}/popularity", POPULARITY, sum_popularity)
        self.ranking = VersionedTable(spark, f"{root}/ranking", schemas.RANKED_EDGES)

    def _contributions(self, entries: DataFrame) -> tuple[DataFrame, DataFrame]:
        scored = materialize(sim.entries_with_activity(entries=entries))
        baskets = sim.basket_entries(scored, self.above, self.below).select("user_id", *sim.ENTRY_FIELDS)
        return sim.bounded_pair_weights(baskets), sim.capped_popularity(scored, self.cap)

    def update(self, entries: DataFrame, epoch: int) -> None:
        """Take in the entries of one batch; an epoch that was applied before changes nothing."""
        applied = self.ranking.applied()
        if str(epoch) in applied:
            return
        fresh = materialize(entries)
        if not applied:  # Everything is new.
            pairs, popularity = self._contributions(fresh)
            for state, rows in ((self.entries, fresh), (self.pairs, pairs), (self.popularity, popularity)):
                state.add(rows, epoch)
            self.ranking.apply(str(epoch), lambda _: sim.rank_by_source(sim.symmetrize(self._scores())))
            return
        # The null user has no basket, but its rows count in popularity.
        users = fresh.select(F.col("user_id").alias("of")).distinct()
        known = self.entries.before(epoch)
        old = materialize(known.join(users, F.col("user_id").eqNullSafe(F.col("of")), "left_semi"))
        (pairs, popularity), (gone_pairs, gone_popularity) = (
            self._contributions(rows) for rows in (sum_entries(old.unionByName(fresh)), old))
        self.entries.add(fresh, epoch)
        minus = gone_pairs.withColumns({"weight": -F.col("weight"), "row_pairs": -F.col("row_pairs")})
        self.pairs.add(pairs.unionByName(minus).groupBy("item_a", "item_b").agg(
            F.sum("weight").alias("weight"), F.sum("row_pairs").alias("row_pairs")).where("weight <> 0 or row_pairs <> 0"), epoch)
        self.popularity.add(popularity.unionByName(gone_popularity.withColumn("pop", -F.col("pop")))
                            .groupBy("item_id").agg(F.sum("pop").alias("pop")).where("pop <> 0"), epoch)
        self.ranking.apply(str(epoch), lambda ranking: self._rerank(ranking, epoch))

    def _scores(self) -> DataFrame:
        return sim.score_pairs(self.pairs.current(), self.popularity.current())

    def _rerank(self, ranking: DataFrame, epoch: int) -> DataFrame:
        changed = self.popularity.delta(epoch).select(F.col("item_id").alias("changed"))
        edges = materialize(sim.symmetrize(self._scores()))
        # A new popularity changes an item's scores in its own list and in those of all its neighbours.
        near = edges.join(changed, F.col("neighbor_id") == F.col("changed"), "left_semi").select("item_id")
        ends = self.pairs.delta(epoch).select(F.explode(F.array("item_a", "item_b")).alias("item_id"))
        own = edges.join(changed, F.col("item_id") == F.col("changed"), "left_semi").select("item_id")
        affected = materialize(near.unionByName(own).unionByName(ends).distinct())
        again = sim.rank_by_source(edges.join(affected, "item_id", "left_semi"))
        return ranking.join(affected, "item_id", "left_anti").unionByName(again)

    def compact(self, epoch: int) -> None:
        for state in (self.entries, self.pairs, self.popularity):
            state.compact(epoch)
