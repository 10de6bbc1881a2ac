import pytest
from pyspark.sql import functions as F

from affinis.operators import affinity as sim
from tests.helpers import rows_of

# The edge-case interaction log: one category throughout, cap of 4.
BASKETS = [
    ("u1", "A", 0), ("u1", "B", 1),
    ("u2", "A", 0), ("u2", "A", 2), ("u2", "C", 2),
    ("u3", "B", 5),
    ("u4", "A", 0), ("u4", "B", 0), ("u4", "C", 0), ("u4", "D", 0),
    ("u5", "A", 0), ("u5", "B", 0), ("u5", "C", 0), ("u5", "D", 0), ("u5", "E", 0),
    ("u6", "B", 0), ("u6", "C", 3), ("u6", "A", None),
    (None, "C", 1),
]
SCHEMA = "user_id string, item_id string, t long"


@pytest.fixture
def log(spark):
    return spark.createDataFrame(BASKETS, SCHEMA)


def test_capped_ranking_matches_hand_computed_scores(log):
    ranked = sim.cooccurrence_rank(log, above=1, below=4, cap=4)
    assert rows_of(ranked) == sorted([
        ("A", "C", -0.305216, 1), ("A", "B", -0.630174, 2),
        ("A", "A", -0.955731, 3), ("A", "A", -0.955731, 4),
        ("B", "A", -0.630174, 1), ("B", "C", -0.882749, 2),
        ("C", "A", -0.305216, 1), ("C", "B", -0.882749, 2),
    ], key=repr)


def test_capped_popularity_keeps_cap_and_null_users(log):
    scored = sim.entries_with_activity(log)
    pop = dict(sim.capped_popularity(scored, 4).collect())
    assert pop == {"A": 5, "B": 4, "C": 4, "D": 1, "E": 0}


def test_pair_volume_counts_pairs_before_expanding(log):
    vol = sim.pair_volume(log, above=1, below=4).first()
    # u1: m=2 -> 1, u2: m=3 -> 3, u6: n=3 but m=2 -> 1.
    assert (vol.pairs, vol.devices, vol.basket_rows) == (5, 3, 7)


def test_distinct_pairs_drop_same_item_rows(log):
    ranked = sim.cooccurrence_rank(log, above=1, below=4, cap=4, same_item_pairs=False)
    assert ranked.where(F.col("item_id") == F.col("neighbor_id")).count() == 0
    assert ranked.count() == 6


# Made-up clicks of four users.
CLICKS = [(1, 10, "2021-03-01"), (1, 20, "2021-03-04"), (2, 10, "2021-03-10"), (2, 20, "2021-03-02"),
          (2, 30, "2021-03-02"), (3, 30, "2021-03-05"), (3, 20, "2021-03-06"), (4, 10, "2021-03-09")]


def click_log(spark):
    clicks = spark.createDataFrame(CLICKS, "user_id int, item_id int, day string")
    return clicks.withColumn("day", F.to_date("day"))


def test_uncapped_scores_of_the_click_log(spark):
    log = click_log(spark).select("user_id", "item_id", F.unix_date("day").cast("long").alias("t"))
    pairs = sim.cooccurrence_pairs(log, above=None, below=None, cap=None)
    got = {(r.item_a, r.item_b): (round(r.weight, 6), r.score) for r in pairs.collect()}
    assert got == {(10, 20): (0.708527, -0.626765), (10, 30): (0.184552, -1.122958), (20, 30): (2.708916, 0.04372)}


def test_click_pairs_and_signed_gaps(spark):
    got = {(r.user_id, r.item1, r.item2, r.gap) for r in sim.ordered_pairs_with_gap(click_log(spark)).collect()}
    half = {(1, 10, 20, -3), (2, 10, 20, 8), (2, 10, 30, 8), (2, 20, 30, 0), (3, 20, 30, 1)}
    assert got == half | {(u, b, a, -g) for u, a, b, g in half}


def test_blocked_expansion_equals_array_expansion(spark):
    # A made-up hot user with many entries next to small users.
    rows = [("hot", f"i{k % 7}", k % 5) for k in range(60)]
    rows += [("hot", "i1", 2)] * 3 + [("a", "i1", 0), ("a", "i2", 4), ("b", "i3", 1), ("b", "i3", 1)]
    log = spark.createDataFrame(rows, SCHEMA)
    baskets = sim._complete(sim.interaction_entries(log))
    expected = rows_of(sim.bounded_pair_weights(baskets))
    for block in (1, 3, 1000):
        got = rows_of(sim.unbounded_pair_weights(baskets, block_size=block))
        assert got == expected


def test_scores_are_symmetric_and_shift_invariant(log):
    ranked = sim.cooccurrence_rank(log, above=1, below=4, cap=4)
    shifted = sim.cooccurrence_rank(log.withColumn("t", F.col("t") + 1000), above=1, below=4, cap=4)
    assert rows_of(ranked) == rows_of(shifted)
    edges = {(r.item_id, r.neighbor_id): r.score for r in ranked.collect()}
    assert all(edges[(b, a)] == s for (a, b), s in edges.items())


def test_ranks_have_no_gaps(log):
    ranked = sim.cooccurrence_rank(log, above=1, below=4, cap=4)
    per_item = ranked.groupBy("item_id").agg(F.max("rn").alias("m"), F.count("*").alias("n"))
    assert per_item.where(F.col("m") != F.col("n")).count() == 0


def test_similar_recommendations_exclude_owned(spark, log):
    ranked = sim.cooccurrence_rank(log, above=1, below=4, cap=4)
    installs = spark.createDataFrame([("d1", "A"), ("d1", "B"), ("d2", "C"), (None, "A")],
                                     "aid string, pkg string")
    recs = {(r.aid, r.pkg) for r in sim.recommend_similar(installs, ranked, 20, 10).collect()}
    assert recs == {("d1", "C"), ("d2", "A"), ("d2", "B")}


def test_category_affinity_filters_by_case_sensitive_pattern(spark):
    rows = [(u, i, t, "game_x") for u, i, t in BASKETS] + [("u1", "Z", 0, "Game_x"), ("u1", "Y", 0, None)]
    log = spark.createDataFrame(rows, SCHEMA + ", category string")
    ranked = sim.category_affinity(log, "^game_", cap=4)
    assert rows_of(ranked) == rows_of(sim.cooccurrence_rank(
        spark.createDataFrame(BASKETS, SCHEMA), above=1, below=4, cap=4))


def test_item_affinity_counts_popularity_over_unflagged_rows(spark):
    rows = [("a", "x", 0, True), ("a", "y", 1, True), ("b", "x", 0, False), ("b", "y", 0, None)]
    log = spark.createDataFrame(rows, SCHEMA + ", ok boolean")
    got = {(r.item_id, r.neighbor_id): (r.score, r.rn) for r in sim.item_affinity(log, "ok").collect()}
    # w = 1 / log10(3) / 2; N(x) = N(y) = 2.
    import math
    score = round(math.log10(1 / math.log10(3) / 2 / 2), 6)
    assert got == {("x", "y"): (score, 1), ("y", "x"): (score, 1)}


def test_hot_group_pairs_spread_over_tasks(spark):
    from affinis.operators import pairs

    # A made-up hot user with 60 distinct entries, split into blocks of 8.
    rows = [("hot", f"i{k}", 0, 1, 60) for k in range(60)]
    entries = spark.createDataFrame(rows, "user_id string, item_id string, t long, c long, n long")
    out = pairs.blocked_pairs(entries, "user_id", ("item_id", "t"), ("item_id", "t"), "n", block_size=8)
    tasks = out.select(F.spark_partition_id().alias("p")).distinct().count()
    assert out.count() == 60 * 59 // 2 and tasks > 1
    assert out.where(F.col("x.item_id") >= F.col("y.item_id")).count() == 0


def test_ranked_items_are_those_of_the_ranking(spark):
    # "alone" has one complete row beside one without a time, "twice" repeats a row, "busy" is over the limit.
    rows = [("alone", "a", 1), ("alone", "b", None), ("twice", "c", 1), ("twice", "c", 1), ("pair", "d", 1),
            ("pair", "e", 2), (None, "f", 1), (None, "f", 2)] + [("busy", "g", t) for t in range(50)]
    log = spark.createDataFrame(rows, "user_id string, item_id string, t long")
    found = {r.item_id for r in sim.ranked_items(log).collect()}
    assert found == {"c", "d", "e"}
    assert found == {r.item_id for r in sim.cooccurrence_rank(log).collect()}


def test_one_hot_item_is_ranked_by_several_tasks(spark):
    # Made-up edges: almost all lead to one item, and scores tie in groups of ten.
    edges = spark.range(2000).select(
        F.format_string("i%05d", "id").alias("item_id"),
        F.when(F.col("id") % 50 == 0, F.lit("cold")).when(F.col("id") % 50 == 1, F.lit(None))
        .otherwise(F.lit("hot")).alias("neighbor_id"),
        (-F.floor(F.col("id") / 10)).cast("double").alias("score"))
    ranked = sim.rank_across(edges, "neighbor_id", "item_id", ranges=8)
    assert rows_of(ranked) == rows_of(sim.rank_within(edges, "neighbor_id", "item_id"))
    spread = edges.repartitionByRange(8, "neighbor_id", F.desc("score"), "item_id")
    assert spread.where("neighbor_id = 'hot'").select(F.spark_partition_id()).distinct().count() > 4
