from pyspark.ml.linalg import SparseVector, Vectors

from affinis.functions import vectors as V
from affinis.operators import evaluation as ev
from affinis.operators import affinity as sim
from affinis.operators import summaries
from affinis.sources import tables

SCHEMA = "user_id string, item_id string, t long"


def test_activity_bounds(spark):
    rows = [("a", "x", 1)] + [("b", "x", k) for k in range(3)] + [("c", "y", k) for k in range(5)] \
        + [(None, "z", 1), (None, "z", 2)]
    log = spark.createDataFrame(rows, SCHEMA)
    active = {r.user_id for r in sim.keep_active_users(log, 1, 5).collect()}
    assert active == {"b"}
    kept = sim.drop_heavy_users(log, 3).collect()
    assert sorted({r.user_id for r in kept}, key=str) == [None, "a", "b"]
    assert len(kept) == 6
    assert {r.user_id for r in sim.drop_heavy_users(log, 1).collect()} == {None, "a"}


def test_much_repeated_clicks_pair_without_overflow(spark):
    clicks = spark.range(100_000).selectExpr("'u' AS user_id", "IF(id % 2 = 0, 'a', 'b') AS item_id",
                                             "DATE'2024-03-28' AS day")
    gaps = sim.ordered_pairs_with_gap(clicks)
    assert gaps.where("item1 = 'a'").limit(20_001).count() == 20_001


def test_user_baskets_keep_repeats_in_order(spark):
    log = spark.createDataFrame([("u", "b", 2), ("u", "a", 5), ("u", "a", 5)], SCHEMA)
    items = sim.user_baskets(log).first().items
    assert [(e.item_id, e.t) for e in items] == [("a", 5), ("a", 5), ("b", 2)]


def test_sql_over_views(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    out = tables.sql_over_views(spark, "SELECT v FROM left_view WHERE k > 1", left_view=df)
    assert [r.v for r in out.collect()] == ["b"]


def test_sort_descending_keeps_nulls_first(spark):
    df = spark.createDataFrame([(3,), (None,), (7,), (1,)], "x int")
    assert [r.x for r in summaries.sort_descending(df, "x", 3).collect()] == [None, 7, 3]


def test_describe_columns_is_typed(spark):
    df = spark.createDataFrame([(1, 2.0), (3, None)], "a int, b double")
    got = {r.column: r for r in summaries.describe_columns(df, "a", "b").collect()}
    assert (got["a"]["count"], got["a"].mean, got["a"]["min"]) == (2, 2.0, 1.0)
    assert got["b"]["count"] == 1 and got["b"].stddev is None


def test_join_predictions_and_rmse(spark):
    actual = spark.createDataFrame([(1, 1, 4.0), (1, 2, 2.0), (2, 1, 3.0)], "user_id int, item_id int, rating double")
    predicted = spark.createDataFrame([(1, 1, 3.0), (1, 2, 2.0)], "user_id int, item_id int, prediction double")
    out = ev.rating_rmse(ev.join_predictions(predicted, actual), actual).first()
    assert (out.n_rows, out.n_scored) == (3, 2) and abs(out.rmse - 0.5 ** 0.5) < 1e-12


def test_labeled_vectors_dense_and_sparse(spark):
    df = spark.createDataFrame([(1, [2.0, 0.0, 8.0])], "label int, embedding array<float>")
    dense = V.labeled_vectors(df, "label", "embedding").first()
    assert dense.label == 1.0 and dense.features == Vectors.dense([2.0, 0.0, 8.0])
    sparse = V.labeled_vectors(df, "label", "embedding", sparse=True).first()
    assert (sparse["size"], sparse.indices, sparse["values"]) == (3, [0, 2], [2.0, 8.0])


def test_vector_component_reads_both_forms(spark):
    df = spark.createDataFrame([(Vectors.dense([2.0, 0.0, 8.0]),), (SparseVector(3, [0, 2], [2.0, 8.0]),)],
                               ["features"])
    assert [r.e for r in df.select(V.vector_component("features", 0).alias("e")).collect()] == [2.0, 2.0]
    assert [r.e for r in df.select(V.vector_component("features", 1).alias("e")).collect()] == [0.0, 0.0]
