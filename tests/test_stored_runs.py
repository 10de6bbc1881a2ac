"""Jobs made of stored steps: the nightly report, typed records, chosen models and SQL by name."""

import os

import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.recommendation import ALSModel

from affinis.operators import audience
from affinis.operators.evaluation import area_under_curve, recommendation_hits
from affinis.plans import ads, features, items, nightly, ratings, sql
from affinis.sources.records import bind_records
from affinis.sources.tables import query_tables
from tests.helpers import rows_of

TABLES = ("app_rank", "audience_20", "audience_40", "audience_100", "audience_200", "ctr", "cvr", "audience_ctr", "audience_cvr")


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_nightly_run_repeats_after_a_stop(spark, folder, data_root, scratch, monkeypatch):
    first = dict(nightly.nightly_audience_run(spark, folder).collect())
    assert set(first) == set(TABLES) and first["app_rank"] > 0
    before = {t: rows_of(spark.table(t)) for t in TABLES}
    assert before["audience_cvr"] == rows_of(ads.audience_cvr(spark, folder))

    # A run over other tables stops while it writes its last reports.
    other = os.path.join(data_root, "odd")
    with monkeypatch.context() as stopped:
        stopped.setattr(audience, "audience_ctr", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            nightly.nightly_audience_run(spark, other, root=scratch)
    assert {t: rows_of(spark.table(t)) for t in TABLES} == before
    again = dict(nightly.nightly_audience_run(spark, other, root=scratch).collect())
    assert again == {t: spark.table(t).count() for t in TABLES} != first
    assert rows_of(spark.table("ctr")) == rows_of(ads.offer_ctr(spark, other))


def test_records_that_do_not_fit_are_set_aside(spark, scratch):
    times = ["12", "-7", "007", None, "", " 5", "5.0", "9223372036854775807", "9223372036854775808", "+1", "5\n"]
    write(spark, scratch, "item_log", [("u", None, t, " app", None) for t in times],
          "_col0 string, _col1 string, _col2 string, _col3 string, _col4 boolean")
    found = items.item_action_records(spark, scratch)
    assert {r.day for r in found.collect()} == {12, -7, 7, None, 9223372036854775807} and found.count() == 5
    assert rows_of(spark.table("item_action_records")) == rows_of(found)
    assert {r._col2 for r in spark.table("item_action_quarantine").collect()} == {"", " 5", "5.0", "9223372036854775808", "+1", "5\n"}


@pytest.mark.parametrize("schema, error", [
    ("a string", ValueError), ("a string, n double", TypeError), ("a int, n int", TypeError)])
def test_columns_that_lose_values_fail(spark, schema, error):
    record = spark.createDataFrame([], "name string, amount bigint").schema
    with pytest.raises(error):
        bind_records(spark.createDataFrame([], schema), record, ["a", "n"])


def test_integers_widen(spark):
    record = spark.createDataFrame([], "name string, amount bigint").schema
    bound, unfit = bind_records(spark.createDataFrame([("x", 5)], "a string, n int"), record, ["a", "n"])
    assert bound.schema == record and bound.count() == 1 and unfit.count() == 0


def test_best_setting_is_stored(spark, data_root, scratch):
    data = os.path.join(data_root, "sf0.1")
    path = os.path.join(scratch, "model")
    rows = ratings.als_parameter_search(spark, data, ranks=(5, 10), regs=(0.3,), output=path).collect()
    best = min(rows, key=lambda r: r.rmse)
    sides = ratings.rating_split(spark, data).groupBy("side").agg({"rating": "avg"}).collect()
    mean = next(r[1] for r in sides if r.side == "train")
    spread = ratings.rating_split(spark, data).where("side = 'test'").selectExpr(f"sqrt(avg(pow(rating - {mean}, 2)))").first()[0]
    assert [r.best for r in rows] == [r == best for r in rows] and len({r.n_scored for r in rows}) == 1
    assert best.rmse < spread and ALSModel.load(path).rank == best.rank


def test_classifier_is_stored_and_never_sees_test_rows(spark, scratch, data_root):
    # Made up: every row is there twice, so a row split over both sides would show as odd counts.
    lines = [(f"{i % 2} {1 + i % 2}:1 {3 + i}:0.5",) for i in range(200)] * 2 + [("",), ("# note",)]
    write(spark, scratch, "feature_lines", lines, "line string")
    path = os.path.join(scratch, "model")
    row = features.label_classifier_holdout(spark, scratch, output=path).first()
    assert row.n_train + row.n_test == 400 and row.n_train % 2 == row.n_test % 2 == 0
    assert row.accuracy == row.auc == 1 and LogisticRegressionModel.load(path).numFeatures == 1000
    large = features.label_classifier_holdout(spark, os.path.join(data_root, "sf0.1")).first()
    assert large.auc > 0.85 and abs(large.n_test / (large.n_train + large.n_test) - 0.2) < 0.02


@pytest.mark.parametrize("ranges", [1, 7])
def test_area_under_curve_equals_all_pairs(spark, ranges):
    rows = [(i * 13 % 29 / 7.0, i * i % 5 < 2) for i in range(80)]
    won = [(p > n) + (p == n) / 2 for p, a in rows if a for n, b in rows if not b]
    found = area_under_curve(spark.createDataFrame(rows, "score double, positive boolean"), ranges).first().auc
    assert abs(found - sum(won) / len(won)) < 1e-12
    assert area_under_curve(spark.createDataFrame(rows[:1], "score double, positive boolean")).first().auc is None


def test_hits_count_only_devices_on_both_sides(spark):
    recommended = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y"), ("b", 1, "x"), ("c", 1, "z")], "aid string, rn int, pkg string")
    targets = spark.createDataFrame([("a", "y"), ("a", "w"), ("c", "z"), ("d", "x")], "aid string, pkg string")
    assert [tuple(r) for r in recommendation_hits(recommended, targets, (1, 5)).collect()] == [
        (1, 2, 3, 2, 1, 0.5, 1 / 3), (5, 2, 3, 3, 2, 2 / 3, 2 / 3)]
    assert tuple(recommendation_hits(recommended, targets.limit(0), (1,)).first()) == (1, 0, 0, 0, 0, None, None)


def test_statements_see_only_their_own_folder(spark, scratch):
    for name, value in (("one", 1), ("two", 2)):
        write(spark, os.path.join(scratch, name), "numbers", [(value,)], "n int")
    write(spark, os.path.join(scratch, "one"), "only_here", [(3,)], "n int")
    one, two = (query_tables(spark, os.path.join(scratch, f), "SELECT sum(n) AS n FROM numbers") for f in ("one", "two"))
    assert (one.first().n, two.first().n) == (1, 2)
    assert sql.sql_category_chart(spark, os.path.join(scratch, "one"), "SELECT * FROM only_here, numbers").count() == 1
    with pytest.raises(Exception, match="only_here"):
        query_tables(spark, os.path.join(scratch, "two"), "SELECT * FROM only_here")
    assert not spark.catalog.tableExists("numbers")
