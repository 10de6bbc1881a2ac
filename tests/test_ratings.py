import pytest
from pyspark.errors import PySparkException

from affinis.operators import evaluation as ev
from affinis.sources import ratings as parse


@pytest.fixture
def lines(spark):
    # Made-up lines covering each way a line can be invalid.
    rows = ["1,101,5", "2,102,3.5", "1,2", "1,2,3,4", "1,2,", "a,2,3", "", "1, 2,3",
            "3,4,NaN", "99999999999,1,1", "-7,0012,4.0", "1,2,3;"]
    return spark.createDataFrame([(r,) for r in rows], "line string")


def test_valid_lines_are_typed(lines):
    got = sorted(tuple(r) for r in parse.valid_ratings(lines).collect())
    assert got == [(-7, 12, 4.0), (1, 101, 5.0), (2, 102, 3.5)]


def test_invalid_lines_get_first_reason(lines):
    got = dict((r.line, r.reason) for r in parse.invalid_lines(lines).collect())
    assert got == {"1,2": "field_count", "1,2,3,4": "field_count", "1,2,": "bad_rating",
                   "a,2,3": "bad_user", "": "field_count", "1, 2,3": "bad_item",
                   "3,4,NaN": "bad_rating", "99999999999,1,1": "bad_user", "1,2,3;": "bad_rating"}


@pytest.mark.parametrize("bad", ["1,2", "1,2,3,4", "1,2,", "a,2,3"])
def test_strict_mode_fails_on_each_bad_line(spark, bad):
    df = spark.createDataFrame([("1,2,3",), (bad,)], "line string")
    with pytest.raises(PySparkException):
        parse.valid_ratings(df, strict=True).select("user_id").count()


def test_split_is_repeatable_disjoint_and_complete(spark):
    rows = [(u, i, 1.0) for u in range(60) for i in range(50)] + [(3, 4, 2.0)]
    df = spark.createDataFrame(rows, "user_id int, item_id int, rating double")
    a = ev.assign_split(df, seed=0)
    b = ev.assign_split(df.repartition(7).orderBy("rating"), seed=0)
    sides_a = {(r.user_id, r.item_id, r.rating): r.side for r in a.collect()}
    sides_b = {(r.user_id, r.item_id, r.rating): r.side for r in b.collect()}
    assert sides_a == sides_b and len(sides_a) == len(rows)
    assert sides_a[(3, 4, 1.0)] == sides_a[(3, 4, 2.0)]
    share = sum(s == "test" for s in sides_a.values()) / len(sides_a)
    assert abs(share - 0.2) < 0.03
    train, test = ev.split_ratings(df, (1.0, 0.0))
    assert test.count() == 0 and train.count() == len(rows)


def test_item_mean_rmse_matches_direct_formula(spark):
    rows = [(1, 1, 1.0), (2, 1, 3.0), (3, 2, 4.0), (1, 2, 4.0), (2, 3, 2.0)]
    df = spark.createDataFrame(rows, "user_id int, item_id int, rating double")
    got = ev.item_mean_rmse(df).first()
    assert got.n == 5 and abs(got.rmse - (2 / 5) ** 0.5) < 1e-12


def test_read_ratings_from_text_files(spark, scratch):
    import os

    path = os.path.join(scratch, "ratings_txt")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.txt"), "w") as fh:
        fh.write("1,101,5\n2,102,3.5\n")
    got = sorted(tuple(r) for r in parse.read_ratings(spark, path).collect())
    assert got == [(1, 101, 5.0), (2, 102, 3.5)]
    with open(os.path.join(path, "part-1.txt"), "w") as fh:
        fh.write("1,2,\n")
    with pytest.raises(PySparkException):
        parse.read_ratings(spark, path).count()
    assert parse.read_ratings(spark, path, strict=False).count() == 2
