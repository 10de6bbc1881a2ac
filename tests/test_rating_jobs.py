"""Job-level checks of the factorization and split jobs, which have no fixed output."""

import os

import pytest
from pyspark.sql import functions as F

from affinis.plans import ratings


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.01")


def test_training_rmse_scores_every_row(spark, small):
    out = ratings.als_training_rmse(spark, small).first()
    valid = ratings.ratings(spark, small).count()
    assert out.n_rows == out.n_scored == valid and out.rmse >= 0


def test_holdout_split_share(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    out = ratings.als_holdout_rmse(spark, folder).first()
    valid = ratings.ratings(spark, folder).count()
    assert out.n_scored <= out.n_test
    assert abs(out.n_test / valid - 0.2) <= 0.01


def test_recommendations_two_per_user(spark, small):
    recs = ratings.als_top_recommendations(spark, small)
    users = ratings.ratings(spark, small).select("user_id").distinct().count()
    per_user = recs.groupBy("user_id").agg(F.collect_set("rn").alias("rns")).collect()
    assert len(per_user) == users and all(sorted(r.rns) == [1, 2] for r in per_user)


def test_scores_cover_each_rated_pair(spark, small):
    scored = ratings.als_score_ratings(spark, small)
    pairs = ratings.ratings(spark, small).select("user_id", "item_id").distinct()
    assert scored.count() == pairs.count()
    assert scored.join(pairs, ["user_id", "item_id"], "left_anti").count() == 0


def test_factors_saved_and_loaded(spark, small, scratch):
    factors = ratings.als_model_factors(spark, small, output=os.path.join(scratch, "model"))
    rows = ratings.ratings(spark, small)
    expected = rows.select("user_id").distinct().count() + rows.select("item_id").distinct().count()
    assert factors.count() == expected
    assert factors.where(F.size("features") != 50).count() == 0


def test_strict_load_fails_on_quarantined_lines(spark, small):
    assert ratings.rating_line_errors(spark, small).count() > 0
    with pytest.raises(Exception):
        ratings.load_ratings(spark, small, strict=True).count()


def test_collapsed_training_error_is_small(spark, small):
    out = ratings.als_collapsed_training_rmse(spark, small).first()
    pairs = ratings.ratings(spark, small).select("user_id", "item_id").distinct().count()
    assert out.n_pairs == out.n_scored == pairs and out.rmse < 0.1


def test_inferred_schema_reads_every_nonempty_line(spark, small):
    df = ratings.infer_rating_schema(spark, small)
    lines = ratings.rating_lines(spark, small).where("line != ''").count()
    assert df.count() == lines and len(df.columns) >= 1
    assert {f.dataType.typeName() for f in df.schema.fields} <= {"string", "integer", "long", "double"}
