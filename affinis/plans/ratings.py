"""Jobs over the raw rating lines: loading, quarantine, neighbourhood CF and ALS."""

from __future__ import annotations

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession

from affinis.operators import evaluation as ev
from affinis.operators import factorization as mf
from affinis.operators import neighbors as knn
from affinis.operators import summaries
from affinis.sources import ratings as parse
from affinis.sources import storage
from affinis.sources.tables import load, read_delimited, save_table, write_text_lines

SPLIT_WEIGHTS = (0.8, 0.2)
SPLIT_SEED = 0
ALS_SEED = 42
RANKS, REGULARIZATIONS = (10, 50), (0.01, 0.1, 0.3)


def rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "rating_lines")


def ratings(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Typed rows of the valid rating lines (lazy)."""
    return parse.valid_ratings(rating_lines(spark, data_dir), strict=strict)


def load_ratings(spark: SparkSession, data_dir: str, strict: bool = False,
                 quarantine: str | None = None) -> DataFrame:
    """Validate every rating line, store the invalid ones aside, return the valid rows.

    With ``strict`` the job fails on the first invalid line instead.
    """
    lines = rating_lines(spark, data_dir)
    if not strict:
        path = quarantine or storage.output_path(spark, "rating_quarantine")
        save_table(parse.invalid_lines(lines), "rating_quarantine", path)
    return parse.valid_ratings(lines, strict=strict)


def rating_line_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every invalid rating line with the first rule it breaks."""
    return parse.invalid_lines(rating_lines(spark, data_dir))


def infer_rating_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines back as headerless comma-separated text with inferred types."""
    path = storage.fresh_path(spark, "rating_lines_text")
    write_text_lines(rating_lines(spark, data_dir), path)
    return read_delimited(spark, path, sep=",")


def describe_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each rating column."""
    return summaries.describe_columns(ratings(spark, data_dir), "user_id", "item_id", "rating")


def rating_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings labelled train or test by a repeatable per-pair split."""
    return ev.assign_split(ratings(spark, data_dir), SPLIT_WEIGHTS, ("train", "test"), SPLIT_SEED)


def item_mean_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of predicting each rating by its item's mean rating."""
    return ev.item_mean_rmse(ratings(spark, data_dir))


def collapsed_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One rating per (user, item), materialized: every neighbourhood step reads it."""
    return storage.materialize(knn.collapse_ratings(ratings(spark, data_dir)))


def user_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of different users over co-rated items."""
    return knn.user_pearson(collapsed_ratings(spark, data_dir))


def user_neighbors(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Each user's two most similar other users."""
    return knn.user_neighbors(knn.neighbor_candidates(collapsed_ratings(spark, data_dir), n), n)


def knn_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated ratings of unrated items from each user's two nearest neighbours."""
    collapsed = collapsed_ratings(spark, data_dir)
    neighbors = knn.user_neighbors(knn.neighbor_candidates(collapsed, 2), 2)
    return knn.knn_estimates(collapsed, neighbors)


def user_knn_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two best-estimated unrated items per user, stored as the recommendations table."""
    valid = load_ratings(spark, data_dir)
    collapsed = storage.materialize(knn.collapse_ratings(valid))
    neighbors = knn.user_neighbors(knn.neighbor_candidates(collapsed, 2), 2)
    recs = knn.knn_recommend(valid, knn.knn_estimates(collapsed, neighbors), 2)
    return save_table(recs, "user_knn_recommendations",
                      storage.output_path(spark, "user_knn_recommendations"))


def _model(spark: SparkSession, data_dir: str, train: DataFrame | None = None) -> ALSModel:
    return mf.als_fit(train if train is not None else ratings(spark, data_dir), seed=ALS_SEED)


def als_top_recommendations(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Train ALS on all valid ratings and store each user's top-``n`` items."""
    valid = load_ratings(spark, data_dir)
    recs = mf.als_recommend(mf.als_fit(valid, seed=ALS_SEED), n)
    return save_table(recs, "als_recommendations", storage.output_path(spark, "als_recommendations"))


def als_training_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training error: every row trains (weights 1/0) and every row is evaluated."""
    rows = ratings(spark, data_dir)
    train, evaluated = ev.split_ratings(rows, (1.0, 0.0), SPLIT_SEED)
    model = _model(spark, data_dir, train)
    scored = mf.als_predict(model, rows)
    return ev.rating_rmse(scored, rows, "n_rows")


def als_holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error with the repeatable 80/20 split."""
    train, test = ev.split_ratings(ratings(spark, data_dir), SPLIT_WEIGHTS, SPLIT_SEED)
    model = _model(spark, data_dir, train)
    scored = mf.als_predict(model, test)
    return ev.rating_rmse(scored, test, "n_test")


def als_score_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction of the model trained on all valid ratings for every rated pair."""
    rows = ratings(spark, data_dir)
    model = _model(spark, data_dir, rows)
    pairs = rows.select("user_id", "item_id").distinct()
    return mf.als_predict(model, pairs).select("user_id", "item_id", "prediction")


def als_model_factors(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Train, save the model for later jobs, and return its factors loaded back."""
    path = output or storage.output_path(spark, "als_model")
    _model(spark, data_dir).write().overwrite().save(path)
    return mf.factor_tables(ALSModel.load(path))


def als_collapsed_training_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training error of ALS fitted to (user, item) mean ratings.

    With repeated, conflicting ratings of a pair no model can fit every row;
    fitting and scoring the pair means shows how well the factors fit.
    """
    collapsed = knn.collapse_ratings(ratings(spark, data_dir))
    model = mf.als_fit(collapsed, seed=ALS_SEED)
    scored = mf.als_predict(model, collapsed)
    return ev.rating_rmse(scored, collapsed, "n_pairs")


def als_parameter_search(spark: SparkSession, data_dir: str, ranks: tuple[int, ...] = RANKS,
                         regs: tuple[float, ...] = REGULARIZATIONS, output: str | None = None) -> DataFrame:
    """Held-out error of every rank and regularization; the best setting's model is stored.

    All settings learn from and are measured on one stored split.  Ratings whose user
    or item isn't in the training rows can't be scored, whatever the setting.  The best
    one then learns from all ratings.  Without any scored row the first setting counts
    as best, and without ratings no model is stored.
    """
    sides = storage.materialize(rating_split(spark, data_dir))
    train, test = (sides.where(sides["side"] == side).drop("side") for side in ("train", "test"))
    for key in ("user_id", "item_id"):
        test = test.join(train.select(key).distinct(), key, "left_semi")
    test = storage.materialize(test)
    n_scored = test.count()

    def error(rank: int, reg: float) -> float | None:
        scored = mf.als_predict(mf.als_fit(train, rank, reg=reg, seed=ALS_SEED), test)
        return ev.rating_rmse(scored, test).first()["rmse"]
    errors = {(rank, reg): error(rank, reg) if n_scored else None for rank in sorted(ranks) for reg in sorted(regs)}
    best = min(errors, key=lambda setting: (errors[setting] or 0.0, setting))
    if not sides.isEmpty():
        model = mf.als_fit(sides.drop("side"), best[0], reg=best[1], seed=ALS_SEED)
        model.write().overwrite().save(output or storage.output_path(spark, "als_best_model"))
    return spark.createDataFrame([(*setting, n_scored, rmse, setting == best) for setting, rmse in errors.items()],
                                 "rank int, reg double, n_scored bigint, rmse double, best boolean")
