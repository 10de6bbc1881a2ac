"""Repeatable splits and error measures of rating predictors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinis.operators.running import running

_HASH_SPAN = float(2 ** 32)


def split_fraction(seed: int, *keys: str) -> Column:
    """A uniform number in [0, 1) that depends only on the keys and the seed.

    It is the first 32 bits of the MD5 of ``seed:key1:key2...``, so the
    split ignores row order and partitioning and any engine with MD5 can
    repeat it.
    """
    text = F.concat_ws(":", F.lit(str(seed)), *[F.col(k).cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(_HASH_SPAN)


def assign_split(df: DataFrame, weights: Sequence[float] = (0.8, 0.2),
                 names: Sequence[str] = ("train", "test"), seed: int = 0,
                 keys: Sequence[str] = ("user_id", "item_id")) -> DataFrame:
    """Add ``side``: rows are assigned to ``names`` in proportion to ``weights``.

    All rows sharing ``keys`` land on the same side.
    """
    total = float(sum(weights))
    frac = split_fraction(seed, *keys)
    side = None
    bound = 0.0
    for w, name in zip(weights[:-1], names[:-1]):
        bound += w / total
        side = F.when(frac < bound, name) if side is None else side.when(frac < bound, name)
    side = F.lit(names[-1]) if side is None else side.otherwise(names[-1])
    return df.withColumn("side", side)


def split_ratings(df: DataFrame, weights: Sequence[float] = (0.8, 0.2), seed: int = 0,
                  keys: Sequence[str] = ("user_id", "item_id")) -> tuple[DataFrame, DataFrame]:
    """Train and test tables of a repeatable split."""
    sided = assign_split(df, weights, ("train", "test"), seed, keys)
    train = sided.where(F.col("side") == "train").drop("side")
    test = sided.where(F.col("side") == "test").drop("side")
    return train, test


def join_predictions(predicted: DataFrame, actual: DataFrame) -> DataFrame:
    """Pair predictions with true ratings on (user, item)."""
    return actual.join(predicted.select("user_id", "item_id", "prediction"),
                       ["user_id", "item_id"])


def rating_rmse(scored: DataFrame, evaluated: DataFrame, n_name: str = "n_rows") -> DataFrame:
    """One row: evaluated rows, rows with a prediction, and RMSE over the latter.

    ``scored`` holds ``rating`` and ``prediction`` of the evaluated rows that
    received a prediction.
    """
    errors = scored.agg(F.count(F.lit(1)).cast("long").alias("n_scored"),
                        F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("rating"), 2))).alias("rmse"))
    n = evaluated.agg(F.count(F.lit(1)).cast("long").alias(n_name))
    return n.crossJoin(errors).select(n_name, "n_scored", "rmse")


def item_mean_rmse(ratings: DataFrame) -> DataFrame:
    """RMSE of predicting each rating by its item's mean rating.

    Per item the squared error around the mean is ``Sxx - Sx^2 / n``, so one
    aggregation per item and one global sum suffice, with no join back.
    """
    per_item = ratings.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("sx"),
        F.sum(F.col("rating") * F.col("rating")).alias("sxx"))
    sse = F.greatest(F.col("sxx") - F.col("sx") * F.col("sx") / F.col("n"), F.lit(0.0))
    return per_item.agg(F.sum("n").cast("long").alias("n"),
                        F.sqrt(F.sum(sse) / F.sum("n")).alias("rmse"))


def recommendation_hits(recommended: DataFrame, targets: DataFrame, depths: Sequence[int]) -> DataFrame:
    """How many recommendations came true, one row per depth ``k``.

    ``recommended`` has ``aid, rn, pkg`` and ``targets`` different ``aid, pkg``.  Only devices
    in both count.  ``precision`` and ``recall`` are null when there is nothing to divide by.
    """
    met = recommended.join(targets.select("aid", "pkg", F.lit(True).alias("hit")), ["aid", "pkg"], "left")
    within = [(k, F.col("rn") <= k) for k in depths]
    per_device = met.groupBy("aid").agg(
        *[F.count(F.when(near, 1)).alias(f"n{k}") for k, near in within],
        *[F.count(F.when(near & F.col("hit"), 1)).alias(f"hits{k}") for k, near in within])
    wanted = targets.groupBy("aid").agg(F.count(F.lit(1)).alias("targets"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
    sums = per_device.join(wanted, "aid").agg(
        F.count(F.lit(1)).alias("devices"), total("targets"), *[total(f"{c}{k}") for k in depths for c in ("n", "hits")])
    rows = sums.select("devices", "targets", F.inline(F.array(*[F.struct(
        F.lit(k).alias("k"), F.col(f"n{k}").alias("recommended"), F.col(f"hits{k}").alias("hits")) for k in depths])))
    share = lambda c: F.try_divide(F.col("hits").cast("double"), F.col(c).cast("double"))
    return rows.select("k", "devices", "targets", "recommended", "hits", share("recommended").alias("precision"),
                       share("targets").alias("recall"))


def area_under_curve(scored: DataFrame, ranges: int | None = None) -> DataFrame:
    """One value ``auc``: the chance that a positive row outscores a negative one, ties counting half.

    ``scored`` has ``score`` and the boolean ``positive``.  Null if one of the two kinds is missing.
    """
    counts = scored.groupBy("score").agg(F.count(F.when(F.col("positive"), 1)).alias("pos"),
                                         F.count(F.when(~F.col("positive"), 1)).alias("neg"))
    placed = running(counts, [], ["score"], {"neg": "sum"}, ranges)
    won = F.col("pos") * (F.col("running_neg") - F.col("neg") / 2)
    return placed.agg(F.try_divide(F.sum(won), F.sum("pos").cast("double") * F.sum("neg")).alias("auc"))
