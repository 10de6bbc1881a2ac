"""Jobs over the app run log: game-app co-run affinity and run-log reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinis.functions.scores import day_of_epoch_seconds
from affinis.operators import affinity as sim
from affinis.operators import factorization as mf
from affinis.operators import summaries
from affinis.operators.dictionary import count_items, encode_edges, item_dictionary
from affinis.sources import schemas, storage
from affinis.sources.tables import load, number_range, save_table

GAME_PATTERN = "^game_"
# Devices need more than ACTIVE_ABOVE and fewer than ACTIVE_BELOW game rows
# to form pairs; devices above POPULARITY_CAP are left out of popularity.
ACTIVE_ABOVE = 1
ACTIVE_BELOW = 50
POPULARITY_CAP = 50
AUDIENCE_NEIGHBORS = 20


def app_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "app_runs")


def interaction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run log in the standard interaction schema, rows without app or time dropped."""
    runs = app_runs(spark, data_dir)
    return (sim.drop_incomplete(runs, "pkgname", "uptime")
            .select(F.col("aid").alias("user_id"), F.col("pkgname").alias("item_id"),
                    F.col("uptime").cast("long").alias("t"), F.col("gp").alias("category")))


def game_log(runs: DataFrame, pattern: str = GAME_PATTERN) -> DataFrame:
    """Game rows of the run log as ``user_id, item_id, t`` with ``t`` in days."""
    return (sim.filter_category(runs, "gp", pattern)
            .select(F.col("aid").alias("user_id"), F.col("pkgname").alias("item_id"),
                    day_of_epoch_seconds("uptime").alias("t")))


def game_pairs(spark: SparkSession, data_dir: str, same_item_pairs: bool = True) -> DataFrame:
    log = game_log(app_runs(spark, data_dir))
    return sim.cooccurrence_pairs(log, above=ACTIVE_ABOVE, below=ACTIVE_BELOW,
                                  cap=POPULARITY_CAP, same_item_pairs=same_item_pairs)


def game_ranking(spark: SparkSession, data_dir: str, top_k: int | None = None) -> DataFrame:
    """The game-app affinity ranking as a lazy plan (not stored)."""
    return sim.rank_by_source(sim.symmetrize(game_pairs(spark, data_dir)), top_k)


def rank_games(log: DataFrame | None = None, entries: DataFrame | None = None, top_k: int | None = None) -> DataFrame:
    """The game ranking over any game log, or over its entries with their counts."""
    return sim.cooccurrence_rank(log, entries=entries, above=ACTIVE_ABOVE, below=ACTIVE_BELOW, cap=POPULARITY_CAP,
                                 top_k=top_k)


def game_app_corun_rank(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Rank every game app's co-run neighbours and store the ranked table.

    The table is written in overwrite mode, so a rerun (also after a stop,
    whose uncommitted files Spark discards) replaces earlier output.
    """
    path = output or storage.output_path(spark, "game_app_corun_rank")
    game_ranking(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.schema(schemas.RANKED_EDGES).parquet(path)


def game_app_top_neighbors(spark: SparkSession, data_dir: str, k: int = AUDIENCE_NEIGHBORS) -> DataFrame:
    """Each game app's ``k`` closest neighbours, as the audience reports use them."""
    return game_ranking(spark, data_dir, top_k=k)


def corun_rank_changes(spark: SparkSession, data_dir: str, k: int = AUDIENCE_NEIGHBORS) -> DataFrame:
    """How the newest logged day changed each game app's ``k`` nearest neighbours.

    One row per neighbour that came, went (null rank on one side) or moved.  The
    log is read once: its rows are counted per day first, those of other
    categories only to learn the newest day, and both rankings start from the counts.
    """
    runs = app_runs(spark, data_dir)
    game = F.coalesce(F.col("gp").rlike(GAME_PATTERN), F.lit(False))
    of_game = lambda c: F.when(game, c)
    daily = storage.materialize(runs.groupBy(
        game.alias("game"), "dt", of_game(F.col("aid")).alias("user_id"), of_game(F.col("pkgname")).alias("item_id"),
        of_game(day_of_epoch_seconds("uptime")).alias("t")).agg(F.count(F.lit(1)).alias("c")))
    newest = daily.agg(F.max("dt")).first()[0]

    def nearest(rows: DataFrame, name: str) -> DataFrame:
        entries = rows.where("game").groupBy("user_id", "item_id", "t").agg(F.sum("c").alias("c"))
        ranked = rank_games(entries=entries, top_k=k).where("neighbor_id <> item_id")
        return ranked.select("item_id", "neighbor_id", F.col("rn").alias(name))
    old = nearest(daily.where(F.col("dt") < newest), "old_rn")
    return old.join(nearest(daily, "new_rn"), ["item_id", "neighbor_id"], "full").where("not old_rn <=> new_rn")


def game_app_rank_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """The game ranking re-ranked within the second app."""
    edges = game_ranking(spark, data_dir).drop("rn")
    return sim.rank_by_target(edges)


def game_app_corun_rank_distinct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The game ranking without same-package pairs."""
    return sim.rank_by_source(sim.symmetrize(game_pairs(spark, data_dir, same_item_pairs=False)))


def game_app_pair_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw weight, both popularity counts and row-pair count of each unordered pair."""
    return game_pairs(spark, data_dir).select(
        "item_a", "item_b", "weight", "pop_a", "pop_b", "row_pairs")


def game_app_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per game app, the rows the score divides by (devices above the cap excluded)."""
    scored = sim.entries_with_activity(game_log(app_runs(spark, data_dir)))
    return sim.capped_popularity(scored, POPULARITY_CAP).select(
        F.col("item_id").alias("pkgname"), F.col("pop").alias("n"))


def corun_pair_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row pairs, devices and basket rows the game job will expand."""
    return sim.pair_volume(game_log(app_runs(spark, data_dir)), ACTIVE_ABOVE, ACTIVE_BELOW)


def device_game_activity(runs: DataFrame) -> DataFrame:
    """Per non-null device: game rows ``n`` and complete game rows ``m``."""
    log = sim.filter_category(runs, "gp", GAME_PATTERN).where(F.col("aid").isNotNull())
    complete = F.col("pkgname").isNotNull() & F.col("uptime").isNotNull()
    return log.groupBy("aid").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(complete, F.lit(1))).cast("long").alias("m"))


def device_activity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the game job treats each device: single, paired, popularity-only or heavy."""
    act = device_game_activity(app_runs(spark, data_dir))
    n = F.col("n")
    status = (F.when(n == 1, "single").when(n < ACTIVE_BELOW, "paired")
              .when(n == POPULARITY_CAP, "popularity_only").otherwise("heavy"))
    return act.select("aid", "n", "m", status.alias("status"))


def approx_device_activity_quantiles(spark: SparkSession, data_dir: str,
                                     quantiles=(0.5, 0.9, 0.99, 0.999)) -> DataFrame:
    """Approximate quantiles of game rows per device, to choose activity bounds."""
    act = device_game_activity(app_runs(spark, data_dir))
    return summaries.approx_quantiles(act, "n", quantiles)


def describe_app_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of ``uptime``."""
    return summaries.describe_column(app_runs(spark, data_dir), "uptime")


def top_devices_by_runs(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` devices with the most run rows, most first."""
    return summaries.top_by_count(app_runs(spark, data_dir), "aid", k, "runs")


def number_range_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the id sequence 5, 10, ..., 5n with one id per run-log row."""
    n = app_runs(spark, data_dir).count()
    ids = number_range(spark, 5, 5 * n + 5, 5)
    return summaries.describe_column(ids, "id")


def approx_app_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per app: estimated distinct devices (one pass) and exact run rows."""
    runs = app_runs(spark, data_dir).where(F.col("pkgname").isNotNull())
    return summaries.approx_distinct_by(runs, ["pkgname"], "aid", "devices",
                                        summaries.DEFAULT_RSD, "runs")


def approx_daily_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per logged day: estimated distinct devices and exact run rows."""
    return summaries.approx_distinct_by(app_runs(spark, data_dir), ["dt"], "aid", "devices",
                                        0.005, "runs")


def ranked_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """The game apps that the ranking covers."""
    return sim.ranked_items(game_log(app_runs(spark, data_dir)), ACTIVE_ABOVE, ACTIVE_BELOW)


def app_id_dictionary(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Gap-free ids of the ranked game apps, 1 for the greatest name; stored as a table."""
    dictionary = item_dictionary(ranked_games(spark, data_dir))
    return save_table(dictionary, "app_id_dictionary",
                      output or storage.output_path(spark, "app_id_dictionary"))


def encode_corun_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The game ranking with both app names replaced by dictionary ids."""
    return encode_edges(game_ranking(spark, data_dir), item_dictionary(ranked_games(spark, data_dir)))


def dictionary_item_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct source apps the dictionary covers."""
    return count_items(ranked_games(spark, data_dir))


def game_app_neighbor_coverage(spark: SparkSession, data_dir: str,
                               k: int = AUDIENCE_NEIGHBORS) -> DataFrame:
    """Per ranked game app: neighbours, best score and the score at rank ``k``.

    Shows how deep each app's neighbour list is before choosing how many
    neighbours an audience draws on; ``kth_score`` is null for apps with
    fewer than ``k`` neighbours.
    """
    ranked = game_ranking(spark, data_dir)
    return ranked.groupBy("item_id").agg(
        F.count(F.lit(1)).cast("long").alias("neighbors"),
        F.max("score").alias("best_score"),
        F.max(F.when(F.col("rn") == k, F.col("score"))).alias("kth_score"))


def game_category_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog game app: run rows, rows the logged-category filter keeps, and rows it misses.

    The affinity jobs select game rows by the category as logged, which is
    sometimes re-cased, padded, a variant or null; this report measures how
    many runs of catalog games that filter leaves out.  Games without runs
    count zero.
    """
    catalog = (load(spark, data_dir, "app_catalog").where(F.col("gp").rlike(GAME_PATTERN))
               .select("pkgname", F.col("gp").alias("catalog_gp")))
    runs = app_runs(spark, data_dir).where(F.col("pkgname").isNotNull())
    kept = F.coalesce(F.col("gp").rlike(GAME_PATTERN), F.lit(False))
    counts = runs.groupBy("pkgname").agg(
        F.count(F.lit(1)).cast("long").alias("runs"),
        F.count(F.when(kept, F.lit(1))).cast("long").alias("kept"),
        F.count(F.when(~kept, F.lit(1))).cast("long").alias("missed"))
    return catalog.join(counts, "pkgname", "left").na.fill(0, ["runs", "kept", "missed"])


def game_app_corun_rank_by_catalog_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The game ranking with game rows chosen by the catalog's category, not the logged one.

    Rows whose app the catalog files under a ``game_`` category count as
    game rows whatever category was logged; apps missing from the catalog
    drop out.  The catalog is a fixed dimension, so it is broadcast.
    """
    games = (load(spark, data_dir, "app_catalog").where(F.col("gp").rlike(GAME_PATTERN))
             .select("pkgname"))
    runs = app_runs(spark, data_dir).join(F.broadcast(games), "pkgname", "left_semi")
    log = runs.select(F.col("aid").alias("user_id"), F.col("pkgname").alias("item_id"),
                      day_of_epoch_seconds("uptime").alias("t"))
    return rank_games(log)


def app_usage_recommendations(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Two apps per device that it hasn't run, by factorizing how often devices run apps.

    The model, the names behind its ids (``devices`` and ``apps``) and the
    recommendations are stored under ``root``.  A log without complete rows gives no rows.
    """
    root = root or storage.output_path(spark, "app_usage")
    runs = app_runs(spark, data_dir).select("aid", "pkgname").dropna()
    counts = storage.materialize(runs.groupBy("aid", "pkgname").agg(F.count(F.lit(1)).cast("float").alias("rating")))
    names = {}
    for column, table in (("aid", "devices"), ("pkgname", "apps")):
        save_table(item_dictionary(counts, column).select(column, F.col("item_idx").cast("int").alias(f"{column}_id")),
                   f"app_usage_{table}", f"{root}/{table}")
        names[column] = spark.read.parquet(f"{root}/{table}")
    rated = storage.materialize(counts.join(names["aid"], "aid").join(names["pkgname"], "pkgname").select(
        F.col("aid_id").alias("user_id"), F.col("pkgname_id").alias("item_id"), "rating"))
    if rated.isEmpty():
        return spark.createDataFrame([], "aid string, rn int, pkg string, score double")
    model = mf.als_fit(rated, implicit=True)
    model.write().overwrite().save(f"{root}/model")
    best = mf.als_recommend_new(model, rated)
    named = (best.join(names["aid"], best["user_id"] == F.col("aid_id")).join(names["pkgname"], best["item_id"] == F.col("pkgname_id"))
             .select("aid", "rn", F.col("pkgname").alias("pkg"), F.col("prediction").alias("score")))
    return save_table(named, "app_usage_recommendations", f"{root}/recommendations")
