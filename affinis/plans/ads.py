"""Jobs over the ad funnel logs, the install history and the offers.

Jobs that need the game ranking take a stored one as ``ranking`` (the table
that ``apps.game_app_corun_rank`` returns); without it they compute their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinis.functions.scores import day_of_epoch_seconds, day_of_timestamp
from affinis.operators import audience as aud
from affinis.operators import affinity as sim
from affinis.operators import evaluation
from affinis.operators.attribution import attribute_installs
from affinis.plans.apps import (ACTIVE_ABOVE, ACTIVE_BELOW, AUDIENCE_NEIGHBORS, POPULARITY_CAP, app_runs, game_log,
                                game_ranking, rank_games)
from affinis.sources import storage
from affinis.sources.tables import load, save_table

TIERS = aud.DEFAULT_TIERS
WIDEST_TIER = max(TIERS)
RECOMMENDED = 10
# The first day of the three-day ad logs.
LOGS_BEGIN = "2024-03-28"
# The first and last day of the run log.
RUN_DAYS = ("2024-03-01", "2024-03-30")
WEEKS = 4


def _logs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [load(spark, data_dir, n) for n in names]


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "install_history").select("aid", "pkg", "install_ts")


def _ranking(spark: SparkSession, data_dir: str, ranking: DataFrame | None, k: int = WIDEST_TIER) -> DataFrame:
    """The ``k`` nearest apps of each app, from a stored ranking where one is given."""
    return game_ranking(spark, data_dir, top_k=k) if ranking is None else sim.top_neighbors(ranking, k)


def offer_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline click-through rate per offer over the ad logs."""
    shows, clicks, offers = _logs(spark, data_dir, "ad_show", "ad_click", "offers")
    return aud.offer_ctr(shows, clicks, offers)


def offer_cvr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline conversion rate per offer over the ad logs."""
    clicks, installs, offers = _logs(spark, data_dir, "ad_click", "ad_install", "offers")
    return aud.offer_cvr(clicks, installs, offers)


def offer_neighbors(spark: SparkSession, data_dir: str, k: int = AUDIENCE_NEIGHBORS,
                    ranking: DataFrame | None = None) -> DataFrame:
    """Each offer's ``k`` nearest apps in the game ranking."""
    offers = load(spark, data_dir, "offers")
    return aud.offer_neighbors(offers, _ranking(spark, data_dir, ranking, k), k)


def audience_best_rank(spark: SparkSession, data_dir: str, ranking: DataFrame | None = None) -> DataFrame:
    offers = load(spark, data_dir, "offers")
    return aud.audience_best_rank(_history(spark, data_dir), offers, _ranking(spark, data_dir, ranking),
                                  WIDEST_TIER)


def audience_members(spark: SparkSession, data_dir: str, tier: int = WIDEST_TIER,
                     ranking: DataFrame | None = None) -> DataFrame:
    """Devices of one look-alike tier (lazy plan)."""
    return audience_best_rank(spark, data_dir, ranking).where(F.col("best_rn") <= tier).select("aid")


def audience_tiers(spark: SparkSession, data_dir: str, ranking: DataFrame | None = None) -> DataFrame:
    """Build the nested look-alike tiers and store each as its own catalog table.

    The per-device best rank is materialized once, so the tier tables are
    cheap filters of it rather than four runs of the affinity job.
    """
    best = storage.materialize(audience_best_rank(spark, data_dir, ranking))
    parts = []
    for k in TIERS:
        members = best.where(F.col("best_rn") <= k).select("aid")
        name = f"audience_tier_{k}"
        stored = save_table(members, name, storage.output_path(spark, name))
        parts.append(stored.select(F.lit(k).alias("tier"), "aid"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audience_tier_sizes(spark: SparkSession, data_dir: str, ranking: DataFrame | None = None) -> DataFrame:
    """Members per look-alike tier."""
    offers = load(spark, data_dir, "offers")
    members = aud.audience_tiers(_history(spark, data_dir), offers, _ranking(spark, data_dir, ranking), TIERS)
    return aud.tier_sizes(members, TIERS)


def approx_audience_tier_sizes(spark: SparkSession, data_dir: str, ranking: DataFrame | None = None) -> DataFrame:
    """Estimated tier sizes without building member lists."""
    offers = load(spark, data_dir, "offers")
    return aud.approx_tier_sizes(_history(spark, data_dir), offers, _ranking(spark, data_dir, ranking), TIERS)


def audience_ctr(spark: SparkSession, data_dir: str, ranking: DataFrame | None = None) -> DataFrame:
    """Click-through rate per offer over widest-tier members' events."""
    shows, clicks, offers = _logs(spark, data_dir, "ad_show", "ad_click", "offers")
    return aud.audience_ctr(shows, clicks, offers, audience_members(spark, data_dir, ranking=ranking))


def audience_cvr(spark: SparkSession, data_dir: str, ranking: DataFrame | None = None) -> DataFrame:
    """Conversion rate per offer over widest-tier members' events."""
    clicks, installs, offers = _logs(spark, data_dir, "ad_click", "ad_install", "offers")
    return aud.audience_cvr(clicks, installs, offers, audience_members(spark, data_dir, ranking=ranking))


def offer_funnel_report(spark: SparkSession, data_dir: str, ranking: DataFrame | None = None) -> DataFrame:
    """Baseline versus widest-tier funnel per offer, with lifts."""
    shows, clicks, installs, offers = _logs(spark, data_dir, "ad_show", "ad_click", "ad_install", "offers")
    return aud.funnel_report(shows, clicks, installs, offers, audience_members(spark, data_dir, ranking=ranking))


def audience_funnel_by_tier(spark: SparkSession, data_dir: str, ranking: DataFrame | None = None) -> DataFrame:
    """Funnel counts and rates per tier and offer."""
    shows, clicks, installs, offers = _logs(spark, data_dir, "ad_show", "ad_click", "ad_install", "offers")
    return aud.funnel_by_tier(shows, clicks, installs, offers, audience_best_rank(spark, data_dir, ranking), TIERS)


def audience_offer_owners(spark: SparkSession, data_dir: str, ranking: DataFrame | None = None) -> DataFrame:
    """Per offer, widest-tier members that already installed it."""
    offers = load(spark, data_dir, "offers")
    return aud.offer_owners(_history(spark, data_dir), offers, audience_members(spark, data_dir, ranking=ranking))


def per_offer_audience(spark: SparkSession, data_dir: str, k: int = AUDIENCE_NEIGHBORS,
                       ranking: DataFrame | None = None) -> DataFrame:
    """Per offer, devices with one of its top-``k`` neighbours but not the offer."""
    offers = load(spark, data_dir, "offers")
    return aud.per_offer_audience(_history(spark, data_dir), offers,
                                  _ranking(spark, data_dir, ranking, k), k)


def approx_offer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct devices shown and clicked per offer."""
    shows, clicks, offers = _logs(spark, data_dir, "ad_show", "ad_click", "offers")
    return aud.approx_reach(shows, clicks, offers)


def similar_app_recommendations(spark: SparkSession, data_dir: str, ranking: DataFrame | None = None) -> DataFrame:
    """Ten apps per device most similar to its installed apps, excluding owned ones."""
    ranked = _ranking(spark, data_dir, ranking, AUDIENCE_NEIGHBORS)
    return sim.recommend_similar(_history(spark, data_dir), ranked, AUDIENCE_NEIGHBORS, RECOMMENDED)


def recommendation_backtest(spark: SparkSession, data_dir: str, cut: str = LOGS_BEGIN,
                            depths: tuple[int, ...] = (1, 5, RECOMMENDED)) -> DataFrame:
    """Precision and recall of the app recommendations, measured on installs after ``cut``.

    The ranking learns from runs logged before the day ``cut``, and devices own what
    they installed before it.  What they installed since is the target.
    """
    begin = F.lit(cut).cast("timestamp_ntz")
    ranked = rank_games(game_log(app_runs(spark, data_dir).where(F.col("dt") < cut)), top_k=AUDIENCE_NEIGHBORS)
    owned = _history(spark, data_dir).where(F.col("install_ts") < begin).select("aid", "pkg").dropna().distinct()
    recommended = sim.recommend_similar(owned, ranked, AUDIENCE_NEIGHBORS, max(depths))
    later = load(spark, data_dir, "ad_install").where(F.col("ts") >= begin).select("aid", "pkg").dropna().distinct()
    return evaluation.recommendation_hits(recommended, later.join(owned, ["aid", "pkg"], "left_anti"), depths)


def install_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every different install with the click, or else the show, that came last before it."""
    return attribute_installs(*_logs(spark, data_dir, "ad_show", "ad_click", "ad_install"))


def install_retention(spark: SparkSession, data_dir: str, run_days: tuple[str, str] = RUN_DAYS) -> DataFrame:
    """Per app and week after the install: installs, and how many of their devices still ran it.

    An install is a device's first of an app.  It counts in the weeks that lie wholly
    within the days of the run log.  Runs are reduced to one row per device, app and
    day before they meet the installs.
    """
    first_day, last_day = (F.unix_date(F.lit(day).cast("date")) for day in run_days)
    logged = load(spark, data_dir, "ad_install").withColumnRenamed("ts", "install_ts")
    installs = (_history(spark, data_dir).unionByName(logged).dropna().groupBy("aid", "pkg")
                .agg(day_of_timestamp(F.min("install_ts")).alias("installed")))
    ran = (app_runs(spark, data_dir).select("aid", F.col("pkgname").alias("pkg"), day_of_epoch_seconds("uptime").alias("day"))
           .dropna().distinct())
    week = F.ceil((F.col("day") - F.col("installed")) / 7).cast("int")
    used = (installs.join(ran, ["aid", "pkg"], "left").groupBy("aid", "pkg", "installed")
            .agg(F.collect_set(F.when(week.between(1, WEEKS), week)).alias("used")))
    weeks = F.filter(F.sequence(F.lit(1), F.lit(WEEKS)), lambda w: (F.col("installed") + 7 * w - 6 >= first_day)
                     & (F.col("installed") + 7 * w <= last_day))
    counts = used.select("pkg", "used", F.explode(weeks).alias("week")).groupBy("pkg", "week").agg(
        F.count(F.lit(1)).alias("installs"), F.count_if(F.array_contains("used", F.col("week"))).alias("retained"))
    return counts.withColumn("retention", aud.rate("retained", "installs"))


def app_coinstall_rank(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Co-install affinity over the install history, stored for the audience jobs."""
    log = _history(spark, data_dir).select(
        F.col("aid").alias("user_id"), F.col("pkg").alias("item_id"),
        day_of_timestamp("install_ts").alias("t"))
    ranked = sim.cooccurrence_rank(log, above=ACTIVE_ABOVE, below=ACTIVE_BELOW, cap=POPULARITY_CAP)
    path = output or storage.output_path(spark, "app_coinstall_rank")
    return save_table(ranked, "app_coinstall_rank", path)


def co_click_day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ordered pair of different apps a device clicked, with the signed day gap."""
    clicks = load(spark, data_dir, "ad_click").where(
        F.col("aid").isNotNull() & F.col("pkg").isNotNull() & F.col("ts").isNotNull())
    events = clicks.select(F.col("aid").alias("user_id"), F.col("pkg").alias("item_id"),
                           F.to_date("ts").alias("day"))
    return sim.ordered_pairs_with_gap(events).select(
        F.col("user_id").alias("aid"), F.col("item1").alias("pkg1"), F.col("item2").alias("pkg2"),
        "day1", "day2", "gap")


def co_click_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-click affinity of ad packages, clicks dated by day, no activity bounds."""
    clicks = load(spark, data_dir, "ad_click")
    log = clicks.select(F.col("aid").alias("user_id"), F.col("pkg").alias("item_id"),
                        day_of_timestamp("ts").alias("t"))
    return sim.cooccurrence_rank(log, above=None, below=None, cap=None)


def offer_daily_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shows, clicks and installs per offer and event day (null day for rows without a time)."""
    shows, clicks, installs, offers = _logs(spark, data_dir, "ad_show", "ad_click", "ad_install", "offers")
    stages = {name: df.select("aid", "pkg", F.to_date("ts").alias("day"))
              for name, df in {"shows": shows, "clicks": clicks, "installs": installs}.items()}
    parts = [df.select("pkg", "day", F.lit(name).alias("_stage")) for name, df in stages.items()]
    tagged = parts[0].unionByName(parts[1]).unionByName(parts[2])
    tagged = tagged.join(F.broadcast(aud.distinct_offers(offers)), "pkg", "left_semi")
    return tagged.groupBy("pkg", "day").agg(*[
        F.count(F.when(F.col("_stage") == s, F.lit(1))).cast("long").alias(s) for s in aud.FUNNEL])
