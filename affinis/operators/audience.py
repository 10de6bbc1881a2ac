"""Look-alike audiences and ad-funnel rates.

Ad logs are ``aid, pkg`` event tables (shows, clicks, installs); offers are
the advertised packages, treated as a set.  Rates compare row counts of two
stages per package with no attribution between events, so they may exceed 1.

Offers are a fixed dimension of a few dozen packages, and an audience tier
draws on at most ``k`` neighbours per offer, so those two tables have a
size bound that does not grow with the logs and are broadcast; everything
keyed by device is joined by shuffle, after the logs have been reduced to
one row per (device, package).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_TIERS = (20, 40, 100, 200)


def distinct_offers(offers: DataFrame) -> DataFrame:
    """The advertised packages as a set, compared exactly."""
    return offers.select("pkg").where(F.col("pkg").isNotNull()).distinct()


def _tagged(stages: Mapping[str, DataFrame]) -> DataFrame:
    parts = [df.select("aid", "pkg", F.lit(name).alias("_stage")) for name, df in stages.items()]
    return reduce(DataFrame.unionByName, parts)


def stage_counts(stages: Mapping[str, DataFrame], offers: DataFrame,
                 by: Sequence[str] = ("pkg",)) -> DataFrame:
    """Rows of each stage per ``by`` key, over events of offered packages.

    The stages are tagged and unioned so one aggregation counts them all.
    """
    tagged = _tagged(stages).join(F.broadcast(distinct_offers(offers)), "pkg", "left_semi")
    return tagged.groupBy(*by).agg(*[
        F.count(F.when(F.col("_stage") == name, F.lit(1))).cast("long").alias(name)
        for name in stages])


def rate(numerator: str, denominator: str) -> Column:
    """``numerator / denominator`` as a double; null when the divisor is 0."""
    return F.try_divide(F.col(numerator).cast("double"), F.col(denominator).cast("double"))


def stage_rate(counts: DataFrame, denominator: str, numerator: str, name: str) -> DataFrame:
    """Keep packages with both counts positive and add their ratio."""
    return (counts.where((F.col(denominator) > 0) & (F.col(numerator) > 0))
            .select("pkg", denominator, numerator,
                    (F.col(numerator) / F.col(denominator)).cast("double").alias(name)))


def offer_ctr(shows: DataFrame, clicks: DataFrame, offers: DataFrame) -> DataFrame:
    """Click rows over show rows per offer with both present."""
    counts = stage_counts({"shows": shows, "clicks": clicks}, offers)
    return stage_rate(counts, "shows", "clicks", "ctr")


def offer_cvr(clicks: DataFrame, installs: DataFrame, offers: DataFrame) -> DataFrame:
    """Install rows over click rows per offer with both present."""
    counts = stage_counts({"clicks": clicks, "installs": installs}, offers)
    return stage_rate(counts, "clicks", "installs", "cvr")


def offer_neighbors(offers: DataFrame, ranked: DataFrame, k: int) -> DataFrame:
    """Each offer's neighbours with ``rn <= k`` from a ranking by source item."""
    o = distinct_offers(offers).select(F.col("pkg").alias("item_id"))
    return (ranked.where(F.col("rn") <= k).join(F.broadcast(o), "item_id")
            .select(F.col("item_id").alias("offer"), "neighbor_id", "score", "rn"))


def neighbor_best_rank(offers: DataFrame, ranked: DataFrame, k: int) -> DataFrame:
    """Per package that is a top-``k`` neighbour of some offer, its smallest rank."""
    return (offer_neighbors(offers, ranked, k).groupBy(F.col("neighbor_id").alias("pkg"))
            .agg(F.min("rn").alias("best_rn")))


def history_best_rank(history: DataFrame, offers: DataFrame, ranked: DataFrame,
                      k: int) -> DataFrame:
    """History rows (``aid``) whose package neighbours an offer, with that rank."""
    best = neighbor_best_rank(offers, ranked, k)
    return history.select("aid", "pkg").join(F.broadcast(best), "pkg").select("aid", "best_rn")


def audience_best_rank(history: DataFrame, offers: DataFrame, ranked: DataFrame,
                       k: int) -> DataFrame:
    """Per device (null included) the smallest rank of an installed offer neighbour."""
    return (history_best_rank(history, offers, ranked, k)
            .groupBy("aid").agg(F.min("best_rn").alias("best_rn")))


def audience_tiers(history: DataFrame, offers: DataFrame, ranked: DataFrame,
                   tiers: Sequence[int] = DEFAULT_TIERS) -> DataFrame:
    """Nested audiences ``tier, aid``: devices that installed a top-``tier`` neighbour of any offer."""
    best = audience_best_rank(history, offers, ranked, max(tiers))
    tier_list = F.array(*[F.lit(int(k)) for k in tiers])
    return best.select(
        F.explode(F.filter(tier_list, lambda k: k >= F.col("best_rn"))).alias("tier"), "aid")


def tier_sizes(members: DataFrame, tiers: Sequence[int] = DEFAULT_TIERS) -> DataFrame:
    """Members per tier, every tier present."""
    all_tiers = members.sparkSession.createDataFrame([(int(k),) for k in tiers], "tier int")
    counts = members.groupBy("tier").agg(F.count(F.lit(1)).cast("long").alias("members"))
    return (all_tiers.join(counts, "tier", "left")
            .select("tier", F.coalesce("members", F.lit(0)).cast("long").alias("members")))


def approx_tier_sizes(history: DataFrame, offers: DataFrame, ranked: DataFrame,
                      tiers: Sequence[int] = DEFAULT_TIERS, rsd: float = 0.01) -> DataFrame:
    """Estimated tier sizes in one pass over the history, no member list built.

    Each matching history row is counted towards every tier at or above its
    rank and one sketch per tier estimates the distinct devices.  A null
    device that matches counts as one member, as in the exact tiers.
    """
    rows = history_best_rank(history, offers, ranked, max(tiers))
    tier_list = F.array(*[F.lit(int(k)) for k in tiers])
    per_tier = rows.select(
        F.explode(F.filter(tier_list, lambda k: k >= F.col("best_rn"))).alias("tier"), "aid")
    est = per_tier.groupBy("tier").agg(
        (F.approx_count_distinct("aid", rsd)
         + F.max(F.when(F.col("aid").isNull(), 1).otherwise(0))).cast("long").alias("members"))
    all_tiers = history.sparkSession.createDataFrame([(int(k),) for k in tiers], "tier int")
    return all_tiers.join(est, "tier", "left").select(
        "tier", F.coalesce("members", F.lit(0)).cast("long").alias("members"))


def restrict_to_audience(log: DataFrame, members: DataFrame) -> DataFrame:
    """Events of audience members only (a null device never matches)."""
    return log.join(members.select("aid").distinct(), "aid", "left_semi")


def device_stage_counts(stages: Mapping[str, DataFrame], offers: DataFrame) -> DataFrame:
    """Rows of each stage per (device, offered package): the logs reduced before any join by device."""
    return stage_counts(stages, offers, by=("aid", "pkg"))


def audience_rate(stages: Mapping[str, DataFrame], offers: DataFrame, members: DataFrame,
                  denominator: str, numerator: str, name: str) -> DataFrame:
    """A stage rate per offer counting only events of ``members``."""
    per_device = device_stage_counts(stages, offers)
    counts = (restrict_to_audience(per_device, members).groupBy("pkg")
              .agg(*[F.sum(s).cast("long").alias(s) for s in stages]))
    return stage_rate(counts, denominator, numerator, name)


def audience_ctr(shows: DataFrame, clicks: DataFrame, offers: DataFrame,
                 members: DataFrame) -> DataFrame:
    """Click-through rate per offer over the events of audience members."""
    return audience_rate({"shows": shows, "clicks": clicks}, offers, members, "shows", "clicks", "ctr")


def audience_cvr(clicks: DataFrame, installs: DataFrame, offers: DataFrame,
                 members: DataFrame) -> DataFrame:
    """Conversion rate per offer over the events of audience members."""
    return audience_rate({"clicks": clicks, "installs": installs}, offers, members,
                         "clicks", "installs", "cvr")


FUNNEL = ("shows", "clicks", "installs")


def funnel_report(shows: DataFrame, clicks: DataFrame, installs: DataFrame,
                  offers: DataFrame, members: DataFrame) -> DataFrame:
    """Baseline and audience funnel per offer (zeros for offers without events)."""
    stages = {"shows": shows, "clicks": clicks, "installs": installs}
    per_device = device_stage_counts(stages, offers)
    flagged = per_device.join(
        members.select("aid").distinct().withColumn("_member", F.lit(True)), "aid", "left")
    member = F.coalesce(F.col("_member"), F.lit(False))
    counts = flagged.groupBy("pkg").agg(
        *[F.sum(s).cast("long").alias(s) for s in FUNNEL],
        *[F.sum(F.when(member, F.col(s)).otherwise(0)).cast("long").alias(f"aud_{s}")
          for s in FUNNEL])
    report = distinct_offers(offers).join(counts, "pkg", "left")
    zero = {c: F.coalesce(F.col(c), F.lit(0)).cast("long")
            for c in [*FUNNEL, *[f"aud_{s}" for s in FUNNEL]]}
    report = report.select("pkg", *[v.alias(k) for k, v in zero.items()])
    report = report.select(
        "*", rate("clicks", "shows").alias("ctr"), rate("installs", "clicks").alias("cvr"),
        rate("aud_clicks", "aud_shows").alias("aud_ctr"),
        rate("aud_installs", "aud_clicks").alias("aud_cvr"))
    return report.select("*", rate("aud_ctr", "ctr").alias("ctr_lift"),
                         rate("aud_cvr", "cvr").alias("cvr_lift"))


def funnel_by_tier(shows: DataFrame, clicks: DataFrame, installs: DataFrame,
                   offers: DataFrame, best_rank: DataFrame,
                   tiers: Sequence[int] = DEFAULT_TIERS) -> DataFrame:
    """Audience funnel counts and rates per (tier, offer)."""
    stages = {"shows": shows, "clicks": clicks, "installs": installs}
    per_device = device_stage_counts(stages, offers)
    tier_list = F.array(*[F.lit(int(k)) for k in tiers])
    members = best_rank.where(F.col("aid").isNotNull())
    expanded = per_device.join(members, "aid").select(
        F.explode(F.filter(tier_list, lambda k: k >= F.col("best_rn"))).alias("tier"),
        "pkg", *FUNNEL)
    counts = expanded.groupBy("tier", "pkg").agg(*[F.sum(s).cast("long").alias(s) for s in FUNNEL])
    return (counts.where(F.col("shows") + F.col("clicks") + F.col("installs") > 0)
            .select("tier", "pkg", *FUNNEL, rate("clicks", "shows").alias("ctr"),
                    rate("installs", "clicks").alias("cvr")))


def offer_owners(history: DataFrame, offers: DataFrame, members: DataFrame) -> DataFrame:
    """Per offer: audience size, members who installed the offer, and their share."""
    m = members.where(F.col("aid").isNotNull()).select("aid").distinct()
    size = m.agg(F.count(F.lit(1)).cast("long").alias("members"))
    owned = (history.select("aid", "pkg").join(F.broadcast(distinct_offers(offers)), "pkg", "left_semi")
             .join(m, "aid", "left_semi").groupBy("pkg")
             .agg(F.countDistinct("aid").cast("long").alias("owners")))
    report = distinct_offers(offers).join(owned, "pkg", "left").crossJoin(size)
    report = report.select("pkg", "members",
                           F.coalesce("owners", F.lit(0)).cast("long").alias("owners"))
    return report.select("*", rate("owners", "members").alias("share"))


def per_offer_audience(history: DataFrame, offers: DataFrame, ranked: DataFrame,
                       k: int = 20) -> DataFrame:
    """Per offer: devices that installed one of its top-``k`` neighbours but not the offer."""
    nbrs = (offer_neighbors(offers, ranked, k).where(F.col("neighbor_id") != F.col("offer"))
            .groupBy("offer", F.col("neighbor_id").alias("pkg")).agg(F.min("rn").alias("rn")))
    installs = history.select("aid", "pkg").where(F.col("aid").isNotNull())
    candidates = (installs.join(F.broadcast(nbrs), "pkg")
                  .groupBy("offer", "aid").agg(F.min("rn").alias("best_rn")))
    owners = (installs.join(F.broadcast(distinct_offers(offers)), "pkg", "left_semi")
              .select(F.col("pkg").alias("offer"), "aid").distinct())
    return candidates.join(owners, ["offer", "aid"], "left_anti").select("offer", "aid", "best_rn")


def approx_reach(shows: DataFrame, clicks: DataFrame, offers: DataFrame,
                 rsd: float = 0.01) -> DataFrame:
    """Per offer with shows: estimated distinct devices shown and clicked."""
    tagged = _tagged({"shows": shows, "clicks": clicks}).join(
        F.broadcast(distinct_offers(offers)), "pkg", "left_semi")
    agg = tagged.groupBy("pkg").agg(
        F.count(F.when(F.col("_stage") == "shows", 1)).alias("_shows"),
        F.approx_count_distinct(F.when(F.col("_stage") == "shows", F.col("aid")), rsd)
        .cast("long").alias("shown_devices"),
        F.approx_count_distinct(F.when(F.col("_stage") == "clicks", F.col("aid")), rsd)
        .cast("long").alias("clicked_devices"))
    return agg.where(F.col("_shows") > 0).select("pkg", "shown_devices", "clicked_devices")
