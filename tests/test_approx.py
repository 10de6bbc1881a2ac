"""Sketch-based jobs against exact counts computed directly."""

import os

import pytest
from pyspark.sql import functions as F

from affinis.plans import ads, apps
from affinis.operators import audience as aud


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def within(estimate, exact, rel, small, abs_tol):
    if exact < small:
        return abs(estimate - exact) <= abs_tol
    return abs(estimate - exact) <= rel * exact


def test_app_reach(spark, folder):
    runs = apps.app_runs(spark, folder).where("pkgname IS NOT NULL")
    exact = {r.pkgname: (r.d, r.n) for r in runs.groupBy("pkgname").agg(
        F.countDistinct("aid").alias("d"), F.count("*").alias("n")).collect()}
    got = apps.approx_app_reach(spark, folder).collect()
    assert {r.pkgname for r in got} == set(exact)
    for r in got:
        d, n = exact[r.pkgname]
        assert r.runs == n and within(r.devices, d, 0.05, 40, 2)


def test_daily_active_devices(spark, folder):
    runs = apps.app_runs(spark, folder)
    exact = {r.dt: (r.d, r.n) for r in runs.groupBy("dt").agg(
        F.countDistinct("aid").alias("d"), F.count("*").alias("n")).collect()}
    got = apps.approx_daily_active_devices(spark, folder).collect()
    assert {r.dt for r in got} == set(exact)
    for r in got:
        d, n = exact[r.dt]
        assert r.runs == n and abs(r.devices - d) <= 0.03 * d


def test_offer_reach(spark, folder):
    got = {r.pkg: r for r in ads.approx_offer_reach(spark, folder).collect()}
    offers = {r.pkg for r in spark.read.parquet(f"{folder}/offers.parquet").collect()}
    shows = spark.read.parquet(f"{folder}/ad_show.parquet")
    clicks = spark.read.parquet(f"{folder}/ad_click.parquet")
    shown = {r.pkg: r.d for r in shows.groupBy("pkg").agg(F.countDistinct("aid").alias("d")).collect()}
    clicked = {r.pkg: r.d for r in clicks.groupBy("pkg").agg(F.countDistinct("aid").alias("d")).collect()}
    assert set(got) == {p for p in shown if p in offers}
    for pkg, r in got.items():
        assert within(r.shown_devices, shown[pkg], 0.05, 40, 2)
        assert within(r.clicked_devices, clicked.get(pkg, 0), 0.05, 40, 2)


def test_tier_sizes(spark, folder):
    exact = dict(ads.audience_tier_sizes(spark, folder).collect())
    got = dict(ads.approx_audience_tier_sizes(spark, folder).collect())
    assert set(got) == set(aud.DEFAULT_TIERS)
    for k, v in got.items():
        assert within(v, exact[k], 0.03, 70, 2)


def test_activity_quantiles(spark, folder):
    counts = [r.n for r in apps.device_game_activity(apps.app_runs(spark, folder)).collect()]
    got = apps.approx_device_activity_quantiles(spark, folder)
    assert got.schema.simpleString() == "struct<q:double,value:bigint>"
    for r in got.collect():
        assert r.value in counts
        below_or_at = sum(c <= r.value for c in counts) / len(counts)
        below = sum(c < r.value for c in counts) / len(counts)
        assert below_or_at >= r.q - 0.01 and below <= r.q + 0.01
