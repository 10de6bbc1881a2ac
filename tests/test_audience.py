import pytest

from affinis.operators import audience as aud
from tests.helpers import rows_of

TIERS = (20, 40, 100, 200)


@pytest.fixture
def funnel(spark):
    mk = spark.createDataFrame
    ranked = mk([("X", "a", 0.0, 1), ("X", "b", 0.0, 20), ("X", "c", 0.0, 21), ("X", "d", 0.0, 100),
                 ("X", "e", 0.0, 200), ("X", "f", 0.0, 201), ("Y", "c", 0.0, 40), ("Z", "g", 0.0, 1)],
                "item_id string, neighbor_id string, score double, rn int")
    offers = mk([("X",), ("Y",), ("X",)], "pkg string")
    history = mk([("u1", "a"), ("u1", "b"), ("u2", "b"), ("u3", "c"), ("u4", "d"), ("u5", "e"),
                  ("u6", "f"), ("u7", "g")], "aid string, pkg string")
    ev = "aid string, pkg string"
    shows = mk([("u1", "X"), ("u1", "X"), ("u2", "X"), ("u3", "X"), ("u6", "X"), ("u6", "X"),
                ("u7", "X"), ("u7", "X"), ("u1", "Y"), ("u1", "Z")], ev)
    clicks = mk([("u1", "X"), ("u2", "X"), ("u6", "X"), ("u1", "Z")], ev)
    installs = mk([("u1", "X")], ev)
    return dict(ranked=ranked, offers=offers, history=history, shows=shows, clicks=clicks,
                installs=installs)


def test_tiers_nest_and_grow(funnel):
    tiers = aud.audience_tiers(funnel["history"], funnel["offers"], funnel["ranked"], TIERS)
    members = {k: {r.aid for r in tiers.where(f"tier = {k}").collect()} for k in TIERS}
    assert members[20] == {"u1", "u2"}
    assert members[40] == {"u1", "u2", "u3"}
    assert members[100] == {"u1", "u2", "u3", "u4"}
    assert members[200] == {"u1", "u2", "u3", "u4", "u5"}
    sizes = dict(aud.tier_sizes(tiers, TIERS).collect())
    assert sizes == {20: 2, 40: 3, 100: 4, 200: 5}


def test_baseline_rates(funnel):
    ctr = rows_of(aud.offer_ctr(funnel["shows"], funnel["clicks"], funnel["offers"]))
    cvr = rows_of(aud.offer_cvr(funnel["clicks"], funnel["installs"], funnel["offers"]))
    assert ctr == [("X", 8, 3, 0.375)]
    assert cvr == [("X", 3, 1, 0.333333)]


def test_audience_rates_on_widest_tier(funnel):
    tiers = aud.audience_tiers(funnel["history"], funnel["offers"], funnel["ranked"], TIERS)
    members = tiers.where("tier = 200").select("aid")
    ctr = aud.audience_rate({"shows": funnel["shows"], "clicks": funnel["clicks"]},
                            funnel["offers"], members, "shows", "clicks", "ctr")
    cvr = aud.audience_rate({"clicks": funnel["clicks"], "installs": funnel["installs"]},
                            funnel["offers"], members, "clicks", "installs", "cvr")
    assert rows_of(ctr) == [("X", 4, 2, 0.5)]
    assert rows_of(cvr) == [("X", 2, 1, 0.5)]


def test_funnel_report_keeps_offers_without_events(funnel):
    tiers = aud.audience_tiers(funnel["history"], funnel["offers"], funnel["ranked"], TIERS)
    report = {r.pkg: r for r in aud.funnel_report(
        funnel["shows"], funnel["clicks"], funnel["installs"], funnel["offers"],
        tiers.where("tier = 200")).collect()}
    assert set(report) == {"X", "Y"}
    assert (report["Y"].shows, report["Y"].clicks, report["Y"].ctr) == (1, 0, 0.0)
    assert report["Y"].cvr is None and report["Y"].cvr_lift is None
    assert report["X"].aud_shows == 4 and abs(report["X"].ctr_lift - 0.5 / 0.375) < 1e-12


def test_approx_tier_sizes_close_to_exact(funnel):
    approx = dict(aud.approx_tier_sizes(funnel["history"], funnel["offers"], funnel["ranked"],
                                        TIERS).collect())
    assert approx == {20: 2, 40: 3, 100: 4, 200: 5}


def test_per_offer_audience_excludes_owners(funnel, spark):
    history = funnel["history"].unionByName(spark.createDataFrame([("u2", "X")], "aid string, pkg string"))
    got = rows_of(aud.per_offer_audience(history, funnel["offers"], funnel["ranked"], 20))
    assert got == [("X", "u1", 1)]
