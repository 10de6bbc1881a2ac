"""Jobs that must store their result leave it where later jobs find it."""

import os

import pytest

from affinis.plans import ads, apps, items, ratings
from affinis.sources import schemas
from tests.helpers import rows_of


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_tier_tables_are_catalog_tables(spark, folder):
    tiers = rows_of(ads.audience_tiers(spark, folder))
    stored = []
    for k in (20, 40, 100, 200):
        assert spark.catalog.tableExists(f"audience_tier_{k}")
        stored += [(k, r.aid) for r in spark.table(f"audience_tier_{k}").collect()]
    assert sorted(stored, key=repr) == tiers


@pytest.mark.parametrize("job, table", [
    (apps.app_id_dictionary, "app_id_dictionary"),
    (ads.app_coinstall_rank, "app_coinstall_rank"),
    (ratings.user_knn_recommendations, "user_knn_recommendations"),
    (ratings.als_top_recommendations, "als_recommendations"),
])
def test_result_tables_hold_the_result(spark, folder, job, table):
    out = rows_of(job(spark, folder))
    assert rows_of(spark.table(table)) == out
    assert job(spark, folder).count() == len(out)  # a rerun replaces, never appends


def test_quarantine_table_holds_invalid_lines(spark, folder):
    ratings.load_ratings(spark, folder).count()
    assert rows_of(spark.table("rating_quarantine")) == rows_of(ratings.rating_line_errors(spark, folder))


def test_ranking_rerun_replaces_output(spark, folder, scratch):
    path = os.path.join(scratch, "ranking")
    first = apps.game_app_corun_rank(spark, folder, output=path).count()
    second = apps.game_app_corun_rank(spark, folder, output=path).count()
    assert first == second == spark.read.schema(schemas.RANKED_EDGES).parquet(path).count()


def test_coaction_ranking_is_stored_as_orc(spark, folder, scratch):
    path = os.path.join(scratch, "coaction")
    items.item_coaction_rank(spark, folder, output=path)
    items.item_coaction_rank(spark, folder, output=path)
    files = [f for f in os.listdir(path) if f.startswith("part-")]
    assert files and all(f.endswith(".orc") for f in files)
    assert spark.read.orc(path).count() == items.item_coaction_rank(spark, folder, output=path).count()


def test_day_partitioned_table_is_registered(spark, folder):
    from affinis.plans import files

    out = rows_of(files.load_app_runs_partitions(spark, folder))
    table = spark.table("app_runs_by_day")
    assert rows_of(table.select(*schemas.APP_RUNS.fieldNames())) == out
    assert "dt" in [c.name for c in spark.catalog.listColumns("app_runs_by_day") if c.isPartition]


def test_csv_export_single_file_only_when_asked(spark, folder, scratch):
    from affinis.plans import files

    one = os.path.join(scratch, "one")
    got = files.export_corun_rank_csv(spark, folder, output=one, single_file=True)
    assert len([f for f in os.listdir(one) if f.startswith("part-")]) == 1
    assert rows_of(got) == rows_of(apps.game_ranking(spark, folder))
    with open(os.path.join(one, [f for f in os.listdir(one) if f.startswith("part-")][0])) as fh:
        first = fh.readline().rstrip("\n").split(",")
    assert len(first) == 4 and first[0] != "item_id"


def test_audience_jobs_read_a_stored_ranking(spark, folder):
    stored = apps.game_app_corun_rank(spark, folder)
    for job in (ads.offer_funnel_report, ads.audience_tier_sizes, ads.per_offer_audience):
        assert rows_of(job(spark, folder, ranking=stored)) == rows_of(job(spark, folder))
    assert ads.audience_tier_sizes(spark, folder, ranking=stored.limit(0)).where("members > 0").count() == 0
