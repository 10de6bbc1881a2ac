"""The offline audience report as one run of dependent, stored steps."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinis.operators import audience as aud
from affinis.plans import ads
from affinis.plans.apps import game_ranking
from affinis.sources import storage
from affinis.sources.tables import load, register_table


def nightly_audience_run(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store the game ranking, the audience tiers found from it, and the four rate reports.

    Every step writes its table below ``root`` and later steps read it from
    there, so the ranking is computed once.  The catalog tables (app_rank,
    audience_20 to audience_200, ctr, cvr, audience_ctr, audience_cvr) are pointed at
    the new files when all nine are complete: a run that stops leaves the earlier
    tables as they were, and a rerun with the same ``root`` replaces what it had
    written.  Returns the number of rows of each table.
    """
    root = root or storage.output_path(spark, "nightly_audience_run")
    shows, clicks, installs, offers = (load(spark, data_dir, n) for n in ("ad_show", "ad_click", "ad_install", "offers"))
    stored: dict[str, DataFrame] = {}

    def store(name: str, rows: DataFrame) -> DataFrame:
        rows.write.mode("overwrite").parquet(f"{root}/{name}")
        stored[name] = spark.read.schema(rows.schema).parquet(f"{root}/{name}")
        return stored[name]

    ranking = store("app_rank", game_ranking(spark, data_dir))
    members = storage.materialize(ads.audience_best_rank(spark, data_dir, ranking))
    for k in ads.TIERS:
        widest = store(f"audience_{k}", members.where(F.col("best_rn") <= k).select("aid"))
    store("ctr", aud.offer_ctr(shows, clicks, offers))
    store("cvr", aud.offer_cvr(clicks, installs, offers))
    store("audience_ctr", aud.audience_ctr(shows, clicks, offers, widest))
    store("audience_cvr", aud.audience_cvr(clicks, installs, offers, widest))
    for name, rows in stored.items():
        register_table(spark, name, f"{root}/{name}", schema=rows.schema)
    return reduce(DataFrame.unionByName, [
        rows.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n_rows")) for name, rows in stored.items()])
