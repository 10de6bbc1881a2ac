"""Which ad event led to an install."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinis.operators.running import running

PAIR = ["aid", "pkg"]


def attribute_installs(shows: DataFrame, clicks: DataFrame, installs: DataFrame) -> DataFrame:
    """Each different install with the latest click or show at or before it.

    The logs hold ``aid, pkg, ts``; rows with a null are ignored.  A click wins over
    a later show, and one event may explain several installs.  Events of pairs
    that were never installed leave first.  The others are merged with the
    installs in order of time, and one pass carries the latest click and show
    along; there is no join by time range.
    """
    complete = lambda log: log.select(*PAIR, "ts").dropna()
    wanted = complete(installs).distinct()
    kinds = {"click": clicks, "show": shows}
    touches = reduce(DataFrame.unionByName, [
        complete(log).select(*PAIR, "ts", *[(F.col("ts") if k == kind else F.lit(None).cast("timestamp_ntz")).alias(k)
                                            for k in kinds])
        for kind, log in kinds.items()])
    touches = touches.join(wanted.select(*PAIR).distinct(), PAIR, "left_semi")
    moments = touches.groupBy(*PAIR, "ts").agg(*[F.max(k).alias(k) for k in kinds]).withColumn("installed", F.lit(False))
    # At equal times the install comes last, so that it sees the touch.
    events = moments.unionByName(wanted.withColumn("installed", F.lit(True)), allowMissingColumns=True)
    latest = running(events, PAIR, ["ts", "installed"], {k: "max" for k in kinds}).where("installed")
    click, show = F.col("running_click"), F.col("running_show")
    touch = F.when(click.isNotNull(), "click").when(show.isNotNull(), "show").otherwise("none")
    return latest.select(*PAIR, F.col("ts").alias("install_ts"), touch.alias("touch"),
                         F.coalesce(click, show).alias("touch_ts"))
