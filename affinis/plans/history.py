"""Jobs maintaining the rolling install history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from affinis.operators import history as hist
from affinis.sources import storage
from affinis.sources.tables import load, save_table

# Start of the 30 days that end with the last day of the three-day ad logs.
KEEP_SINCE = dt.datetime(2024, 3, 1)


def merge_install_history(spark: SparkSession, data_dir: str, root: str | None = None,
                          keep_since: dt.datetime = KEEP_SINCE) -> DataFrame:
    """Upsert the three-day installs into the install history and expire old keys.

    The history is seeded from ``install_history`` as it stands and the
    ``ad_install`` batch is merged into it, expiring keys whose last install
    is before ``keep_since``.  Runs with the same ``root`` roll one history
    forward, and a batch that it has merged already changes nothing.
    Rows without device, app or time are stored aside, not merged.
    """
    store = hist.InstallHistoryStore(spark, root or storage.fresh_path(spark, "install_history"))
    history = load(spark, data_dir, "install_history")
    installs = load(spark, data_dir, "ad_install")
    aside = (hist.incomplete_installs(history, "install_ts")
             .unionByName(hist.incomplete_installs(installs, "ts")))
    save_table(aside, "install_rejects", storage.output_path(spark, "install_rejects"))
    store.merge(hist.complete_installs(history, "install_ts"), f"install_history:{data_dir}")
    batch = hist.complete_installs(installs, "ts")
    store.merge(batch, f"ad_install:{data_dir}", keep_since)
    return store.current()
