"""The rolling install history against values computed by hand."""

import datetime as dt

from affinis.plans import history
from affinis.sources import schemas


def day(month, number):
    return dt.datetime(2024, month, number)


def test_merge_updates_adds_expires_and_sets_aside(spark, scratch):
    # Made-up installs around a retention date of 1 March.
    seen = [("d1", "a", day(2, 10)), ("d1", "a", day(2, 20)),  # installed again in the batch
            ("d2", "a", day(2, 29)),                           # last seen a day too early
            ("d3", "a", day(3, 1)),                            # last seen on the retention date
            (None, "a", day(3, 5)), ("d4", None, day(3, 5))]
    new = [("d1", "a", day(3, 29)), ("d5", "b", day(3, 30)), ("d5", "b", day(3, 30)), ("d6", "b", None)]
    spark.createDataFrame(seen, schemas.INSTALL_HISTORY).write.parquet(f"{scratch}/install_history.parquet")
    spark.createDataFrame(new, schemas.AD_EVENTS).write.parquet(f"{scratch}/ad_install.parquet")
    expected = [("d1", "a", day(2, 10), day(3, 29), 3), ("d3", "a", day(3, 1), day(3, 1), 1),
                ("d5", "b", day(3, 30), day(3, 30), 2)]
    for _ in range(2):  # merging the same batches again changes nothing
        merged = history.merge_install_history(spark, scratch, root=f"{scratch}/history", keep_since=day(3, 1))
        assert sorted(tuple(r) for r in merged.collect()) == expected
    aside = {tuple(r) for r in spark.table("install_rejects").collect()}
    assert aside == {(None, "a", day(3, 5)), ("d4", None, day(3, 5)), ("d6", "b", None)}
