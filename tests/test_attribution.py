"""Installs credited to ads, on hand-made events."""

import datetime as dt

import pytest

from affinis.operators.attribution import attribute_installs
from affinis.operators.running import running
from tests.helpers import rows_of

SCHEMA = "aid string, pkg string, ts timestamp_ntz"


def at(hour):
    return None if hour is None else dt.datetime(2024, 3, 28) + dt.timedelta(hours=hour)


def log(spark, *rows):
    return spark.createDataFrame([(a, p, at(h)) for a, p, h in rows], SCHEMA)


def test_a_click_wins_and_equal_times_count(spark):
    shows = log(spark, ("a", "x", 1), ("a", "x", 5), ("a", "y", 1), ("a", "y", 2), ("b", "x", 9), ("a", "z ", 1))
    clicks = log(spark, ("a", "x", 2), ("a", "x", 3), ("a", "x", 3), ("b", "x", 5), (None, "x", 1), ("a", "x", None))
    installs = log(spark, ("a", "x", 6), ("a", "x", 6), ("a", "x", 3), ("a", "x", 1), ("a", "y", 2), ("b", "x", 4),
                   ("a", "z", 3), (None, "x", 3), ("a", None, 3), ("a", "x", None))
    expected = [("a", "x", at(1), "show", at(1)), ("a", "x", at(3), "click", at(3)), ("a", "x", at(6), "click", at(3)),
                ("a", "y", at(2), "show", at(2)), ("a", "z", at(3), "none", None), ("b", "x", at(4), "none", None)]
    assert rows_of(attribute_installs(shows, clicks, installs)) == sorted(expected, key=repr)
    assert attribute_installs(shows, clicks, installs.limit(0)).count() == 0


@pytest.mark.parametrize("ranges", [1, 3, 16])
def test_running_values_cross_ranges(spark, ranges):
    # Made-up rows, most of them of one group, which covers several ranges.
    rows = [("hot" if i % 5 else None if i % 2 else "b", i, i * 37 % 101, 1 if i % 3 else None) for i in range(400)]
    found = running(spark.createDataFrame(rows, "g string, t int, v int, w int"), ["g"], ["t"], {"v": "max", "w": "sum"}, ranges)
    most, total = {}, {}
    for g, t, v, w in rows:
        most[g, t] = max(v, most.get((g, "last"), v))
        total[g, t] = total.get((g, "last"), 0) + (w or 0)
        most[g, "last"], total[g, "last"] = most[g, t], total[g, t]
    got = {(r.g, r.t): (r.running_v, r.running_w) for r in found.collect()}
    assert got == {(g, t): (most[g, t], total[g, t]) for g, t, _, _ in rows}
