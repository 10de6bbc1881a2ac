"""Scalar column expressions of the co-occurrence affinity score.

For a user basket of ``m`` rows, an unordered pair of rows at times ``t1``
and ``t2`` contributes ``activity_weight(m) * time_decay(t1, t2)`` to the
weight of its item pair; the pair's score is
``normalized_score(w, N(i), N(j))`` where ``N`` is the item popularity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def activity_weight(m) -> Column:
    """``1 / log10(1 + m)``: rows of very active users weigh less."""
    return F.lit(1.0) / F.log10(F.lit(1.0) + _col(m).cast("double"))


def time_decay(t1, t2) -> Column:
    """``1 / (1 + |t1 - t2|)`` on integer times: far-apart rows weigh less."""
    return F.lit(1.0) / (F.lit(1.0) + F.abs(_col(t1).cast("long") - _col(t2).cast("long")).cast("double"))


def canonical_pair(a, b) -> tuple[Column, Column]:
    """Order a pair so that (a, b) and (b, a) group together."""
    return F.least(_col(a), _col(b)), F.greatest(_col(a), _col(b))


def normalized_score(w, n1, n2, digits: int | None = 6) -> Column:
    """``log10(w / sqrt(n1 * n2))``; usually negative, higher is closer.

    The score is rounded to ``digits`` places (``None`` keeps it exact) so
    that ranking ties do not depend on the order of floating-point sums;
    adding 0.0 folds a rounded ``-0.0`` into ``0.0``.
    """
    score = F.log10(_col(w) / F.sqrt(_col(n1).cast("double") * _col(n2).cast("double")))
    if digits is None:
        return score
    return F.round(score, digits) + F.lit(0.0)


def day_of_epoch_seconds(seconds) -> Column:
    """Whole days since 1970-01-01 of a time in epoch seconds (floor)."""
    return F.floor(_col(seconds).cast("double") / F.lit(float(SECONDS_PER_DAY))).cast("long")


def day_of_timestamp(ts) -> Column:
    """Whole days since 1970-01-01 of the date part of a timestamp."""
    return F.unix_date(F.to_date(_col(ts))).cast("long")


def click_day_gap(day1, day2) -> Column:
    """Signed number of days from ``day2`` to ``day1``."""
    return F.datediff(_col(day1), _col(day2))


def integer_text(c, pattern: str = r"^-?[0-9]+\z") -> Column:
    """Read a base-10 integer written as text; anything else gives null.

    No trimming: empty, padded and decimal forms are not integers.
    """
    col = _col(c)
    return F.when(col.rlike(pattern), col.try_cast("long"))
