"""Parse raw ``user,item,rating`` text lines into a typed ratings table.

Validation is explicit and applied to every line (the CSV reader would
accept two- or four-field lines and read ``1,2,`` as a null rating).  A
line is valid when splitting it on every comma, empty fields kept, gives
exactly three fields; user and item match ``-?[0-9]+`` and fit a 32-bit
signed integer; the rating matches ``-?[0-9]+(\\.[0-9]+)?``.  Nothing is
trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER = r"^-?[0-9]+\z"
DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"


def _integer(field: Column) -> Column:
    return F.when(field.rlike(INTEGER), field.try_cast("int"))


def parse_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """Add ``user_id, item_id, rating`` and ``reason`` (null for valid lines).

    ``reason`` is the first failing check: ``field_count``, ``bad_user``,
    ``bad_item`` or ``bad_rating``.
    """
    fields = F.split(F.col(column), ",", -1)
    three = F.size(fields) == 3
    user = F.when(three, _integer(F.get(fields, 0)))
    item = F.when(three, _integer(F.get(fields, 1)))
    rating_text = F.get(fields, 2)
    rating = F.when(three & rating_text.rlike(DECIMAL), rating_text.try_cast("double"))
    reason = (F.when(~three, "field_count").when(user.isNull(), "bad_user")
              .when(item.isNull(), "bad_item").when(rating.isNull(), "bad_rating"))
    return lines.select(column, user.alias("user_id"), item.alias("item_id"),
                        rating.alias("rating"), reason.alias("reason"))


def valid_ratings(lines: DataFrame, column: str = "line", strict: bool = False) -> DataFrame:
    """The typed rows of valid lines; with ``strict`` an invalid line fails the job.

    The strict check sits in the filter itself, so column pruning cannot
    drop it and every line is checked.
    """
    parsed = parse_lines(lines, column)
    ok = F.col("reason").isNull()
    if strict:
        keep = F.when(ok, F.lit(True)).otherwise(F.raise_error(
            F.concat(F.lit("invalid rating line ("), F.col("reason"), F.lit("): "), F.col(column))))
    else:
        keep = ok
    return parsed.where(keep).select("user_id", "item_id", "rating")


def invalid_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """Every invalid line, unchanged, with the first rule it breaks."""
    return (parse_lines(lines, column).where(F.col("reason").isNotNull())
            .select(F.col(column).alias("line"), "reason"))


def read_ratings(spark, path: str, strict: bool = True) -> DataFrame:
    """Load a folder of ``user,item,rating`` text files, validating every line."""
    return valid_ratings(spark.read.text(path).withColumnRenamed("value", "line"), strict=strict)
