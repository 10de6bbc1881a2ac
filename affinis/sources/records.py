"""Binding raw columns to a declared record type without losing values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from affinis.functions.scores import integer_text

INTEGERS = ("tinyint", "smallint", "int", "bigint")
# Types that hold every value of another one.
WIDER = {kind: INTEGERS[k + 1:] + (("double",) if kind != "bigint" else ()) for k, kind in enumerate(INTEGERS)}
WIDER |= {"float": ("double",)}


def bind_records(rows: DataFrame, record: T.StructType, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Rows of type ``record``, and the rows that can't be bound, unchanged.

    ``columns`` names the source of each field in order.  A type may widen, and text
    may hold 64-bit integers: digits with an optional minus sign, nothing else.
    Other text there sets the whole row aside; null stays null.  A missing column,
    or one whose type could lose values, fails at once.
    """
    fields, unfit = [], F.lit(False)
    for field, name in zip(record.fields, columns, strict=True):
        if name not in rows.columns:
            raise ValueError(f"{field.name}: there is no column {name}")
        kind, declared = (t.simpleString() for t in (rows.schema[name].dataType, field.dataType))
        value = F.col(f"`{name}`")
        if (kind, declared) == ("string", "bigint"):
            unfit = unfit | (value.isNotNull() & integer_text(value).isNull())
            value = integer_text(value)
        elif kind != declared and declared not in WIDER.get(kind, ()):
            raise TypeError(f"{field.name}: {name} is {kind}, which {declared} can't hold without loss")
        fields.append(value.cast(field.dataType).alias(field.name))
    return rows.where(~unfit).select(fields), rows.where(unfit)
