"""Feature-vector expressions: LIBSVM line parsing, dense expansion, element access.

Sparse vectors are kept as ``size, indices, values`` columns (zero-based,
ascending indices) so that every step stays a native column expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(line) -> Column:
    """The line without leading and trailing white space."""
    return F.regexp_replace(_col(line), r"^\s+|\s+$", "")


def libsvm_tokens(line) -> Column:
    """White-space-separated tokens of a trimmed LIBSVM line."""
    return F.split(trim_space(line), r"\s+")


def is_libsvm_record(line) -> Column:
    """False for lines that are empty after trimming or that start with ``#``."""
    trimmed = trim_space(line)
    return (F.length(trimmed) > 0) & ~trimmed.startswith("#")


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body`` as a lambda variable.

    Catalyst inlines column expressions into higher-order functions, so an
    array-building expression referenced inside a per-element lambda would
    be rebuilt for every element; a lambda variable is bound once.
    """
    return F.get(F.transform(F.array(value), body), 0)


def libsvm_label(tokens) -> Column:
    return F.get(_col(tokens), 0).cast("double")


def libsvm_pairs(tokens) -> Column:
    """``index:value`` tokens after the label, as an array of two-element string arrays."""
    return F.transform(F.slice(_col(tokens), 2, F.size(_col(tokens))),
                       lambda tok: F.split(tok, ":", 2))


def libsvm_indices(pairs) -> Column:
    """Zero-based indices (file indices are 1-based)."""
    return F.transform(_col(pairs), lambda p: F.get(p, 0).cast("int") - 1)


def libsvm_values(pairs) -> Column:
    return F.transform(_col(pairs), lambda p: F.get(p, 1).cast("double"))


def strictly_ascending_within(indices, size) -> Column:
    """True when indices are strictly ascending and lie in ``[0, size)``."""
    def check(idx: Column) -> Column:
        in_range = F.forall(idx, lambda i: (i >= 0) & (i < _col(size)))
        return in_range & (idx == F.array_sort(F.array_distinct(idx)))
    return _let(_col(indices), check)


def to_dense(size, indices, values) -> Column:
    """A dense ``array<double>`` of length ``size`` from sparse components."""
    return _let(F.struct(_col(indices).alias("i"), _col(values).alias("v")), lambda sv: F.transform(
        F.sequence(F.lit(0), _col(size) - 1),
        lambda k: F.coalesce(F.get(sv["v"], F.array_position(sv["i"], k).cast("int") - 1),
                             F.lit(0.0))))


def sparse_element(indices, values, index: int) -> Column:
    """Component ``index`` of a sparse vector; an absent entry is 0.0."""
    pos = F.array_position(_col(indices), F.lit(index)).cast("int") - 1
    return F.coalesce(F.get(_col(values), pos), F.lit(0.0))


def dense_element(features, index: int) -> Column:
    """Component ``index`` (zero-based) of a dense array."""
    return F.get(_col(features), index)


def labeled_vectors(df, label: str, features: str, sparse: bool = False):
    """Labeled feature rows from an ``array<float|double>`` column.

    Dense rows get an ML ``Vector`` column (``array_to_vector``); sparse rows
    get ``size, indices, values`` columns holding the non-zero entries.
    """
    from pyspark.ml.functions import array_to_vector

    arr = F.col(features).cast("array<double>")
    if not sparse:
        return df.select(F.col(label).cast("double").alias("label"),
                         array_to_vector(arr).alias("features"))
    entries = F.filter(F.transform(arr, lambda v, i: F.struct(i.alias("i"), v.alias("v"))),
                       lambda e: e["v"] != 0.0)
    return df.select(F.col(label).cast("double").alias("label"),
                     F.size(arr).alias("size"),
                     F.transform(entries, lambda e: e["i"]).alias("indices"),
                     F.transform(entries, lambda e: e["v"]).alias("values"))


def vector_component(features, index: int) -> Column:
    """Component ``index`` (zero-based) of an ML ``Vector`` column, sparse or dense."""
    from pyspark.ml.functions import vector_to_array

    return F.get(vector_to_array(_col(features)), index)
