"""A Merkle manifest of a table, with a proof for every row that it belongs there.

The rows of each group (a language, say) are the leaves of one tree: they are
put in order, and every ``FANOUT`` consecutive digests are hashed into one
parent until a single subroot is left.  The subroots, in the order of their
groups, are the leaves of the tree that gives the root.  Conditional aggregates
spread the children of a parent into one column per slot: hashing all columns
gives the parent, and leaving out a child's own column gives its siblings.

A received copy of a row belongs to the manifest when its digest, folded with
the siblings of every level, gives the root again.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from affinis.llm.work import cut_lineage

FANOUT = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of the values, each with its length in bytes, so that no two rows give the same input."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _in_order(leaves: DataFrame) -> DataFrame:
    """``leaves`` (group, key, digest and others) with tree, place and size.

    ``place`` counts the rows of a group from 0 by key and digest, ``size`` is
    their number, and ``tree`` is a number of the group that rises with it.  The
    rows are sorted into ranges, so a group of any size is shared by many tasks.
    """
    parts = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["group", "key", "digest"]
    # The number has the range in its upper bits and counts rows below; writing the rows fixes it.
    ranged = cut_lineage(leaves.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                         .withColumn("at", F.monotonically_increasing_id()))
    ranged = ranged.withColumn("range", F.shiftright("at", 33))
    counts = ranged.groupBy("range", "group").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("rows"))
    whole = Window.partitionBy("group")
    earlier = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        F.col("range").alias("of_range"), F.col("group").alias("of_group"), F.min("first").over(whole).alias("tree"),
        (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("rows").over(whole).alias("size"))
    on = (F.col("range") == F.col("of_range")) & F.col("group").eqNullSafe(F.col("of_group"))
    return ranged.join(starts, on).withColumn("place", F.col("at") + F.col("shift"))


def _parents(nodes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per parent, with a column for each slot of every one of ``columns``.

    A tree that has only one node left keeps that node's digest.
    """
    slot = F.pmod("place", F.lit(FANOUT))
    slots = [F.first(F.when(slot == i, F.col(c)), ignorenulls=True).alias(f"{c}{i}") for c in columns for i in range(FANOUT)]
    wide = nodes.groupBy("tree", F.floor(F.col("place") / FANOUT).alias("place")).agg(F.first("size").alias("size"), *slots)
    together = F.sha2(F.concat_ws("", *[f"digest{i}" for i in range(FANOUT)]), 256)
    return wide.withColumn("digest", F.when(F.col("size") == 1, F.col("digest0")).otherwise(together))


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The parents of every level, from the lowest to that of the tops of all trees."""
    left = leaves.agg(F.max("size")).first()[0] or 1
    levels = [cut_lineage(_parents(leaves, ["digest", "row"]))]
    while (left := -(-left // FANOUT)) > 1:
        nodes = levels[-1].select("tree", "place", F.ceil(F.col("size") / FANOUT).alias("size"), "digest")
        levels.append(cut_lineage(_parents(nodes, ["digest"])))
    return levels


def _proofs(levels: Sequence[DataFrame], tops: DataFrame) -> DataFrame:
    """Every leaf's row and digest, with siblings; ``tops`` has tree, siblings above it and what all leaves get."""
    others = [c for c in tops.columns if c not in ("tree", "siblings")]
    nodes = tops.withColumn("place", F.lit(0).cast("long"))
    for k, parents in reversed(list(enumerate(levels))):
        kept = ["digest"] if k else ["digest", "row"]
        side = lambda slots: F.concat_ws("", *[f"digest{i}" for i in slots]) if slots else F.lit("")
        children = F.array(*[F.struct(
            F.lit(i).alias("slot"), *[F.col(f"{c}{i}").alias(c) for c in kept],
            F.struct(side(range(i)).alias("left"), side(range(i + 1, FANOUT)).alias("right")).alias("run"))
            for i in range(FANOUT)])
        nodes = (parents.drop("digest").join(nodes.select("tree", "place", "siblings", *others), ["tree", "place"])
                 .withColumn("child", F.explode(F.filter(children, lambda c: c["digest"].isNotNull())))
                 .select("tree", (F.col("place") * FANOUT + F.col("child.slot")).alias("place"), *others,
                         *[F.col(f"child.{c}") for c in kept],
                         F.when(F.col("size") == 1, F.col("siblings"))
                         .otherwise(F.concat(F.array("child.run"), "siblings")).alias("siblings")))
    return nodes


def prove(rows: DataFrame) -> DataFrame:
    """Proofs for ``rows``, which have group, key, digest and a struct ``row`` that is handed on.

    Returns row, digest, subroot, root and siblings: for each level from the
    row's own to the root, the digests ``left`` and ``right`` of it in its run.
    Null groups form a tree of their own, which comes first, like null keys in a
    tree.  Rows that repeat a key are ordered by digest.
    """
    levels = _levels(_in_order(cut_lineage(rows)))
    subroots = levels[-1].select(F.lit(0).alias("group"), F.col("tree").alias("key"), "digest", F.struct("tree").alias("row"))
    above = _levels(_in_order(subroots))
    nothing = F.array().cast("array<struct<left:string,right:string>>")
    tops = _proofs(above, above[-1].select("tree", F.col("digest").alias("root"), nothing.alias("siblings")))
    return _proofs(levels, tops.select("row.tree", "siblings", F.col("digest").alias("subroot"), "root")).select(
        "row", "digest", "subroot", "root", "siblings")


def fold(digest: Column, siblings: Column) -> Column:
    """The root that follows from a row's digest and the siblings of its proof."""
    return F.aggregate(siblings, digest, lambda d, run: F.sha2(F.concat(run["left"], d, run["right"]), 256))


def audit(docs: DataFrame, received: Mapping[str, str], fields: Sequence[str] = FIELDS,
          group_col: str = "lang", id_col: str = "doc_id") -> DataFrame:
    """Build the manifest of ``docs`` and check every row as it was received.

    ``received`` names, for fields that were sent, the column of ``docs`` with the
    value that arrived.  Returns doc_id, leaf, subroot, root, siblings, folded_root
    (from what was received) and verified, one row per row of ``docs``.  Nulls
    differ from empty texts.  An empty table gives an empty result; columns that
    are neither fields nor received are ignored.
    """
    of = lambda c: F.col(f"`{c}`")
    rows = docs.select(of(group_col).alias("group"), of(id_col).alias("key"),
                       row_digest([of(c) for c in fields]).alias("digest"),
                       F.struct(of(id_col).alias("doc_id"),
                                row_digest([of(received.get(c, c)) for c in fields]).alias("arrived")).alias("row"))
    proved = prove(rows).withColumn("folded_root", fold(F.col("row.arrived"), F.col("siblings")))
    return proved.select("row.doc_id", F.col("digest").alias("leaf"), "subroot", "root", "siblings", "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))
