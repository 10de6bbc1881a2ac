"""Exact deduplication by naming blocks of text with integers.

Every text is cut into blocks of a fixed size.  The different blocks are
sorted and numbered, so that a number stands for one content; then the numbers
of adjacent blocks are paired, the different pairs are sorted and numbered,
and so on until each text has a single number.  Two texts get the same number
exactly when they are equal, whatever their length, and no comparison ever
needs more than one block of two texts.

Rows carry a 128-bit digest of their blocks instead of the blocks.  The
contents under each digest are compared; should two different blocks ever
share a digest, all digests are renewed with another salt.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affinis.llm.work import ascii_lower, cut_lineage, keep_chosen

BLOCK_BYTES = 16384


def _blocks(text, size: int):
    """The UTF-8 bytes of ``text`` in pieces of ``size``; an empty text is one empty block."""
    raw = text.cast("binary")
    last = F.greatest(F.lit(0), F.floor((F.octet_length(raw) - 1) / size)).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(raw, i * size + 1, F.lit(size)))


def _digest(block, salt: int):
    return F.md5(F.concat(F.lit(f"{salt}:").cast("binary"), block))


def _numbered(distinct: DataFrame, keys: list[str], spread) -> DataFrame:
    """Number the rows of ``distinct`` in sorted order within 65,536 even ranges.

    A number depends only on the set of rows, not on how Spark deals them out.
    """
    ranges = 1 << 16
    order = Window.partitionBy("range").orderBy(*keys)
    return (distinct.withColumn("range", F.pmod(spread, F.lit(ranges)))
            .withColumn("name", (F.row_number().over(order) - 1).cast("long") * ranges + F.col("range"))
            .drop("range"))


def _rows_with_digests(docs, id_col, text_col, block_bytes, salt):
    text = ascii_lower(F.col(f"`{text_col}`"))
    return cut_lineage(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(f"`{id_col}`").alias("doc_id"),
        F.sha2(text, 256).alias("text_sha256"),
        F.transform(_blocks(text, block_bytes), lambda b: _digest(b, salt)).alias("digests")))


def _digests_collide(docs, text_col, block_bytes, salt) -> bool:
    """Whether two different blocks share a digest, by comparing the contents."""
    block = F.explode(_blocks(ascii_lower(F.col(f"`{text_col}`")), block_bytes)).alias("block")
    contents = (docs.select(block).groupBy(_digest(F.col("block"), salt))
                .agg(F.min("block").alias("low"), F.max("block").alias("high")))
    return not contents.where("low <> high").limit(1).isEmpty()


def name_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per row of ``docs``: row, doc_id, text_sha256, level, name.

    Rows have equal (level, name) exactly when their texts are equal after
    lower-casing A-Z; null counts as empty.  ``row`` is a unique number.
    """
    for salt in count():
        if not _digests_collide(docs, text_col, block_bytes, salt):
            break
    rows = _rows_with_digests(docs, id_col, text_col, block_bytes, salt)
    placed = rows.select("row", F.size("digests").alias("left_over"),
                         F.posexplode("digests").alias("pos", "digest"))
    names = _numbered(placed.select("digest").distinct(), ["digest"], F.xxhash64("digest"))
    current = cut_lineage(placed.join(names, "digest").select("row", "left_over", "pos", "name"))
    longest = rows.agg(F.max(F.size("digests"))).first()[0] or 1
    done = current.where("left_over = 1").select("row", F.lit(0).alias("level"), "name")
    level = 0
    while longest > 1:
        level, longest = level + 1, (longest + 1) // 2
        pairs = (current.where("left_over > 1")
                 .groupBy("row", F.floor(F.col("pos") / 2).cast("int").alias("pos"))
                 .agg(F.floor((F.first("left_over") + 1) / 2).cast("int").alias("left_over"),
                      F.max(F.when(F.col("pos") % 2 == 0, F.col("name"))).alias("first"),
                      F.coalesce(F.max(F.when(F.col("pos") % 2 == 1, F.col("name"))), F.lit(-1))
                      .alias("second")))
        names = _numbered(pairs.select("first", "second").distinct(), ["first", "second"],
                          F.xxhash64("first", "second"))
        current = cut_lineage(pairs.join(names, ["first", "second"])
                              .select("row", "left_over", "pos", "name"))
        done = done.unionByName(current.where("left_over = 1")
                                .select("row", F.lit(level).alias("level"), "name"))
    return rows.drop("digests").join(done, "row")


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Which row of each group of equal texts stays: doc_id, keep_id, group_size, kept, text_sha256.

    Returns one row per row of ``docs``.  Texts are equal when identical after
    lower-casing A-Z; null texts count as empty.  The row with the largest id
    stays; null ids come last, and of rows that share the largest id one stays.
    An empty table gives an empty result; other columns are ignored.
    """
    named = cut_lineage(name_texts(docs, id_col, text_col, block_bytes))
    groups = (named.groupBy("level", "name")
              .agg(F.max(F.struct("doc_id", "row")).alias("keep"), F.count(F.lit(1)).alias("group_size")))
    return (named.join(groups, ["level", "name"])
            .select("doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
                    (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, chosen as :func:`find_copies` does."""
    found = cut_lineage(find_copies(docs, id_col, text_col))
    chosen = (found.groupBy("doc_id", "text_sha256")
              .agg(F.max("kept").alias("kept"), F.count(F.lit(1)).alias("copies")).where("kept"))
    return keep_chosen(docs, chosen, ["doc_id", "text_sha256"],
                       [F.col(f"`{id_col}`"), F.sha2(ascii_lower(F.col(f"`{text_col}`")), 256)])
