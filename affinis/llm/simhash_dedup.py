"""Near-duplicate documents by SimHash fingerprints within a bit distance.

Documents link when their 64-bit fingerprints differ in at most ``radius``
bits, and linked documents form one component.  The comparison is exact.
Equal fingerprints are first folded into one.  Two fingerprints within the
radius agree in at least one of ``radius + 1`` segments, so each is compared
only with those that share a segment with it; with more data, more and longer
combinations of segments keep these groups small.  Within a group the
fingerprints are sorted by population count and cut into tiles; tiles whose
counts differ by more than the radius cannot hold a link and are skipped, and
the others are compared whole, by exclusive-or and bit counts in numpy.
A group too large for one task is dealt out as pairs of such tiles.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from affinis.llm.components import connected_components
from affinis.llm.work import cut_lineage

SHINGLE_WORDS, RADIUS = 4, 4
TILE = 1024
#: Fingerprints of one group that a single task compares; larger groups are dealt out.
GROUP_ROWS = 32768
_SLICE_BYTES = 1 << 22
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def _words_in_slices(raw: bytes) -> Iterator[list[bytes]]:
    start = 0
    while start < len(raw):
        gap = _SPACE.search(raw, start + _SLICE_BYTES) if len(raw) - start > _SLICE_BYTES else None
        end = gap.start() if gap else len(raw)
        yield raw[start:end].split()
        start = end


def shingle_hashes(text: str | None, size: int) -> Iterator[np.ndarray]:
    """XXH64 (seed 42) of all ``size``-word shingles, in arrays of bounded length."""
    carried: list[bytes] = []
    whole = True
    for words in _words_in_slices((text or "").encode("utf-8", "surrogatepass").lower()):
        words = carried + words
        if len(words) >= size:
            whole = False
            joined = b" ".join(words)
            ends = np.cumsum([len(w) + 1 for w in words]) - 1
            starts = np.concatenate(([0], ends[:-1] + 1))
            yield np.array([xxh64_intdigest(joined[a:b], 42) for a, b in
                            zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist())],
                           dtype=np.uint64)
            carried = words[len(words) - size + 1:]
        else:
            carried = words
    if whole and carried:
        yield np.array([xxh64_intdigest(b" ".join(carried), 42)], dtype=np.uint64)


def fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """A bit is 1 if set in over half of the text's shingle hashes; 0 for a text without words."""
    ones, total = np.zeros(64, dtype=np.int64), 0
    for hashes in shingle_hashes(text, size):
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        for part in np.array_split(bits, max(1, len(bits) // 65536)):
            ones += part.sum(axis=0, dtype=np.uint32)
        total += len(hashes)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Columns doc_id and fingerprint (its 64 bits as a signed long), one row per document."""
    def run(batches):
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, fingerprint bigint")


def _group_keys(radius: int, segments: int):
    """Masks of the bits that one combination of whole segments covers."""
    cuts = [round(i * 64 / segments) for i in range(segments + 1)]
    masks = [((1 << b) - (1 << a)) for a, b in zip(cuts, cuts[1:])]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    chosen = [signed(sum(c)) for c in combinations(masks, segments - radius)]
    return F.array(*[F.struct(F.lit(i).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                     for i, m in enumerate(chosen)])


def _local_links(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Each linked fingerprint with the first of its component among ``prints``."""
    counts = np.bitwise_count(prints).astype(np.int16)
    order = np.argsort(counts, kind="stable")
    prints, counts = prints[order], counts[order]
    parent = np.arange(len(prints))
    for a in range(0, len(prints), TILE):
        for b in range(a, len(prints), TILE):
            if counts[b] - counts[min(a + TILE, len(prints)) - 1] > radius:
                break
            close = np.bitwise_count(prints[a:a + TILE, None] ^ prints[None, b:b + TILE]) <= radius
            i, j = np.nonzero(np.triu(close, 1) if a == b else close)
            i, j = i + a, j + b
            while len(i):
                left, right = parent[i], parent[j]
                apart = left != right
                i, j, left, right = i[apart], j[apart], left[apart], right[apart]
                np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
                while not np.array_equal(parent, above := parent[parent]):
                    parent = above
    linked = np.flatnonzero(parent != np.arange(len(prints)))
    return prints[linked], prints[parent[linked]]


def _links_by_cell(radius: int):
    """Links within each cell, from rows (cell, fingerprint) sorted by cell."""
    def run(batches):
        cells, prints = np.empty(0, np.int64), np.empty(0, np.uint64)
        last = False
        batches = iter(batches)
        while not last:
            batch = next(batches, None)
            last = batch is None
            if not last:
                cells = np.concatenate((cells, batch.column(0).to_numpy()))
                prints = np.concatenate((prints, batch.column(1).to_numpy().view(np.uint64)))
            edges = np.flatnonzero(np.diff(cells)) + 1
            bounds = np.concatenate(([0], edges, [len(cells)] if last else []))
            wide = np.flatnonzero(np.diff(bounds) > 1)
            found = [_local_links(prints[int(bounds[k]):int(bounds[k + 1])], radius) for k in wide]
            keep = int(bounds[-1])
            cells, prints = cells[keep:], prints[keep:]
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(side).view(np.int64)) for side in zip(*found)], ["a", "b"])
    return run


def _cells(prints: DataFrame, radius: int, group_rows: int) -> DataFrame:
    """Where each fingerprint is compared: rows of a cell hash and a fingerprint."""
    segments, distinct = radius + 1, prints.count()
    while segments < 2 * radius and distinct > group_rows << (64 * (segments - radius) // segments):
        segments += 1
    placed = prints.select("fingerprint", F.explode(_group_keys(radius, segments)).alias("key"))
    count = F.bit_count("fingerprint")
    sizes = placed.groupBy("key").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > group_rows)
    crowded = cut_lineage(sizes.select("key"))
    whole = F.xxhash64("key").alias("cell")
    if crowded.isEmpty():
        return placed.select(whole, "fingerprint")
    # Tiles of a crowded group: by population count, and by a hash where one count has many rows.
    hot = placed.join(crowded, "key").withColumn("ones", count)
    tiles = (hot.groupBy("key", "ones").agg(F.ceil(F.count(F.lit(1)) * 2 / group_rows).cast("int").alias("n"))
             .groupBy("key").agg(F.map_from_entries(F.collect_list(F.struct("ones", "n"))).alias("tiles")))
    near = F.explode(F.filter(F.sequence(F.col("ones") - radius, F.col("ones") + radius),
                              lambda p: F.map_contains_key("tiles", p))).alias("other")
    spread = (hot.join(tiles, "key")
              .withColumn("own", F.pmod(F.xxhash64("fingerprint"), F.element_at("tiles", F.col("ones"))))
              .select("key", "fingerprint", "tiles", "ones", "own", near)
              .select("key", "fingerprint", F.struct("ones", "own").alias("tile"),
                      F.explode(F.transform(F.sequence(F.lit(0), F.element_at("tiles", F.col("other")) - 1),
                                            lambda i: F.struct(F.col("other").alias("ones"),
                                                               i.cast("bigint").alias("own")))).alias("with")))
    dealt = spread.select(F.xxhash64("key", F.least("tile", "with"), F.greatest("tile", "with")).alias("cell"),
                          "fingerprint")
    return placed.join(crowded, "key", "left_anti").select(whole, "fingerprint").unionByName(dealt)


def group_fingerprints(prints: DataFrame, radius: int = RADIUS, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Columns node and component for the fingerprints that link to another one."""
    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cells = _cells(prints, radius, group_rows).repartition(parts, "cell").sortWithinPartitions("cell")
    return connected_components(cells.mapInArrow(_links_by_cell(radius), "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS,
                    group_rows: int = GROUP_ROWS) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    Words are runs of characters other than ASCII white space, with A-Z
    lower-cased; a text of fewer than ``shingle_words`` words is one shingle, and one
    without words (or null) has fingerprint 0, which links like any other.
    ``component_id`` is the smallest id reachable; it is null only where no row of
    the component has an id.  Rows that repeat an id are all returned.  An
    empty table gives an empty result; other columns are ignored.
    """
    marked = cut_lineage(add_fingerprints(docs, id_col, text_col, shingle_words))
    prints = cut_lineage(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    linked = group_fingerprints(prints.select("fingerprint"), radius, group_rows)
    placed = cut_lineage(
        prints.join(linked, prints["fingerprint"] == linked["node"], "left")
        .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")))
    least = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = placed.join(least, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without near-duplicates: the row with the smallest id of each component stays.

    Null ids come last, and rows that repeat an id are told apart by a number,
    which is fixed by writing the rows once.
    """
    key = F.col(f"`{id_col}`")
    rows = cut_lineage(docs.withColumn("__row", F.monotonically_increasing_id()))
    place = F.struct(key.isNull().alias("none"), key.alias("id"), F.col("__row").alias("row"))
    found = near_duplicates(rows.select(place.alias("place"), F.col(f"`{text_col}`").alias("text")), "place", "text")
    chosen = found.where("doc_id = component_id").select(F.col("doc_id.row").alias("__row"))
    return rows.join(chosen, "__row", "left_semi").select(*[F.col(f"`{c}`") for c in docs.columns])
