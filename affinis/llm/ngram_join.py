"""Documents that share nearly all their word n-grams, by fragments of one order of n-grams.

All n-grams have one global order, that of their 64-bit hashes.  It is cut into
fragments, and a document's sorted n-grams with it.  Two sets whose Jaccard
similarity is high enough differ in few n-grams.  With more fragments than
that, some fragment is the same in both, so documents are compared only if they
have such a fragment in common, directly or through others.  Long texts get more
fragments than short ones; each joins the scheme of its own size and those of
larger partners.

Compared documents are exact: for every fragment of the order, the n-grams that
two documents share there are counted (a product of 0/1 matrices), and the
counts are summed per pair.  Equal sets are folded into one before, and a group
too large for one task is dealt out as pairs of tiles.  Only the links that
connect a group leave a task, never all its pairs.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinis.llm.components import connected_components
from affinis.llm.simhash_dedup import shingle_hashes
from affinis.llm.work import cut_lineage

SHINGLE_WORDS, PERCENT = 3, 90
#: Documents and n-grams of a tile, and n-grams of one fragment in a task.
TILE_DOCUMENTS, TILE_SHINGLES, COLUMNS = 1024, 1 << 20, 4096
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
_TOPS = [1]


def _sorted_shingles(text: str | None, size: int) -> np.ndarray:
    parts = list(shingle_hashes(text, size))
    return np.unique(np.concatenate(parts)) if parts else np.empty(0, np.uint64)


def _schemes(size: int, percent: int) -> Iterator[tuple[int, int]]:
    """Number and most differences of each size class in which a partner of at least ``size`` may lie."""
    largest = size * 100 // percent
    while _TOPS[-1] < largest:
        _TOPS.append(max(_TOPS[-1] + 1, _TOPS[-1] * 5 // 4))
    for k in range(bisect_left(_TOPS, size), bisect_left(_TOPS, largest) + 1):
        differences = 2 * _TOPS[k] * (100 - percent) // (100 + percent)
        if differences:  # Otherwise only equal sets are similar enough.
            yield k, differences


def fragment_keys(shingles: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Numbers for the contents of a set's fragments; similar sets have one in common.

    A set leaves out its smallest fragments, which say least.  Each side of a
    pair may leave out ``spare`` of them, so there are twice as many more.
    """
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(shingles)))
    keys = [np.empty(0, np.uint64)]
    for scheme, differences in _schemes(len(shingles), percent):
        spare = (differences + 12) // 16
        count = differences + 1 + 2 * spare
        fragment = (shingles >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)
        bounds = np.searchsorted(fragment, np.arange(count + 1, dtype=np.uint64))
        place = np.arange(count, dtype=np.uint64) + np.uint64(scheme << 32)
        key = (sums[bounds[1:]] - sums[bounds[:-1]] + place * _ODD[0]) * _ODD[1]
        keys.append(key[np.argsort(np.diff(bounds), kind="stable")[spare:]])
    return np.concatenate(keys)


def _mark(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """For every row its set's size, digest and fragment keys."""
    def run(batches):
        for batch in batches:
            sizes, digests, keys = [], [], []
            for text in batch.column(3):
                shingles = _sorted_shingles(text.as_py(), size)
                sizes.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                keys.append(fragment_keys(shingles, percent).view(np.int64))
            ends = np.cumsum([0, *map(len, keys)])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.empty(0, np.int64), *keys])))],
                ["row", "doc_id", "mark", "n_shingles", "digest", "keys"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "mark", "text").mapInArrow(
        run, f"row bigint, doc_id {kind}, mark bigint, n_shingles bigint, digest binary, keys array<bigint>")


def _with_first(batches):
    """Of rows (key, row) sorted by key, each row with the first one of its key."""
    key = first = None
    for batch in batches:
        keys, rows = (batch.column(k).to_numpy() for k in range(2))
        if not len(keys):
            continue
        starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        firsts = rows[starts]
        if keys[0] == key:
            firsts[0] = first
        key, first = keys[-1], firsts[-1]
        firsts = np.repeat(firsts, np.diff(np.append(starts, len(keys))))
        links = np.unique(np.stack((firsts, rows), axis=1)[firsts != rows], axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many n-grams every two of the sorted sets share, summed over fragments of their order."""
    shingles, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(shingles)
    shingles, owner = shingles[order], owner[order]
    first = np.concatenate(([True], shingles[1:] != shingles[:-1]))
    column = np.cumsum(first) - 1
    shared = np.bincount(column)[column] > 1
    owner, column = owner[shared], np.cumsum(first[shared]) - 1
    total = np.zeros((len(sets), len(sets)))
    cuts = np.searchsorted(column, np.arange(0, (column[-1] if len(column) else -1) + 1 + COLUMNS, COLUMNS))
    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
        has = np.zeros((len(sets), int(column[b - 1]) - k * COLUMNS + 1), np.float32)
        has[owner[a:b], column[a:b] - k * COLUMNS] = 1
        total += has @ has.T
    return total


def _links(nodes: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Each linked node with the first one of its component."""
    sizes, both = np.array([len(s) for s in sets]), overlaps(sets)
    linked = 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
    np.fill_diagonal(linked, True)
    least, before = np.arange(len(sets)), None
    while not np.array_equal(least, before):
        before, least = least, np.where(linked, least[None, :], len(sets)).min(axis=1)
    moved = np.flatnonzero(least != np.arange(len(sets)))
    return nodes[moved], nodes[least[moved]]


def _compare_cells(size: int, percent: int):
    """Links within each cell, from rows (cell, node, text) sorted by cell."""
    def run(batches):
        cell, nodes, sets = None, [], []

        def links():
            found = _links(np.array(nodes), sets, percent) if len(nodes) > 1 else (np.empty(0, np.int64),) * 2
            return pa.RecordBatch.from_arrays([pa.array(side) for side in found], ["a", "b"])
        for batch in batches:
            for c, node, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                if c != cell:
                    yield links()
                    cell, nodes, sets = c, [], []
                nodes.append(node)
                sets.append(_sorted_shingles(text.as_py(), size))
        yield links()
    return run


def _cells(nodes: DataFrame, tile_documents: int) -> DataFrame:
    """The cells of each node (component, node, n_shingles and others): one, or its tile with every other."""
    tiles = nodes.groupBy("component").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / tile_documents), F.ceil(F.sum("n_shingles") / TILE_SHINGLES)).cast("int").alias("tiles"))
    own = F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int")
    return (nodes.join(tiles, "component").withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
            .withColumn("cell", F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")))
            .drop("component", "tiles", "own", "other"))


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS,
                      percent: int = PERCENT, tile_documents: int = TILE_DOCUMENTS) -> DataFrame:
    """One row per document: doc_id, n_shingles (different ones) and component_id.

    Documents link when they share at least ``percent`` of a hundred parts of all
    their n-grams.  Words are parted by ASCII white space, with A-Z lower-cased; fewer
    than ``shingle_words`` of them form one n-gram.  Null texts and those without
    words link with nothing.  ``component_id`` is the smallest id reachable, and null
    where no row of the component has an id.  Rows that repeat an id are all
    returned.  An empty table gives an empty result; other columns are ignored.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    text = F.col(f"`{text_col}`").cast("string")
    docs = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.xxhash64(text).alias("mark"), text.alias("text"))
    marked = cut_lineage(_mark(docs, shingle_words, percent))
    classes = cut_lineage(marked.where("n_shingles > 0").groupBy("digest").agg(
        F.min("row").alias("node"), F.min("doc_id").alias("first_id")))
    firsts = marked.join(classes.select(F.col("node").alias("row")), "row", "left_semi")
    keys = (firsts.select(F.explode("keys").alias("key"), "row")
            .repartition(parts, "key").sortWithinPartitions("key"))
    candidates = connected_components(keys.mapInArrow(_with_first, "a bigint, b bigint"))

    nodes = cut_lineage(marked.drop("keys", "digest").join(candidates, F.col("row") == F.col("node")))
    cells = _cells(nodes, tile_documents).withColumnsRenamed({"doc_id": "id_", "mark": "mark_"})
    # A node's text is found again by its id and hash; rows that repeat both have the same text.
    texts = docs.join(cells, F.col("doc_id").eqNullSafe(F.col("id_")) & (F.col("mark") == F.col("mark_")))
    dealt = texts.select("cell", "node", "text").repartition(parts, "cell").sortWithinPartitions("cell")
    linked = connected_components(dealt.mapInArrow(_compare_cells(shingle_words, percent), "a bigint, b bigint"))

    placed = cut_lineage(classes.join(linked, "node", "left").select(
        "digest", "first_id", F.coalesce("component", "node").alias("component")))
    least = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = placed.join(least, "component").select("digest", "component_id")
    return (marked.where("n_shingles > 0").join(named, "digest").select("doc_id", "n_shingles", "component_id")
            .unionByName(marked.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))))
