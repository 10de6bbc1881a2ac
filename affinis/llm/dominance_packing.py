"""Packing of documents into sequences of a fixed number of tokens.

How many sequences are needed depends only on how many pieces there are of
each length, a table of at most ``capacity`` rows whatever the size of the
corpus.  The plan is made on that table.  First, sets of one to three pieces
that provably dominate all others with the same largest piece are fixed
(Martello and Toth's reduction): some best packing holds them, so they can be
taken out.  What remains is packed best-fit, the longest first.  The plan says
how often each pattern of lengths is used; the pieces of one length are then
numbered across the cluster and take their places by number.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affinis.llm.work import cut_lineage
from affinis.llm.word_bpe import word_encoder

CAPACITY, END_ID = 4096, 1
_NUMBERING_PARTS = 64

#: Runs of (length, pieces) that fill one sequence in order, and how many sequences do so.
Pattern = tuple[tuple[tuple[int, int], ...], int]


class _Lengths:
    """A multiset of lengths with the neighbours of any value."""

    def __init__(self, counts: dict[int, int]):
        self.count = {n: c for n, c in counts.items() if c}
        self.sorted = sorted(self.count)

    def take(self, *lengths: int, times: int = 1) -> None:
        for n in lengths:
            self.count[n] -= times
            if not self.count[n]:
                del self.count[n]
                self.sorted.pop(bisect_right(self.sorted, n) - 1)

    def fitting(self, room: int, *used: int) -> int | None:
        """The longest piece of at most ``room``, besides the pieces ``used``."""
        at = bisect_right(self.sorted, room) - 1
        while at >= 0 and self.count[self.sorted[at]] <= used.count(self.sorted[at]):
            at -= 1
        return self.sorted[at] if at >= 0 else None

    def smallest(self, k: int, *used: int) -> list[int]:
        found: list[int] = []
        for n in self.sorted:
            found += [n] * min(k - len(found), self.count[n] - used.count(n))
            if len(found) == k:
                break
        return found


def _dominating(left: _Lengths, capacity: int, longest: int) -> tuple[int, ...] | None:
    """A set with ``longest`` that dominates every other feasible set with it, if one is found.

    A set dominates another if its pieces can be exchanged for groups of the
    other's pieces that are no longer in total: the exchange keeps any packing
    valid and needs no more sequences.
    """
    room = capacity - longest
    partner = left.fitting(room, longest)
    if partner is None:
        return (longest,)
    few = left.smallest(3, longest)
    if partner == room or len(few) < 2 or few[0] + few[1] > room:
        return longest, partner  # it fills the sequence, or no two pieces fit beside the longest
    if len(few) == 3 and sum(few) <= room:
        return None  # sets of four and more are not examined
    # At most two pieces fit beside it.  The largest total of two decides.
    best, widest = 0, 0
    for a in reversed(left.sorted[:bisect_right(left.sorted, partner)]):
        if 2 * a < best and 2 * a < widest:
            break
        if left.count[a] <= (a == longest):
            continue
        b = left.fitting(min(a, room - a), longest, a)
        if b is not None:
            best, widest = max(best, a + b), max(widest, b)
    if partner >= best:
        return longest, partner
    second = left.fitting(room - partner, longest, partner)
    return (longest, partner, second) if second is not None and second >= widest else None


def reduce_instance(counts: dict[int, int], capacity: int) -> tuple[list[Pattern], dict[int, int]]:
    """Fix dominating sets; returned are their patterns and the lengths that remain.

    Two pieces that fill a sequence exactly dominate for either piece, so all
    such pairs are fixed first; then lengths are examined from the longest on
    for as long as a set is found.
    """
    left, fixed = _Lengths(counts), []
    for n in list(reversed(left.sorted)):
        other = capacity - n
        if n == capacity or (n > other and other in left.count) or (n == other and left.count.get(n, 0) > 1):
            members = (n,) if n == capacity else (n, other)
            times = left.count[n] // 2 if n == other else min(left.count[m] for m in members)
            left.take(*members, times=times)
            fixed.append((tuple((m, 1) for m in members), times))
    for n in list(reversed(left.sorted)):
        while n in left.count and (members := _dominating(left, capacity, n)):
            times = min(left.count[m] // members.count(m) for m in members)
            # Repeating the set is only certain while no other length runs out.
            times = max(1, times - 1) if len(members) > 1 else times
            left.take(*members, times=times)
            fixed.append((tuple((m, 1) for m in members), times))
    return fixed, left.count


def best_fit(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Best-fit packing, longest first; equal sequences are filled together."""
    rooms: list[int] = []
    open_: dict[int, list[Pattern]] = defaultdict(list)

    def put(room: int, runs: tuple, times: int) -> None:
        if times:
            if not open_[room]:
                rooms.insert(bisect_right(rooms, room), room)
            open_[room].append((runs, times))

    for n in sorted(counts, reverse=True):
        count = counts[n]
        while count:
            at = bisect_right(rooms, n - 1)
            if at == len(rooms):
                put(capacity, (), -(-count // (capacity // n)))
                continue
            room = rooms[at]
            runs, times = open_[room].pop()
            if not open_[room]:
                rooms.pop(at)
            each = room // n  # after one piece, the same sequence has the least room that fits
            full, rest = min(times, count // each), 0
            put(room - each * n, (*runs, (n, each)), full)
            count -= full * each
            if full < times and count:
                rest, count = count, 0
                put(room - rest * n, (*runs, (n, rest)), 1)
            put(room, runs, times - full - bool(rest))
    return [pattern for same in open_.values() for pattern in same if pattern[0]]


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[Pattern]:
    fixed, rest = reduce_instance(counts, capacity)
    return fixed + best_fit(rest, capacity)


def _places(patterns: list[Pattern]) -> dict[int, tuple[np.ndarray, ...]]:
    """For each length: from which number on its pieces go where.

    A row (number, first sequence, pieces in a sequence, offset) tells where the
    pieces from that number up to the next row's go.
    """
    rows, used, sequence = defaultdict(list), defaultdict(int), 0
    for runs, times in patterns:
        offset = 0
        for length, each in runs:
            rows[length].append((used[length], sequence, each, offset))
            used[length] += each * times
            offset += length * each
        sequence += times
    return {n: tuple(np.array(column, np.int64) for column in zip(*r)) for n, r in rows.items()}


def cut_documents(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text",
                  capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: doc_id, piece, start, length and ids_crc32.

    A document's ids are those of its text and ``end_id``; a null text has only that.
    """
    def run(batches):
        encoder = word_encoder(tokenizer_json)
        for batch in batches:
            rows, found = [], []
            for k, text in enumerate(batch.column(1)):
                ids = np.append(encoder.encode(text.as_py()), np.uint32(end_id)).astype("<u4")
                for start in range(0, len(ids), capacity):
                    part = ids[start:start + capacity]
                    rows.append(k)
                    found.append((start // capacity, start, len(part), zlib.crc32(part.tobytes())))
            numbers = np.array(found, np.int64).reshape(-1, 4)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(numbers[:, 0].astype(np.int32)),
                 *(pa.array(numbers[:, c]) for c in (1, 2, 3))], ["doc_id", "piece", "start", "length", "ids_crc32"])
    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with sequence_id and offset, by their column length.

    Pieces of one length are numbered in parts, so a very common length is
    spread over tasks; only counts by length and part reach the driver.
    """
    parts = cut_lineage(pieces.withColumn("part", F.pmod(F.monotonically_increasing_id(), F.lit(_NUMBERING_PARTS))
                                          .cast("int")).withColumn("row", F.monotonically_increasing_id()))
    before: dict[tuple[int, int], int] = {}
    counts: dict[int, int] = defaultdict(int)
    for row in sorted(parts.groupBy("length", "part").count().collect()):
        before[row["length"], row["part"]] = counts[row["length"]]
        counts[row["length"]] += row["count"]
    places = _places(plan(dict(counts), capacity))

    @F.arrow_udf("sequence_id bigint, offset bigint")
    def place(length: pa.Array, part: pa.Array, rank: pa.Array) -> pa.Array:
        lengths, shares = length.to_numpy(), part.to_numpy()
        number = rank.to_numpy() - 1 + np.array([before[k] for k in zip(lengths.tolist(), shares.tolist())], np.int64)
        sequence, offset = np.empty_like(number), np.empty_like(number)
        order = np.argsort(lengths, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
            if len(rows):
                n = int(lengths[rows[0]])
                first, base, each, at = places[n]
                k = np.searchsorted(first, number[rows], side="right") - 1
                beyond = number[rows] - first[k]
                sequence[rows] = base[k] + beyond // each[k]
                offset[rows] = at[k] + beyond % each[k] * n
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)], ["sequence_id", "offset"])

    rank = F.row_number().over(Window.partitionBy("length", "part").orderBy("row")).cast("long")
    placed = parts.withColumn("rank", rank).withColumn("place", place("length", "part", "rank"))
    return placed.select(*pieces.columns, "place.sequence_id", "place.offset")


def pack_documents(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Every document in as few sequences as found: one row per piece, with its sequence and place.

    Only documents longer than a sequence are cut.  Null and empty texts take
    one token; rows that repeat an id are packed each on their own; an empty
    table gives an empty result, and other columns are ignored.
    """
    return place_pieces(cut_documents(docs, tokenizer_json, id_col, text_col, capacity, end_id), capacity)
