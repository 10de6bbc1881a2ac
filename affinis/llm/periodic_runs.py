"""Stretches of text that repeat themselves word by word, and text without the repeats.

A run is a stretch whose words recur with a smallest period, at least twice and
over at least ``SHORTEST`` words, and which no neighbouring word extends.  All
runs are found, in texts of any length, by asking how far the text agrees with
itself one period ahead.  A run of period q covers a multiple of q, so for every
q only the places 0, q, 2q, ... are asked, about n log n for a text of n words.

The answers come from an index of sampled suffixes.  Their places modulo
``SPAN`` form a difference cover: from any two places, the same few words ahead,
both are samples.  Only samples are sorted; a question compares those few words
and then takes the minimum of the shared prefixes between the two samples in
sorted order, from a table of minima.

Texts are indexed in batches, with a word of its own after each text.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORTEST = 12
#: Every difference modulo SPAN is that of two places in COVER.
SPAN, COVER = 13, (0, 1, 3, 9)
_AHEAD = np.array([[min(d for d in range(SPAN) if (i + d) % SPAN in COVER and (j + d) % SPAN in COVER)
                    for j in range(SPAN)] for i in range(SPAN)])
#: Bytes of the texts that are indexed together, and places that are asked at a time.
BATCH_BYTES, ASKED = 1 << 20, 1 << 20


def _ranks(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1].reshape(keys.shape)


def _agree(words: np.ndarray, i: np.ndarray, j: np.ndarray, found: np.ndarray, most: np.ndarray, step: int = 1) -> None:
    """Raise ``found``, the words by which places i and j agree, up to ``most`` by comparing words."""
    left = np.flatnonzero(found < most)
    while len(left):
        ahead = found[left] * step
        left = left[words[i[left] + ahead] == words[j[left] + ahead]]
        found[left] += 1
        left = left[found[left] < most[left]]


class SharedPrefixes:
    """How many words agree from two places on, for a sequence that ends with a word of its own."""

    def __init__(self, words: np.ndarray):
        rows = len(words) // SPAN + 2
        unique = words.max() + 1 + np.arange((rows + 1) * SPAN - len(words))
        self.words = words = np.concatenate((words, unique))
        places = np.array(COVER)[:, None] + SPAN * np.arange(rows)
        bits = int(words.max()).bit_length()
        names = words[places]
        for k in range(1, SPAN):
            if int(names.max()).bit_length() + bits > 62:
                names = _ranks(names)
            names = (names << bits) | words[places + k]
        # Names of 1, 2, 4, ... blocks of SPAN words, until every sample has its own.
        names = _ranks(names)
        levels = [names.astype(np.int32).ravel()]
        while names.max() + 1 < names.size:
            following = np.zeros_like(names)
            step = 1 << (len(levels) - 1)
            following[:, :-step] = names[:, step:]
            names = _ranks(names * names.size + following)
            levels.append(names.astype(np.int32).ravel())
        self.rows, self.order = rows, levels.pop()
        suffixes = np.argsort(self.order)
        a, b = suffixes[:-1].copy(), suffixes[1:].copy()
        shared = np.zeros(len(a), np.int32)
        for k in reversed(range(len(levels))):
            more = (levels[k][a] == levels[k][b]).astype(np.int32) << k
            shared += more
            a += more
            b += more
        self.minima = [shared]
        while 2 << (len(self.minima) - 1) <= len(shared):
            last, half = self.minima[-1], 1 << (len(self.minima) - 1)
            self.minima.append(np.minimum(last[:-half], last[half:]))

    def _sample(self, place: np.ndarray) -> np.ndarray:
        return self.order[np.searchsorted(COVER, place % SPAN) * self.rows + place // SPAN]

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """For different places i and j."""
        found = np.zeros(len(i), np.int64)
        ahead = _AHEAD[i % SPAN, j % SPAN]
        _agree(self.words, i, j, found, ahead)
        met = np.flatnonzero(found == ahead)
        a, b = (self._sample(p[met] + ahead[met]) for p in (i, j))
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp(high - low)[1] - 1
        blocks = np.empty(len(met), np.int64)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            table = self.minima[k]
            blocks[at] = np.minimum(table[low[at]], table[high[at] - (1 << k)])
        found[met] += blocks * SPAN
        most = found.copy()
        most[met] += SPAN
        _agree(self.words, i, j, found, most)
        return found


def _asked(starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places 0, q, 2q, ... of every text with their q, for all periods that fit twice."""
    periods = np.where(sizes >= SHORTEST, sizes // 2, 0)
    text = np.repeat(np.arange(len(sizes)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    count = (sizes[text] - 1) // period
    ends = np.cumsum(count)
    first = 0
    while first < len(text):
        last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + ASKED, "right")))
        n, q = count[first:last], period[first:last]
        step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        long = np.repeat(q, n)
        yield np.repeat(starts[text[first:last]], n) + step * long, long
        first = last


def runs_of(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Rows (start, end, period) of all runs, in this order.

    ``words`` holds the texts as numbers, each followed by a number of its own.
    """
    found, shared = [np.empty((0, 3), np.int64)], None
    for place, period in _asked(starts, sizes):
        same = np.flatnonzero(words[place] == words[place + period])
        place, period = place[same], period[same]
        # A run agrees with itself one period ahead in so many places at least.
        need = np.maximum(period, SHORTEST - period)
        few = np.full(len(place), SHORTEST // 2)
        after, before = np.zeros_like(place), np.zeros_like(place)
        _agree(words, place, place + period, after, few)
        _agree(words, place - 1, place + period - 1, before, few, -1)
        long = np.flatnonzero(after + before >= SHORTEST // 2)
        if not len(long):
            continue
        shared = shared or SharedPrefixes(words)
        place, period, need = place[long], period[long], need[long]
        after = shared(place, place + period)
        # The first place of a run that was asked lies less than a period behind its start.
        low, high = np.zeros_like(place), period.copy()
        text = np.searchsorted(starts, place, "right") - 1
        high = np.minimum(high, place - starts[text])
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_] + 1) // 2
            at = place[open_] - middle
            fits = shared(at, at + period[open_]) >= middle
            low[open_[fits]] = middle[fits]
            high[open_[~fits]] = middle[~fits] - 1
        whole = (low < period) & (after + low >= need)
        found.append(np.stack((place - low, place + period + after, period), axis=1)[whole])
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # Multiples of a run's period give the same stretch again.
    again = (runs[1:, :2] == runs[:-1, :2]).all(axis=1)
    runs = runs[np.concatenate(([True], ~again))] if len(runs) else runs
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in a row, and how many each text has."""
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    words, text = parts.flatten(), pc.list_parent_indices(parts)
    real = pc.not_equal(pc.binary_length(words), 0)  # White space at an end of a text leaves an empty part.
    return words.filter(real), np.bincount(text.filter(real), minlength=len(texts))


def describe(texts: pa.Array) -> pa.StructArray:
    """For each text its words, its runs, and the text without repeats."""
    words, sizes = _words(texts)
    starts = np.cumsum(sizes + 1) - sizes - 1
    codes = words.dictionary_encode()
    numbers = np.insert(codes.indices.to_numpy().astype(np.int64), np.cumsum(sizes),
                        len(codes.dictionary) + np.arange(len(sizes)))
    runs = runs_of(numbers, starts, sizes)
    text = np.searchsorted(starts, runs[:, 0], "right") - 1
    # Places among the words, which have none of their own between texts.
    first, end = runs[:, 0] - text, runs[:, 1] - text
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, first + runs[:, 2], 1)
    np.add.at(depth, end, -1)
    kept = np.cumsum(depth)[:-1] == 0
    before = np.concatenate(([0], np.cumsum(kept)))[np.concatenate(([0], np.cumsum(sizes)))]
    collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(before, pa.int32()), words.filter(pa.array(kept))), " ")
    own = pa.StructArray.from_arrays([pa.array(runs[:, 0] - starts[text]), pa.array(end - first), pa.array(runs[:, 2])],
                                     ["start", "length", "period"])
    bounds = pa.array(np.searchsorted(text, np.arange(len(sizes) + 1)), pa.int32())
    return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(bounds, own), collapsed],
                                      ["n_words", "runs", "collapsed"])


def _batches(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of at most BATCH_BYTES of text, or a single longer one."""
    ends = np.cumsum(pc.binary_length(batch.column(1)).fill_null(0).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(ends):
        last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + BATCH_BYTES, "right")))
        yield batch.slice(first, last - first)
        first = last


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The runs of every document: doc_id, n_words, runs and collapsed.

    ``runs`` has start (a word, from 0), length and period of each run, by start and
    period.  ``collapsed`` is the text with only the first period of each run, its
    words joined by single spaces.  Words are parted by ASCII white space; null
    and blank texts have none.  One row per row of ``docs``; an empty table gives
    an empty result, and other columns are ignored.
    """
    def run(batches):
        for batch in itertools.chain.from_iterable(map(_batches, batches)):
            yield pa.RecordBatch.from_arrays([batch.column(0), *describe(batch.column(1)).flatten()],
                                             ["doc_id", "n_words", "runs", "collapsed"])

    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, n_words bigint, "
                                "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")
