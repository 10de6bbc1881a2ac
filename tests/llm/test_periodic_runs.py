"""Runs against a search of every stretch, on texts made here."""

import random

import numpy as np
import pyarrow as pa
import pytest

from affinis.llm import periodic_runs
from affinis.llm.periodic_runs import SharedPrefixes, describe


def plain_runs(words):
    """Every stretch that no neighbour extends, with its smallest period."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(12, 2 * q):
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted((i, j - i, q) for (i, j), q in found.items())


def texts(count, draw):
    for _ in range(count):
        alphabet = draw.choice(["a", "ab", "abc", "abcdefghijklmnop"])
        words = draw.choices(alphabet, k=draw.randrange(60))
        for _ in range(draw.randrange(3)):
            at, period = draw.randrange(len(words) + 1), draw.randint(1, 9)
            words[at:at] = (draw.choices(alphabet, k=period) * 9)[:draw.randrange(50)]
        yield words


@pytest.mark.parametrize("asked", [1 << 20, 50])
def test_runs_equal_a_search_of_all_stretches(monkeypatch, asked):
    monkeypatch.setattr(periodic_runs, "ASKED", asked)
    made = list(texts(600, random.Random(1)))
    found = describe(pa.array([" ".join(w) for w in made])).to_pylist()
    assert sum(len(r["runs"]) for r in found) > 300
    for words, row in zip(made, found, strict=True):
        runs, collapsed = [tuple(r.values()) for r in row["runs"]], row["collapsed"]
        assert runs == plain_runs(words) and row["n_words"] == len(words)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_shared_prefixes_equal_word_by_word_comparison():
    draw = np.random.default_rng(2)
    words = np.append(np.tile(draw.integers(0, 3, 90), 7)[draw.integers(0, 9):], 99)
    i, j = draw.integers(0, len(words) - 1, (2, 3000))
    i, j = i[i != j], j[i != j]
    plain = [next(k for k in range(len(words)) if max(a, b) + k >= len(words) or words[a + k] != words[b + k]) for a, b in zip(i, j)]
    assert SharedPrefixes(words)(i, j).tolist() == plain


def test_odd_rows(spark):
    long = "one two three " * 40000
    rows = [(1, None, "x"), (None, "", "x"), (1, " \n", "x"), (2, long, "x"), (3, "É\u00a0b " * 12, "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = periodic_runs.find_runs(df).collect()
    assert [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in found] == [
        (1, 0, [], ""), (None, 0, [], ""), (1, 0, [], ""), (2, 120000, [(0, 120000, 3)], "one two three"),
        (3, 12, [(0, 12, 1)], "É\u00a0b")]
    assert periodic_runs.find_runs(df.limit(0)).count() == 0
