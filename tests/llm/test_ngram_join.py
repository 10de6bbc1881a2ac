"""Groups of similar documents against a comparison of all pairs, on texts made here."""

import random

import numpy as np
import pytest

from affinis.llm import ngram_join


def shingles(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def made_texts(draw):
    """Families of texts whose members differ in a few words, some through chains of changes."""
    word = lambda: draw.choice("abcdefghijklmnopqrstuvwxyz") + str(draw.randrange(40))
    texts = [None, "", " \n", "a", "A", "a b", "a b c"]
    for size in [9, 12, 20, 40, 70, 150, 400] * 6:
        family = [[word() for _ in range(size)]]
        for _ in range(draw.randrange(9)):
            words = list(draw.choice(family))
            for _ in range(draw.randint(1, 1 + size // 30)):
                k = draw.randrange(len(words))
                words[k:k + draw.randrange(2)] = [word()] * draw.randrange(2)
            family.append(words)
        texts += [" ".join(w) for w in family]
    return texts


def plain_groups(texts):
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 90 * len(a | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return sets, group


@pytest.mark.parametrize("tile", [3, 1024])
def test_groups_equal_a_comparison_of_all_pairs(spark, tile):
    texts = made_texts(random.Random(tile))
    sets, group = plain_groups(texts)
    assert len(texts) - len(set(group)) > 60
    df = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, digest long")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(df, tile_documents=tile).collect()}
    assert found == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_similar_sets_have_a_fragment_in_common():
    draw = np.random.default_rng(4)
    for _ in range(3000):
        size = int(draw.integers(5, 400))
        both = draw.integers(0, 1 << 63, size, np.uint64)
        most = size // 9  # Together with so many others, the shared ones are 90 of a hundred.
        a = int(draw.integers(0, most + 1))
        sides = [np.unique(np.concatenate((both, draw.integers(0, 1 << 63, n, np.uint64)))) for n in (a, most - a)]
        assert not most or np.intersect1d(*map(ngram_join.fragment_keys, sides)).size


def test_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(50))
    rows = [(None, text), (7, text.upper()), (7, text), (None, text + " end"), (3, None), (3, ""), (None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(map(tuple, ngram_join.similar_documents(df).collect()), key=repr)
    assert found == sorted([(None, 48, 7), (7, 48, 7), (7, 48, 7), (None, 49, 7), (3, 0, 3), (3, 0, 3), (None, 0, None)], key=repr)
    assert ngram_join.similar_documents(df.limit(0)).count() == 0
