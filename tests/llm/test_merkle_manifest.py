"""The manifest against a tree hashed in plain Python, on rows made here."""

import hashlib

import pytest

from affinis.llm import merkle_manifest

FIELDS = merkle_manifest.FIELDS
SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, sent string, digest string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(values):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes):
    """The top digest, and for each node the digests beside it on every level."""
    beside, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, p in enumerate(places):
            run = p // 8 * 8
            beside[i].append((nodes[run:p], nodes[p + 1:run + 8]))
        places = [p // 8 for p in places]
        nodes = [sha(*nodes[k:k + 8]) for k in range(0, len(nodes), 8)]
    return nodes[0], beside


def rows(sizes):
    made, k = [], 0
    for lang, n in sizes.items():
        for i in range(n):
            k += 1
            text = None if k % 11 == 0 else "" if k % 13 == 0 else f"Text É {k % 50}"
            sent = text.lower() if text and k % 3 == 0 else text
            made.append((k * 7919 % 100003, None if k % 5 == 0 else "web", lang, k, text, sent, "clash"))
    return made


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 9, None: 1}, {"de": 70, "en": 513, None: 8, "": 64, "é": 2, "z": 1, "a": 3, "b": 4, "c": 5}])
def test_proofs_equal_a_plain_tree(spark, sizes):
    data = rows(sizes)
    found = {r.doc_id: r for r in merkle_manifest.audit(spark.createDataFrame(data, SCHEMA), {"text": "sent"}).collect()}
    order = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    groups = {g: sorted(r for r in data if r[2] == g) for g in order}
    tops = {g: tree([leaf(r[:5]) for r in rs]) for g, rs in groups.items()}
    root, above = tree([tops[g][0] for g in order])
    assert len(found) == len(data)
    for g, over in zip(order, above):
        for r, beside in zip(groups[g], tops[g][1]):
            got = found[r[0]]
            runs = [("".join(a), "".join(b)) for a, b in beside + over]
            assert (got.leaf, got.subroot, got.root) == (leaf(r[:5]), tops[g][0], root)
            assert [(s.left, s.right) for s in got.siblings] == runs
            folded = leaf(r[:4] + (r[5],))
            for a, b in runs:
                folded = sha(a, folded, b)
            assert got.folded_root == folded and got.verified == (r[4] == r[5])


def test_empty_tables_and_repeated_rows(spark):
    rows_ = [(1, None, None, None, None, None, None)] * 3 + [(None, None, None, None, "a", "a", None)] * 2
    df = spark.createDataFrame(rows_, SCHEMA)
    assert [r.verified for r in merkle_manifest.audit(df, {"text": "sent"}).collect()] == [True] * 5
    assert merkle_manifest.audit(df.limit(0), {"text": "sent"}).count() == 0
