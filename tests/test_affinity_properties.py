"""The co-occurrence ranking against a row-by-row brute force on random logs."""

import math
from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from affinis.operators import affinity as sim

SCHEMA = "user_id string, item_id string, t long"

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["u1", "u2", "u3", "u4", None]),
              st.sampled_from(["a", "b", "c", "d", None]),
              st.one_of(st.none(), st.integers(0, 6))),
    min_size=1, max_size=30)


def brute_force(rows, above, below, cap):
    n = Counter(u for u, _, _ in rows if u is not None)
    baskets = defaultdict(list)
    for u, i, t in rows:
        if u is None or i is None or t is None:
            continue
        if (above is None or n[u] > above) and (below is None or n[u] < below):
            baskets[u].append((i, t))
    w = defaultdict(float)
    for rows_u in baskets.values():
        m = len(rows_u)
        for x in range(m):
            for y in range(x + 1, m):
                (i1, t1), (i2, t2) = rows_u[x], rows_u[y]
                w[(min(i1, i2), max(i1, i2))] += 1 / math.log10(1 + m) / (1 + abs(t1 - t2))
    pop = Counter(i for u, i, _ in rows if cap is None or u is None or n[u] <= cap)
    edges = []
    for (a, b), weight in w.items():
        score = round(math.log10(weight / math.sqrt(pop[a] * pop[b])), 6) + 0.0
        edges += [(a, b, score), (b, a, score)]
    ranked = []
    by_item = defaultdict(list)
    for a, b, s in edges:
        by_item[a].append((b, s))
    for a, nbrs in by_item.items():
        for rn, (b, s) in enumerate(sorted(nbrs, key=lambda e: (-e[1], e[0])), start=1):
            ranked.append((a, b, s, rn))
    return sorted(ranked)


@settings(max_examples=12, deadline=None, derandomize=True,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, bounded=st.booleans())
def test_ranking_matches_brute_force(spark, rows, bounded):
    log = spark.createDataFrame(rows, SCHEMA)
    if bounded:
        options = dict(above=1, below=6, cap=6)
    else:
        options = dict(above=None, below=None, cap=None)
    got = sorted((r.item_id, r.neighbor_id, r.score, r.rn)
                 for r in sim.cooccurrence_rank(log.repartition(3), **options).collect())
    want = brute_force(rows, options["above"], options["below"], options["cap"])
    assert [(a, b, round(s, 5), rn) for a, b, s, rn in got] == \
        [(a, b, round(s, 5), rn) for a, b, s, rn in want]
