"""Item-to-item affinity from time-decayed co-occurrence.

The input is an interaction log with columns ``user_id, item_id, t`` (an
integer time, days in every job here), already reduced to the rows the job
considers.  For a user ``u`` let ``n(u)`` be its rows in the log and
``B(u)`` its rows with a non-null item and time.  Every unordered pair of
distinct rows of ``B(u)`` adds

    1 / log10(1 + |B(u)|)  *  1 / (1 + |t1 - t2|)

to the weight ``w(i, j)`` of its item pair (repeated rows and same-item
pairs included).  With the item popularity ``N`` the score is
``log10(w / sqrt(N(i) * N(j)))``, emitted in both directions and ranked.

The plan never materialises rows per user: identical (user, item, t) rows
are first collapsed into *entries* with a multiplicity ``c`` (a partial
aggregation, so a hot user or item is combined map-side), and pairs are
enumerated between entries, a pair of entries standing for ``c1 * c2`` row
pairs and an entry with itself for ``c * (c - 1) / 2``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affinis.functions.scores import activity_weight, click_day_gap, normalized_score, time_decay
from affinis.operators import pairs as pair_ops
from affinis.sources.storage import materialize

ENTRY_FIELDS = ("item_id", "t", "c")


def filter_category(log: DataFrame, column: str, pattern: str = "^game_") -> DataFrame:
    """Keep rows whose category matches a case-sensitive regex; null never matches."""
    return log.where(F.col(column).rlike(pattern))


def filter_flagged(log: DataFrame, flag: str) -> DataFrame:
    """Keep rows whose boolean flag is true; false and null are dropped."""
    return log.where(F.col(flag))


def drop_incomplete(log: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``."""
    return log.dropna(subset=list(columns))


def user_activity(log: DataFrame) -> DataFrame:
    """Rows per user (a null user is its own group)."""
    return log.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))


def keep_active_users(log: DataFrame, above: int = 1, below: int = 50) -> DataFrame:
    """Rows of users with ``above < n < below`` rows (both strict); null users dropped.

    The counts are a partial aggregation; the rows are then semi-joined to
    the qualifying users, a join whose hot keys adaptive execution splits.
    """
    active = (user_activity(log)
              .where(F.col("user_id").isNotNull() & (F.col("n") > above) & (F.col("n") < below))
              .select("user_id"))
    return log.join(active, "user_id", "left_semi")


def drop_heavy_users(log: DataFrame, cap: int = 50) -> DataFrame:
    """Remove rows of users with more than ``cap`` rows; rows of the null user stay."""
    heavy = user_activity(log).where(F.col("n") > cap).select("user_id")
    return log.join(heavy, log["user_id"] == heavy["user_id"], "left_anti")


def user_baskets(log: DataFrame) -> DataFrame:
    """Each user's ``(item_id, t)`` rows as one sorted array, repeats included.

    One array per user: use it only where the basket size is bounded (for
    instance after :func:`keep_active_users`); unbounded baskets are paired
    by :func:`affinis.operators.pairs.blocked_pairs` instead.
    """
    return log.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("item_id", "t"))).alias("items"))


def interaction_entries(log: DataFrame) -> DataFrame:
    """Collapse identical (user, item, t) rows into entries with multiplicity ``c``."""
    return log.groupBy("user_id", "item_id", "t").agg(F.count(F.lit(1)).alias("c"))


def entries_with_activity(log: DataFrame | None = None, entries: DataFrame | None = None) -> DataFrame:
    """Entries of the log, each with ``n``, the rows of its user in the log.

    ``n`` counts every row of the user, including rows whose item or time is
    null; it is null for the null user.  Pre-aggregated ``entries`` may be
    given instead of the log.
    """
    entries = interaction_entries(log) if entries is None else entries
    activity = entries.groupBy("user_id").agg(F.sum("c").alias("n"))
    return entries.join(activity, "user_id", "left")


def _complete(df: DataFrame) -> DataFrame:
    return df.where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
                    & F.col("t").isNotNull())


def basket_entries(scored: DataFrame, above: int | None, below: int | None) -> DataFrame:
    """Complete entries of users with ``above < n < below`` (bounds optional)."""
    cond = F.lit(True)
    if above is not None:
        cond = cond & (F.col("n") > above)
    if below is not None:
        cond = cond & (F.col("n") < below)
    return _complete(scored).where(cond)


def ranked_items(log: DataFrame, above: int = 1, below: int = 50) -> DataFrame:
    """The items that the ranking of ``log`` covers, found without expanding pairs.

    An item has a pair exactly when it lies in a basket of two or more complete rows.
    """
    baskets = basket_entries(entries_with_activity(log), above, below).groupBy("user_id").agg(
        F.sum("c").alias("rows"), F.collect_set("item_id").alias("items"))
    return baskets.where("rows > 1").select(F.explode("items").alias("item_id")).distinct()


def capped_popularity(scored: DataFrame, cap: int) -> DataFrame:
    """Rows per item whose user is null or has at most ``cap`` rows.

    Items whose rows all come from users above the cap still appear, with 0.
    """
    keep = F.col("user_id").isNull() | (F.col("n") <= cap)
    return scored.groupBy("item_id").agg(
        F.sum(F.when(keep, F.col("c")).otherwise(F.lit(0))).cast("long").alias("pop"))


def item_popularity(log: DataFrame) -> DataFrame:
    """Rows per item, every row counted, a null item its own group."""
    return log.groupBy("item_id").agg(F.count(F.lit(1)).alias("pop"))


def _weighted(pairs: DataFrame, same_item_pairs: bool) -> DataFrame:
    """Turn entry pairs into (item_a, item_b, weight, row_pairs) contributions."""
    mult = F.when(F.col("same"), F.col("x.c") * (F.col("x.c") - 1) / 2) \
            .otherwise(F.col("x.c") * F.col("y.c")).cast("long")
    contrib = (pairs
               .withColumn("row_pairs", mult)
               .where(F.col("row_pairs") > 0)
               .select(
                   F.least("x.item_id", "y.item_id").alias("item_a"),
                   F.greatest("x.item_id", "y.item_id").alias("item_b"),
                   (F.col("row_pairs").cast("double") * activity_weight("m")
                    * time_decay("x.t", "y.t")).alias("weight"),
                   "row_pairs"))
    if not same_item_pairs:
        contrib = contrib.where(F.col("item_a") != F.col("item_b"))
    return contrib


def _sum_weights(contrib: DataFrame) -> DataFrame:
    return contrib.groupBy("item_a", "item_b").agg(
        F.sum("weight").alias("weight"), F.sum("row_pairs").cast("long").alias("row_pairs"))


def bounded_pair_weights(baskets: DataFrame, same_item_pairs: bool = True) -> DataFrame:
    """Pair weights of baskets whose size the caller has bounded.

    ``baskets`` holds complete entries ``user_id, item_id, t, c``.
    """
    pairs = pair_ops.bounded_pairs(baskets, "user_id", ENTRY_FIELDS, {"m": F.sum("c")})
    return _sum_weights(_weighted(pairs, same_item_pairs))


def unbounded_pair_weights(baskets: DataFrame, same_item_pairs: bool = True,
                           block_size: int = pair_ops.DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Pair weights of baskets of any size, spreading large baskets over tasks."""
    sizes = baskets.groupBy("user_id").agg(
        F.sum("c").alias("m"), F.count(F.lit(1)).alias("_entries"))
    sized = materialize(baskets.join(sizes, "user_id"))
    cross = pair_ops.blocked_pairs(sized, "user_id", ENTRY_FIELDS + ("m",),
                                   ("item_id", "t"), "_entries", block_size, materialized=True)
    cross = cross.select("x", "y", F.col("x.m").alias("m"), F.lit(False).alias("same"))
    selfs = (sized.where(F.col("c") > 1)
             .select(F.struct(*ENTRY_FIELDS, "m").alias("x")).select(
                 "x", F.col("x").alias("y"), F.col("x.m").alias("m"), F.lit(True).alias("same")))
    return _sum_weights(_weighted(cross.unionByName(selfs), same_item_pairs))


def score_pairs(weights: DataFrame, popularity: DataFrame, digits: int | None = 6) -> DataFrame:
    """Attach both popularity counts to each pair and compute its score."""
    pop_a = popularity.select(F.col("item_id").alias("item_a"), F.col("pop").alias("pop_a"))
    pop_b = popularity.select(F.col("item_id").alias("item_b"), F.col("pop").alias("pop_b"))
    return (weights.join(pop_a, "item_a").join(pop_b, "item_b")
            .withColumn("score", normalized_score("weight", "pop_a", "pop_b", digits)))


def symmetrize(pairs: DataFrame) -> DataFrame:
    """Emit each unordered pair as (a, b) and (b, a); a same-item pair twice.

    One generator over the input, so the pairs are computed once.
    """
    return pairs.select(F.inline(F.array(
        F.struct(F.col("item_a").alias("item_id"), F.col("item_b").alias("neighbor_id"), "score"),
        F.struct(F.col("item_b").alias("item_id"), F.col("item_a").alias("neighbor_id"), "score"))))


def rank_within(edges: DataFrame, partition: str, tie: str, top_k: int | None = None) -> DataFrame:
    """Number each ``partition`` group's rows from 1 by score desc, then ``tie`` asc."""
    w = Window.partitionBy(partition).orderBy(F.desc("score"), F.asc(tie))
    ranked = edges.withColumn("rn", F.row_number().over(w))
    if top_k is not None:
        ranked = ranked.where(F.col("rn") <= top_k)
    return ranked.select("item_id", "neighbor_id", "score", "rn")


def rank_by_source(edges: DataFrame, top_k: int | None = None) -> DataFrame:
    """Rank each item's neighbours (rn within ``item_id``)."""
    return rank_within(edges, "item_id", "neighbor_id", top_k)


def rank_by_target(edges: DataFrame, top_k: int | None = None) -> DataFrame:
    """Rank within the second item (rn within ``neighbor_id``)."""
    if top_k is not None:
        return rank_within(edges, "neighbor_id", "item_id", top_k)
    return rank_across(edges, "neighbor_id", "item_id")


def rank_across(edges: DataFrame, partition: str, tie: str, ranges: int | None = None) -> DataFrame:
    """The numbers of :func:`rank_within`, with a large group numbered by several tasks.

    Rows are range-partitioned in ranking order, so a group covers one range or
    a run of neighbouring ones.  A row's number is its place in its range plus
    the group's rows in earlier ranges.  The ranges are written once, since
    their sampled bounds could differ between jobs.
    """
    order = [F.desc("score"), F.asc(tie)]
    n = ranges or pair_ops.shuffle_partitions(edges.sparkSession)
    placed = materialize(edges.repartitionByRange(n, F.asc(partition), *order)
                         .withColumn("_range", F.spark_partition_id()))
    before = Window.partitionBy(partition).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # Only the first group of a range can have rows in earlier ones, so this is at most one row per range.
    offsets = (placed.groupBy(partition, "_range").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_before", F.sum("_n").over(before)).where(F.col("_before").isNotNull())
               .select(F.col(partition).alias("_group"), F.col("_range").alias("_in"), "_before"))
    within = Window.partitionBy("_range", partition).orderBy(*order)
    return (placed.withColumn("_place", F.row_number().over(within))
            .join(F.broadcast(offsets), (F.col("_range") == F.col("_in"))
                  & F.col(partition).eqNullSafe(F.col("_group")), "left")
            .select("item_id", "neighbor_id", "score",
                    (F.col("_place") + F.coalesce("_before", F.lit(0))).cast("int").alias("rn")))


def top_neighbors(ranked: DataFrame, k: int) -> DataFrame:
    """Keep ``rn <= k`` of a ranked edge table."""
    return ranked.where(F.col("rn") <= k)


def pair_volume(log: DataFrame, above: int = 1, below: int = 50) -> DataFrame:
    """How many row pairs the capped job will expand, known before expanding.

    ``pairs`` is the sum over users of ``m(m - 1) / 2``, ``devices`` the users
    within the bounds (whatever their ``m``) and ``basket_rows`` the sum of ``m``.
    """
    scored = entries_with_activity(log)
    complete = F.col("item_id").isNotNull() & F.col("t").isNotNull()
    per_user = (scored
                .where(F.col("user_id").isNotNull() & (F.col("n") > above) & (F.col("n") < below))
                .groupBy("user_id")
                .agg(F.sum(F.when(complete, F.col("c")).otherwise(F.lit(0))).alias("m")))
    return per_user.agg(
        F.coalesce(F.sum(F.col("m") * (F.col("m") - 1) / 2), F.lit(0)).cast("long").alias("pairs"),
        F.count(F.lit(1)).cast("long").alias("devices"),
        F.coalesce(F.sum("m"), F.lit(0)).cast("long").alias("basket_rows"))


def cooccurrence_pairs(log: DataFrame | None = None, *, entries: DataFrame | None = None,
                       above: int | None = 1, below: int | None = 50,
                       cap: int | None = 50, popularity_log: DataFrame | None = None,
                       same_item_pairs: bool = True, digits: int | None = 6) -> DataFrame:
    """Scored unordered pairs ``item_a <= item_b`` with weight, popularity and score.

    With ``below`` set, baskets are bounded and expanded as arrays; without
    bounds they are expanded by a blocked self-join.  Popularity counts the
    log with users above ``cap`` excluded, or, when ``popularity_log`` is
    given, every row of that log.  Instead of the log, its ``entries``
    (``user_id, item_id, t, c``) may be given, as kept by incremental jobs.
    """
    if entries is None:
        entries = interaction_entries(log)
    needs_activity = above is not None or below is not None or (
        cap is not None and popularity_log is None)
    if needs_activity:
        # Baskets, popularity and the activity bounds all read the same
        # entries; writing them once keeps the raw log to a single scan
        # (filters pushed into one branch would otherwise make the branches
        # differ and each rescan the log) and cuts the lineage.
        scored = materialize(entries_with_activity(entries=entries))
        baskets = basket_entries(scored, above, below)
    else:
        if popularity_log is None:
            # Popularity and baskets both read the entries: compute them once.
            entries = materialize(entries)
        baskets = _complete(entries)
    baskets = baskets.select("user_id", *ENTRY_FIELDS)
    if below is not None:
        weights = bounded_pair_weights(baskets, same_item_pairs)
    else:
        weights = unbounded_pair_weights(baskets, same_item_pairs)
    if popularity_log is not None:
        popularity = item_popularity(popularity_log)
    elif cap is not None:
        popularity = capped_popularity(scored, cap)
    else:
        popularity = entries.groupBy("item_id").agg(F.sum("c").cast("long").alias("pop"))
    return score_pairs(weights, popularity, digits)


def cooccurrence_rank(log: DataFrame | None = None, *, by: str = "source",
                      top_k: int | None = None, **options) -> DataFrame:
    """The ranked, symmetric affinity table ``item_id, neighbor_id, score, rn``."""
    edges = symmetrize(cooccurrence_pairs(log, **options))
    if by == "source":
        return rank_by_source(edges, top_k)
    return rank_by_target(edges, top_k)


def category_affinity(log: DataFrame, pattern: str = "^game_", cap: int = 50,
                        top_k: int | None = None, same_item_pairs: bool = True) -> DataFrame:
    """Affinity within a category: rows whose ``category`` matches ``pattern``.

    Users with ``1 < n < cap`` rows in the category form baskets; users above
    ``cap`` are left out of popularity.  Ranked within the first item.
    ``log`` has ``user_id, item_id, t, category``.
    """
    rows = filter_category(log, "category", pattern).select("user_id", "item_id", "t")
    return cooccurrence_rank(rows, top_k=top_k, above=1, below=cap, cap=cap,
                             same_item_pairs=same_item_pairs)


def item_affinity(log: DataFrame, flag: str | None = None, top_k: int | None = None,
                    same_item_pairs: bool = True) -> DataFrame:
    """Affinity over flagged rows with no activity bounds, ranked within the second item.

    Popularity counts every row of ``log``, whatever its flag.  ``log`` has
    ``user_id, item_id, t`` and, when ``flag`` is given, that boolean column.
    """
    rows = filter_flagged(log, flag) if flag is not None else log
    return cooccurrence_rank(rows.select("user_id", "item_id", "t"), by="target", top_k=top_k,
                             above=None, below=None, cap=None,
                             popularity_log=log.select("item_id"),
                             same_item_pairs=same_item_pairs)


def recommend_similar(installs: DataFrame, ranked: DataFrame, neighbors: int = 20,
                      n: int = 10) -> DataFrame:
    """Per device, the ``n`` apps most similar to those it has, excluding what it has.

    ``installs`` holds ``aid, pkg``; a candidate's score is its best score
    over the device's apps.  The neighbour table (``neighbors`` rows per
    app) is small next to the installs, and the per-device ranking keeps at
    most ``n`` rows per device.
    """
    owned = (installs.where(F.col("aid").isNotNull() & F.col("pkg").isNotNull())
             .select("aid", "pkg").distinct())
    nbrs = top_neighbors(ranked, neighbors).select(
        F.col("item_id").alias("pkg"), F.col("neighbor_id").alias("candidate"), "score")
    candidates = (owned.join(nbrs, "pkg")
                  .join(owned.select("aid", F.col("pkg").alias("candidate")),
                        ["aid", "candidate"], "left_anti")
                  .groupBy("aid", "candidate").agg(F.max("score").alias("score")))
    w = Window.partitionBy("aid").orderBy(F.desc("score"), F.asc("candidate"))
    return (candidates.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= n)
            .select("aid", "rn", F.col("candidate").alias("pkg"), "score"))


# Repeats of one pair that a task writes from one row.
COPIES = 10_000


def ordered_pairs_with_gap(events: DataFrame, block_size: int = pair_ops.DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Every ordered pair of a user's rows with different items, and the day gap.

    ``events`` holds ``user_id, item_id, day`` (a date), all non-null.
    Identical rows are collapsed into entries first; a pair of entries with
    multiplicities ``c1`` and ``c2`` stands for ``c1 * c2`` output rows in
    each direction, which are generated last: first in runs of at most
    ``COPIES`` rows, which are dealt out over all tasks, and then one by one.
    """
    entries = events.groupBy("user_id", "item_id", "day").agg(F.count(F.lit(1)).alias("c"))
    sizes = entries.groupBy("user_id").agg(F.count(F.lit(1)).alias("_entries"))
    pairs = pair_ops.blocked_pairs(entries.join(sizes, "user_id"), "user_id",
                                   ("item_id", "day", "c"), ("item_id", "day"), "_entries",
                                   block_size)
    pairs = pairs.where(F.col("x.item_id") != F.col("y.item_id"))
    both = pairs.select("user_id", F.inline(F.array(
        F.struct(F.col("x").alias("a"), F.col("y").alias("b")),
        F.struct(F.col("y").alias("a"), F.col("x").alias("b")))))
    copies = F.col("a.c") * F.col("b.c")
    runs = both.select("user_id", "a", "b", F.explode(F.sequence(F.lit(0).cast("long"), copies - 1, F.lit(COPIES)))
                       .alias("_from"))
    spread = runs.repartition(pair_ops.shuffle_partitions(events.sparkSession))
    here = F.least(copies - F.col("_from"), F.lit(COPIES)).cast("int")
    return spread.select(
        "user_id", F.col("a.item_id").alias("item1"), F.col("b.item_id").alias("item2"),
        F.col("a.day").alias("day1"), F.col("b.day").alias("day2"),
        click_day_gap("a.day", "b.day").alias("gap"),
        F.explode(F.array_repeat(F.lit(0), here)).alias("_copy"),
    ).drop("_copy")
