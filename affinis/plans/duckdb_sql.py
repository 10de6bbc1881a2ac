"""DuckDB SQL stating what each job returns, over views named after the tables.

These statements are written independently of the Spark plans (row-level
pair enumeration instead of entries, correlated subqueries instead of
semi-joins) so that comparing the two checks the plans.  Scores are
rounded to 6 places before ranking, as in the jobs.
"""

from __future__ import annotations

TIERS_VALUES = "(VALUES (20), (40), (100), (200)) AS tiers(tier)"
OFFERS = "(SELECT DISTINCT pkg FROM offers)"


def cooccurrence_sql(rows: str, *, above: int | None = 1, below: int | None = 50,
                     cap: int | None = 50, popularity: str | None = None,
                     same_item_pairs: bool = True) -> str:
    """CTEs ``l, act, basket, size, weights, pop, scored`` of the co-occurrence score.

    ``rows`` selects ``u, i, t`` (the filtered log, nulls included);
    ``popularity`` optionally selects ``item, n`` from another source.
    """
    bounds = []
    if above is not None:
        bounds.append(f"act.n > {above}")
    if below is not None:
        bounds.append(f"act.n < {below}")
    bound = " AND ".join(bounds) or "TRUE"
    same = "" if same_item_pairs else " AND x.i <> y.i"
    if popularity is None:
        keep = f"l.u IS NULL OR act.n <= {cap}" if cap is not None else "TRUE"
        popularity = (f"SELECT l.i AS item, count(*) FILTER (WHERE {keep}) AS n "
                      "FROM l LEFT JOIN act USING (u) GROUP BY 1")
    return f"""
l AS ({rows}),
act AS (SELECT u, count(*) AS n FROM l WHERE u IS NOT NULL GROUP BY u),
basket AS (
    SELECT l.u, l.i, l.t, row_number() OVER (PARTITION BY l.u ORDER BY l.i, l.t) AS pos
    FROM l JOIN act USING (u)
    WHERE {bound} AND l.i IS NOT NULL AND l.t IS NOT NULL
),
size AS (SELECT u, count(*) AS m FROM basket GROUP BY u),
weights AS (
    SELECT least(x.i, y.i) AS a, greatest(x.i, y.i) AS b,
           sum(1.0 / log10(1 + size.m) / (1 + abs(x.t - y.t))) AS w,
           count(*) AS row_pairs
    FROM basket x
    JOIN basket y ON x.u = y.u AND x.pos < y.pos{same}
    JOIN size ON size.u = x.u
    GROUP BY 1, 2
),
pop AS ({popularity}),
scored AS (
    SELECT a, b, w, row_pairs, pa.n AS pop_a, pb.n AS pop_b,
           round(log10(w / sqrt(CAST(pa.n AS DOUBLE) * pb.n)), 6) + 0.0 AS score
    FROM weights JOIN pop pa ON pa.item = a JOIN pop pb ON pb.item = b
),
edges AS (
    SELECT a AS item_id, b AS neighbor_id, score FROM scored
    UNION ALL
    SELECT b AS item_id, a AS neighbor_id, score FROM scored
)"""


def ranked_sql(ctes: str, by: str = "item_id") -> str:
    tie = "neighbor_id" if by == "item_id" else "item_id"
    return f"""WITH {ctes}
SELECT item_id, neighbor_id, score,
       CAST(row_number() OVER (PARTITION BY {by} ORDER BY score DESC, {tie}) AS INTEGER) AS rn
FROM edges"""


GAME_ROWS = ("SELECT aid AS u, pkgname AS i, CAST(floor(uptime / 86400.0) AS BIGINT) AS t, "
             "pkgname, uptime FROM app_runs WHERE regexp_matches(gp, '^game_')")
GAME_CTES = cooccurrence_sql(GAME_ROWS)

GAME_APP_CORUN_RANK = ranked_sql(GAME_CTES)

GAME_APP_TOP_NEIGHBORS = f"SELECT * FROM ({GAME_APP_CORUN_RANK}) WHERE rn <= 20"

GAME_APP_RANK_BY_TARGET = f"""
SELECT item_id, neighbor_id, score,
       CAST(row_number() OVER (PARTITION BY neighbor_id ORDER BY score DESC, item_id) AS INTEGER) AS rn
FROM ({GAME_APP_CORUN_RANK})"""

GAME_APP_CORUN_RANK_DISTINCT_PAIRS = ranked_sql(cooccurrence_sql(GAME_ROWS, same_item_pairs=False))

GAME_APP_PAIR_WEIGHTS = f"""WITH {GAME_CTES}
SELECT a AS item_a, b AS item_b, w AS weight, pop_a, pop_b, row_pairs FROM scored"""

GAME_APP_POPULARITY = f"""WITH {GAME_CTES}
SELECT item AS pkgname, n FROM pop"""

CORUN_PAIR_VOLUME = f"""WITH {GAME_CTES},
dev AS (
    SELECT act.u, count(*) FILTER (WHERE l.i IS NOT NULL AND l.t IS NOT NULL) AS m
    FROM act JOIN l USING (u) WHERE act.n > 1 AND act.n < 50 GROUP BY act.u
)
SELECT CAST(coalesce(sum(m * (m - 1) // 2), 0) AS BIGINT) AS pairs,
       CAST(count(*) AS BIGINT) AS devices,
       CAST(coalesce(sum(m), 0) AS BIGINT) AS basket_rows
FROM dev"""

DEVICE_ACTIVITY_REPORT = """
SELECT aid, count(*) AS n,
       count(*) FILTER (WHERE pkgname IS NOT NULL AND uptime IS NOT NULL) AS m,
       CASE WHEN count(*) = 1 THEN 'single' WHEN count(*) < 50 THEN 'paired'
            WHEN count(*) = 50 THEN 'popularity_only' ELSE 'heavy' END AS status
FROM app_runs
WHERE regexp_matches(gp, '^game_') AND aid IS NOT NULL
GROUP BY aid"""

DESCRIBE_APP_RUNS = """
SELECT count(uptime) AS count, avg(uptime) AS mean, stddev_samp(uptime) AS stddev,
       min(uptime) AS min, max(uptime) AS max
FROM app_runs"""

TOP_DEVICES_BY_RUNS = """
SELECT rn, aid, runs FROM (
    SELECT CAST(row_number() OVER (ORDER BY runs DESC, aid) AS INTEGER) AS rn, aid, runs
    FROM (SELECT aid, count(*) AS runs FROM app_runs WHERE aid IS NOT NULL GROUP BY aid)
) WHERE rn <= 20"""

NUMBER_RANGE_STATS = """
WITH ids AS (
    SELECT unnest(range(5, (SELECT 5 * count(*) + 5 FROM app_runs), 5)) AS id
)
SELECT count(id) AS count, avg(id) AS mean, stddev_samp(id) AS stddev, min(id) AS min, max(id) AS max
FROM ids"""

INTERACTION_TABLE = """
SELECT aid AS user_id, pkgname AS item_id, uptime AS t, gp AS category
FROM app_runs WHERE pkgname IS NOT NULL AND uptime IS NOT NULL"""

# ---------------------------------------------------------------- ad funnel

OFFER_CTR = f"""
WITH s AS (SELECT pkg, count(*) AS shows FROM ad_show WHERE pkg IN {OFFERS} GROUP BY pkg),
     c AS (SELECT pkg, count(*) AS clicks FROM ad_click WHERE pkg IN {OFFERS} GROUP BY pkg)
SELECT pkg, shows, clicks, CAST(clicks AS DOUBLE) / shows AS ctr FROM s JOIN c USING (pkg)"""

OFFER_CVR = f"""
WITH c AS (SELECT pkg, count(*) AS clicks FROM ad_click WHERE pkg IN {OFFERS} GROUP BY pkg),
     i AS (SELECT pkg, count(*) AS installs FROM ad_install WHERE pkg IN {OFFERS} GROUP BY pkg)
SELECT pkg, clicks, installs, CAST(installs AS DOUBLE) / clicks AS cvr FROM c JOIN i USING (pkg)"""

_RANKING = f"ranking AS ({GAME_APP_CORUN_RANK})"

OFFER_NEIGHBORS = f"""WITH {_RANKING}
SELECT item_id AS offer, neighbor_id, score, rn FROM ranking
WHERE rn <= 20 AND item_id IN {OFFERS}"""

_BEST = f"""{_RANKING},
nb AS (SELECT neighbor_id, rn FROM ranking WHERE item_id IN {OFFERS} AND rn <= 200),
best AS (
    SELECT h.aid, min(nb.rn) AS best_rn FROM install_history h JOIN nb ON h.pkg = nb.neighbor_id
    GROUP BY h.aid
),
members AS (SELECT aid FROM best WHERE best_rn <= 200 AND aid IS NOT NULL)"""

AUDIENCE_TIERS = f"""WITH {_BEST}
SELECT CAST(tiers.tier AS INTEGER) AS tier, best.aid FROM best JOIN {TIERS_VALUES} ON best.best_rn <= tiers.tier"""

AUDIENCE_TIER_SIZES = f"""WITH {_BEST}
SELECT CAST(tiers.tier AS INTEGER) AS tier, CAST(count(best.best_rn) AS BIGINT) AS members
FROM {TIERS_VALUES} LEFT JOIN best ON best.best_rn <= tiers.tier
GROUP BY tiers.tier"""

AUDIENCE_CTR = f"""WITH {_BEST},
s AS (SELECT pkg, count(*) AS shows FROM ad_show
      WHERE pkg IN {OFFERS} AND aid IN (SELECT aid FROM members) GROUP BY pkg),
c AS (SELECT pkg, count(*) AS clicks FROM ad_click
      WHERE pkg IN {OFFERS} AND aid IN (SELECT aid FROM members) GROUP BY pkg)
SELECT pkg, shows, clicks, CAST(clicks AS DOUBLE) / shows AS ctr FROM s JOIN c USING (pkg)"""

AUDIENCE_CVR = f"""WITH {_BEST},
c AS (SELECT pkg, count(*) AS clicks FROM ad_click
      WHERE pkg IN {OFFERS} AND aid IN (SELECT aid FROM members) GROUP BY pkg),
i AS (SELECT pkg, count(*) AS installs FROM ad_install
      WHERE pkg IN {OFFERS} AND aid IN (SELECT aid FROM members) GROUP BY pkg)
SELECT pkg, clicks, installs, CAST(installs AS DOUBLE) / clicks AS cvr FROM c JOIN i USING (pkg)"""

_EVENTS = """ev AS (
    SELECT 'shows' AS stage, aid, pkg FROM ad_show
    UNION ALL SELECT 'clicks', aid, pkg FROM ad_click
    UNION ALL SELECT 'installs', aid, pkg FROM ad_install
)"""

OFFER_FUNNEL_REPORT = f"""WITH {_BEST}, {_EVENTS},
counts AS (
    SELECT o.pkg,
           count(ev.stage) FILTER (WHERE ev.stage = 'shows') AS shows,
           count(ev.stage) FILTER (WHERE ev.stage = 'clicks') AS clicks,
           count(ev.stage) FILTER (WHERE ev.stage = 'installs') AS installs,
           count(ev.stage) FILTER (WHERE ev.stage = 'shows' AND ev.aid IN (SELECT aid FROM members)) AS aud_shows,
           count(ev.stage) FILTER (WHERE ev.stage = 'clicks' AND ev.aid IN (SELECT aid FROM members)) AS aud_clicks,
           count(ev.stage) FILTER (WHERE ev.stage = 'installs' AND ev.aid IN (SELECT aid FROM members)) AS aud_installs
    FROM {OFFERS} o LEFT JOIN ev ON ev.pkg = o.pkg
    GROUP BY o.pkg
),
rates AS (
    SELECT *, CAST(clicks AS DOUBLE) / NULLIF(shows, 0) AS ctr,
           CAST(installs AS DOUBLE) / NULLIF(clicks, 0) AS cvr,
           CAST(aud_clicks AS DOUBLE) / NULLIF(aud_shows, 0) AS aud_ctr,
           CAST(aud_installs AS DOUBLE) / NULLIF(aud_clicks, 0) AS aud_cvr
    FROM counts
)
SELECT pkg, shows, clicks, installs, aud_shows, aud_clicks, aud_installs, ctr, cvr, aud_ctr, aud_cvr,
       aud_ctr / NULLIF(ctr, 0) AS ctr_lift, aud_cvr / NULLIF(cvr, 0) AS cvr_lift
FROM rates"""

AUDIENCE_FUNNEL_BY_TIER = f"""WITH {_BEST}, {_EVENTS},
counts AS (
    SELECT CAST(tiers.tier AS INTEGER) AS tier, ev.pkg,
           count(*) FILTER (WHERE ev.stage = 'shows') AS shows,
           count(*) FILTER (WHERE ev.stage = 'clicks') AS clicks,
           count(*) FILTER (WHERE ev.stage = 'installs') AS installs
    FROM ev JOIN best ON ev.aid = best.aid JOIN {TIERS_VALUES} ON best.best_rn <= tiers.tier
    WHERE ev.pkg IN {OFFERS}
    GROUP BY 1, 2
)
SELECT tier, pkg, shows, clicks, installs,
       CAST(clicks AS DOUBLE) / NULLIF(shows, 0) AS ctr,
       CAST(installs AS DOUBLE) / NULLIF(clicks, 0) AS cvr
FROM counts"""

AUDIENCE_OFFER_OWNERS = f"""WITH {_BEST},
size AS (SELECT count(DISTINCT aid) AS members FROM members),
owners AS (
    SELECT pkg, count(DISTINCT aid) AS owners FROM install_history
    WHERE aid IN (SELECT aid FROM members) GROUP BY pkg
)
SELECT o.pkg, size.members, coalesce(owners.owners, 0) AS owners,
       CAST(coalesce(owners.owners, 0) AS DOUBLE) / NULLIF(size.members, 0) AS share
FROM {OFFERS} o CROSS JOIN size LEFT JOIN owners ON owners.pkg = o.pkg"""

PER_OFFER_AUDIENCE = f"""WITH {_RANKING},
nb AS (
    SELECT item_id AS offer, neighbor_id, rn FROM ranking
    WHERE item_id IN {OFFERS} AND rn <= 20 AND neighbor_id <> item_id
),
cand AS (
    SELECT nb.offer, h.aid, min(nb.rn) AS best_rn
    FROM install_history h JOIN nb ON h.pkg = nb.neighbor_id
    WHERE h.aid IS NOT NULL GROUP BY 1, 2
)
SELECT offer, aid, CAST(best_rn AS INTEGER) AS best_rn FROM cand
WHERE NOT EXISTS (SELECT 1 FROM install_history h2 WHERE h2.aid = cand.aid AND h2.pkg = cand.offer)"""

SIMILAR_APP_RECOMMENDATIONS = f"""WITH {_RANKING},
owned AS (SELECT DISTINCT aid, pkg FROM install_history WHERE aid IS NOT NULL AND pkg IS NOT NULL),
cand AS (
    SELECT owned.aid, ranking.neighbor_id AS pkg, max(ranking.score) AS score
    FROM owned JOIN ranking ON ranking.item_id = owned.pkg AND ranking.rn <= 20
    WHERE NOT EXISTS (SELECT 1 FROM owned o2 WHERE o2.aid = owned.aid AND o2.pkg = ranking.neighbor_id)
    GROUP BY 1, 2
)
SELECT aid, rn, pkg, score FROM (
    SELECT aid, CAST(row_number() OVER (PARTITION BY aid ORDER BY score DESC, pkg) AS INTEGER) AS rn,
           pkg, score
    FROM cand
) WHERE rn <= 10"""

APP_COINSTALL_RANK = ranked_sql(cooccurrence_sql(
    "SELECT aid AS u, pkg AS i, CAST(CAST(install_ts AS DATE) - DATE '1970-01-01' AS BIGINT) AS t "
    "FROM install_history"))

CO_CLICK_RANK = ranked_sql(cooccurrence_sql(
    "SELECT aid AS u, pkg AS i, CAST(CAST(ts AS DATE) - DATE '1970-01-01' AS BIGINT) AS t FROM ad_click",
    above=None, below=None, cap=None))

CO_CLICK_DAY_GAPS = """
WITH c AS (
    SELECT aid, pkg, CAST(ts AS DATE) AS d FROM ad_click
    WHERE aid IS NOT NULL AND pkg IS NOT NULL AND ts IS NOT NULL
)
SELECT x.aid, x.pkg AS pkg1, y.pkg AS pkg2, x.d AS day1, y.d AS day2,
       CAST(x.d - y.d AS INTEGER) AS gap
FROM c x JOIN c y ON x.aid = y.aid AND x.pkg <> y.pkg"""

ITEM_LOG_TIME = ("CASE WHEN regexp_full_match(_col2, '-?[0-9]+') THEN TRY_CAST(_col2 AS BIGINT) END")

ITEM_COACTION_RANK = ranked_sql(cooccurrence_sql(
    f"SELECT _col0 AS u, _col1 AS i, {ITEM_LOG_TIME} AS t FROM item_log WHERE _col4",
    above=None, below=None, cap=None,
    popularity="SELECT _col1 AS item, count(*) AS n FROM item_log GROUP BY 1"), by="neighbor_id")

ITEM_LOG_REJECTS = """
SELECT _col0, _col1, _col2,
       CASE WHEN _col0 IS NULL THEN 'no_user' WHEN _col1 IS NULL THEN 'no_item'
            WHEN _col2 IS NULL THEN 'no_time' ELSE 'bad_time' END AS reason
FROM item_log
WHERE _col4 AND (_col0 IS NULL OR _col1 IS NULL OR _col2 IS NULL
                 OR NOT regexp_full_match(_col2, '-?[0-9]+') OR TRY_CAST(_col2 AS BIGINT) IS NULL)"""

INSTALL_ATTRIBUTION = """
WITH i AS (SELECT DISTINCT aid, pkg, ts FROM ad_install WHERE aid IS NOT NULL AND pkg IS NOT NULL AND ts IS NOT NULL),
last AS (
    SELECT i.*, (SELECT max(c.ts) FROM ad_click c WHERE c.aid = i.aid AND c.pkg = i.pkg AND c.ts <= i.ts) AS clicked,
           (SELECT max(s.ts) FROM ad_show s WHERE s.aid = i.aid AND s.pkg = i.pkg AND s.ts <= i.ts) AS shown
    FROM i
)
SELECT aid, pkg, ts AS install_ts,
       CASE WHEN clicked IS NOT NULL THEN 'click' WHEN shown IS NOT NULL THEN 'show' ELSE 'none' END AS touch,
       coalesce(clicked, shown) AS touch_ts
FROM last"""

INSTALL_RETENTION = """
WITH i AS (
    SELECT aid, pkg, CAST(min(ts) AS DATE) AS d
    FROM (SELECT aid, pkg, install_ts AS ts FROM install_history UNION ALL SELECT aid, pkg, ts FROM ad_install)
    WHERE aid IS NOT NULL AND pkg IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2
),
due AS (
    SELECT i.*, CAST(w AS INTEGER) AS week, d + CAST(7 * w - 6 AS INTEGER) AS a, d + CAST(7 * w AS INTEGER) AS b
    FROM i, range(1, 5) weeks(w)
),
r AS (SELECT DISTINCT aid, pkgname, DATE '1970-01-01' + CAST(floor(uptime / 86400.0) AS INTEGER) AS d FROM app_runs)
SELECT pkg, week, count(*) AS installs, count(*) FILTER (WHERE kept) AS retained,
       count(*) FILTER (WHERE kept) / CAST(count(*) AS DOUBLE) AS retention
FROM (
    SELECT due.*, EXISTS (SELECT 1 FROM r WHERE r.aid = due.aid AND r.pkgname = due.pkg AND r.d BETWEEN due.a AND due.b) AS kept
    FROM due WHERE a >= DATE '2024-03-01' AND b <= DATE '2024-03-30'
)
GROUP BY 1, 2"""

_OLDER_RANK = ranked_sql(cooccurrence_sql(f"{GAME_ROWS} AND dt < (SELECT max(dt) FROM app_runs)"))

CORUN_RANK_CHANGES = f"""
SELECT item_id, neighbor_id, old.rn AS old_rn, new.rn AS new_rn
FROM (SELECT * FROM ({_OLDER_RANK}) WHERE rn <= 20 AND item_id <> neighbor_id) old
FULL JOIN (SELECT * FROM ({GAME_APP_CORUN_RANK}) WHERE rn <= 20 AND item_id <> neighbor_id) new
USING (item_id, neighbor_id)
WHERE old.rn IS DISTINCT FROM new.rn"""

_BEFORE_LOGS = ranked_sql(cooccurrence_sql(f"{GAME_ROWS} AND dt < '2024-03-28'"))

RECOMMENDATION_BACKTEST = f"""
WITH ranking AS ({_BEFORE_LOGS}),
owned AS (
    SELECT DISTINCT aid, pkg FROM install_history
    WHERE aid IS NOT NULL AND pkg IS NOT NULL AND install_ts < TIMESTAMP '2024-03-28'
),
scored AS (
    SELECT owned.aid, ranking.neighbor_id AS pkg, max(ranking.score) AS score
    FROM owned JOIN ranking ON ranking.item_id = owned.pkg AND ranking.rn <= 20 GROUP BY 1, 2
),
best AS (
    SELECT aid, pkg, row_number() OVER (PARTITION BY aid ORDER BY score DESC, pkg) AS rn
    FROM scored ANTI JOIN owned USING (aid, pkg)
),
target AS (
    SELECT DISTINCT aid, pkg FROM ad_install ANTI JOIN owned USING (aid, pkg)
    WHERE aid IS NOT NULL AND pkg IS NOT NULL AND ts >= TIMESTAMP '2024-03-28'
),
device AS (SELECT DISTINCT aid FROM best SEMI JOIN target USING (aid)),
counted AS (
    SELECT k, (SELECT count(*) FROM device) AS devices, (SELECT count(*) FROM target SEMI JOIN device USING (aid)) AS targets,
           (SELECT count(*) FROM best SEMI JOIN device USING (aid) WHERE rn <= k) AS recommended,
           (SELECT count(*) FROM best SEMI JOIN target USING (aid, pkg) WHERE rn <= k) AS hits
    FROM (VALUES (1), (5), (10)) depth(k)
)
SELECT *, hits / nullif(CAST(recommended AS DOUBLE), 0) AS "precision", hits / nullif(CAST(targets AS DOUBLE), 0) AS recall
FROM counted"""

NIGHTLY_AUDIENCE_RUN = " UNION ALL ".join(
    [f"SELECT '{name}' AS table_name, count(*) AS n_rows FROM ({sql})" for name, sql in (
        ("app_rank", GAME_APP_CORUN_RANK), ("ctr", OFFER_CTR), ("cvr", OFFER_CVR), ("audience_ctr", AUDIENCE_CTR),
        ("audience_cvr", AUDIENCE_CVR))]
    + [f"SELECT 'audience_{k}', count(*) FROM ({AUDIENCE_TIERS}) WHERE tier = {k}" for k in (20, 40, 100, 200)])

ITEM_ACTION_RECORDS = f"""
SELECT _col0 AS user_id, _col1 AS item_id, {ITEM_LOG_TIME} AS day, _col3 AS channel, _col4 AS counted
FROM item_log WHERE _col2 IS NULL OR {ITEM_LOG_TIME} IS NOT NULL"""

SQL_CATEGORY_CHART = """
SELECT c.gp, CAST(count(*) OVER above + 1 AS INTEGER) AS rn, c.pkgname, n AS devices
FROM app_catalog c JOIN (SELECT pkgname, count(DISTINCT aid) AS n FROM app_runs GROUP BY 1) USING (pkgname)
WHERE n > 0
WINDOW above AS (PARTITION BY c.gp ORDER BY n DESC, c.pkgname ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY rn <= 10"""

# ------------------------------------------------------------------ ratings

_PARSED = r"""parsed AS (
    SELECT line, len(f) AS nf,
           CASE WHEN len(f) = 3 AND regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS user_id,
           CASE WHEN len(f) = 3 AND regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS item_id,
           CASE WHEN len(f) = 3 AND regexp_full_match(f[3], '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(f[3] AS DOUBLE) END AS rating
    FROM (SELECT line, string_split(line, ',') AS f FROM rating_lines)
),
valid AS (
    SELECT user_id, item_id, rating FROM parsed
    WHERE nf = 3 AND user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
)"""

LOAD_RATINGS = f"WITH {_PARSED} SELECT user_id, item_id, rating FROM valid"

RATING_LINE_ERRORS = f"""WITH {_PARSED}
SELECT line, CASE WHEN nf <> 3 THEN 'field_count' WHEN user_id IS NULL THEN 'bad_user'
                  WHEN item_id IS NULL THEN 'bad_item' ELSE 'bad_rating' END AS reason
FROM parsed
WHERE NOT (nf = 3 AND user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL)"""

DESCRIBE_RATINGS = f"""WITH {_PARSED}
SELECT 'user_id' AS "column", count(user_id) AS count, avg(user_id) AS mean,
       stddev_samp(user_id) AS stddev, CAST(min(user_id) AS DOUBLE) AS min, CAST(max(user_id) AS DOUBLE) AS max FROM valid
UNION ALL
SELECT 'item_id', count(item_id), avg(item_id), stddev_samp(item_id),
       CAST(min(item_id) AS DOUBLE), CAST(max(item_id) AS DOUBLE) FROM valid
UNION ALL
SELECT 'rating', count(rating), avg(rating), stddev_samp(rating), min(rating), max(rating) FROM valid"""

RATING_SPLIT = f"""WITH {_PARSED}
SELECT user_id, item_id, rating,
       CASE WHEN CAST(('0x' || substr(md5(concat_ws(':', '0', user_id, item_id)), 1, 8)) AS UBIGINT)
                 / 4294967296.0 < 0.8 THEN 'train' ELSE 'test' END AS side
FROM valid"""

ITEM_MEAN_RMSE = f"""WITH {_PARSED},
means AS (SELECT item_id, avg(rating) AS mu FROM valid GROUP BY item_id)
SELECT count(*) AS n, sqrt(avg((mu - rating) * (mu - rating))) AS rmse
FROM valid JOIN means USING (item_id)"""

_PEARSON = f"""{_PARSED},
col AS (SELECT user_id, item_id, avg(rating) AS rating FROM valid GROUP BY 1, 2),
co AS (
    SELECT x.user_id AS u, y.user_id AS v, x.rating AS rx, y.rating AS ry
    FROM col x JOIN col y ON x.item_id = y.item_id AND x.user_id <> y.user_id
),
means AS (SELECT u, v, avg(rx) AS mx, avg(ry) AS my, count(*) AS n FROM co GROUP BY 1, 2),
sums AS (
    SELECT co.u, co.v, means.n, sum((rx - mx) * (ry - my)) AS sxy,
           sum((rx - mx) * (rx - mx)) AS sxx, sum((ry - my) * (ry - my)) AS syy
    FROM co JOIN means USING (u, v) GROUP BY co.u, co.v, means.n
),
pearson AS (
    SELECT u AS user_id, v AS other_id, sxy / sqrt(sxx * syy) AS score, n AS co_rated
    FROM sums WHERE sxx > 1e-9 AND syy > 1e-9
),
nbrs AS (
    SELECT * FROM (
        SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id
                   ORDER BY round(score, 9) DESC, other_id) AS INTEGER) AS rn,
               other_id AS neighbor_id, score
        FROM pearson
    ) WHERE rn <= 2
),
contrib AS (
    SELECT nbrs.user_id, col.item_id, nbrs.score AS s, col.rating
    FROM nbrs JOIN col ON col.user_id = nbrs.neighbor_id
    WHERE NOT EXISTS (SELECT 1 FROM col c2 WHERE c2.user_id = nbrs.user_id AND c2.item_id = col.item_id)
),
bounds AS (SELECT min(rating) AS lo, max(rating) AS hi FROM col),
estimates AS (
    SELECT user_id, item_id, least(greatest(sum(s * rating) / sum(s), min(lo)), min(hi)) AS estimate
    FROM contrib CROSS JOIN bounds
    GROUP BY 1, 2 HAVING count(*) >= 2 AND abs(sum(s)) > 1e-9
)"""

USER_PEARSON = f"WITH {_PEARSON} SELECT user_id, other_id, score, co_rated FROM pearson"

USER_NEIGHBORS = f"WITH {_PEARSON} SELECT user_id, rn, neighbor_id, score FROM nbrs"

KNN_ESTIMATES = f"WITH {_PEARSON} SELECT user_id, item_id, estimate FROM estimates"

USER_KNN_RECOMMENDATIONS = f"""WITH {_PEARSON},
top AS (
    SELECT * FROM (
        SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id
                   ORDER BY round(estimate, 9) DESC, item_id) AS INTEGER) AS rn, item_id, estimate
        FROM estimates
    ) WHERE rn <= 2
)
SELECT u.user_id, top.rn, top.item_id, top.estimate
FROM (SELECT DISTINCT user_id FROM valid) u LEFT JOIN top USING (user_id)"""

# -------------------------------------------------------- files and tables

APP_RUNS_ROWS = "SELECT aid, pkgname, uptime, gp, dt FROM app_runs"

APP_ID_DICTIONARY = f"""
SELECT item_id, CAST(row_number() OVER (ORDER BY item_id DESC NULLS LAST) AS BIGINT) AS item_idx
FROM (SELECT DISTINCT item_id FROM ({GAME_APP_CORUN_RANK}))"""

ENCODE_CORUN_EDGES = f"""WITH {_RANKING}, dict AS ({APP_ID_DICTIONARY})
SELECT s.item_idx, d.item_idx AS neighbor_idx, r.score, r.rn
FROM ranking r
LEFT JOIN dict s ON s.item_id IS NOT DISTINCT FROM r.item_id
LEFT JOIN dict d ON d.item_id IS NOT DISTINCT FROM r.neighbor_id"""

DICTIONARY_ITEM_COUNT = f"""
SELECT CAST(count(*) AS BIGINT) AS n FROM (SELECT DISTINCT item_id FROM ({GAME_APP_CORUN_RANK}))"""

MERGE_INSTALL_HISTORY = """
WITH rows AS (
    SELECT aid, pkg, install_ts AS ts FROM install_history
    UNION ALL SELECT aid, pkg, ts FROM ad_install
)
SELECT aid, pkg, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS installs
FROM rows WHERE aid IS NOT NULL AND pkg IS NOT NULL AND ts IS NOT NULL
GROUP BY aid, pkg
HAVING max(ts) >= TIMESTAMP '2024-03-01 00:00:00'"""

_LIBSVM = r"""records AS (
    SELECT regexp_split_to_array(t, '\s+') AS tok FROM (
        SELECT regexp_replace(line, '^\s+|\s+$', '', 'g') AS t FROM feature_lines
    ) WHERE t <> '' AND NOT starts_with(t, '#')
),
vectors AS (
    SELECT CAST(tok[1] AS DOUBLE) AS label, 1000 AS size,
           list_transform(tok[2:], lambda x: CAST(split_part(x, ':', 1) AS INTEGER) - 1) AS indices,
           list_transform(tok[2:], lambda x: CAST(split_part(x, ':', 2) AS DOUBLE)) AS "values"
    FROM records
)"""

LOAD_LIBSVM_FEATURES = f'WITH {_LIBSVM} SELECT label, CAST(size AS INTEGER) AS size, indices, "values" FROM vectors'

LABELED_VECTORS_DENSE = f"""WITH {_LIBSVM}
SELECT label, list_transform(range(size), lambda i: coalesce("values"[list_position(indices, CAST(i AS INTEGER))], 0.0)) AS features
FROM vectors"""

VECTOR_ELEMENT = f"""WITH {_LIBSVM}
SELECT label, coalesce("values"[list_position(indices, 0)], 0.0) AS value FROM vectors"""

# -------------------------------------------------------------- streams

STREAM_APP_RUNS_INGEST = """
SELECT aid, pkgname, uptime, gp, dt FROM app_runs
WHERE aid IS NOT NULL AND pkgname IS NOT NULL AND uptime IS NOT NULL AND uptime > 0"""

STREAM_OFFER_FUNNEL_COUNTS = f"""WITH {_EVENTS}
SELECT pkg, count(*) FILTER (WHERE stage = 'shows') AS shows,
       count(*) FILTER (WHERE stage = 'clicks') AS clicks,
       count(*) FILTER (WHERE stage = 'installs') AS installs
FROM ev WHERE pkg IN {OFFERS} GROUP BY pkg"""

# ----------------------------------------------------- added reports

GAME_APP_NEIGHBOR_COVERAGE = f"""WITH {_RANKING}
SELECT item_id, count(*) AS neighbors, max(score) AS best_score,
       max(CASE WHEN rn = 20 THEN score END) AS kth_score
FROM ranking GROUP BY item_id"""

GAME_APP_CORUN_RANK_BY_CATALOG_CATEGORY = ranked_sql(cooccurrence_sql(
    "SELECT aid AS u, pkgname AS i, CAST(floor(uptime / 86400.0) AS BIGINT) AS t FROM app_runs "
    "WHERE pkgname IN (SELECT pkgname FROM app_catalog WHERE regexp_matches(gp, '^game_'))"))

GAME_CATEGORY_COVERAGE = """
SELECT c.pkgname, c.gp AS catalog_gp, count(r.pkgname) AS runs,
       count(r.pkgname) FILTER (WHERE coalesce(regexp_matches(r.gp, '^game_'), false)) AS kept,
       count(r.pkgname) FILTER (WHERE NOT coalesce(regexp_matches(r.gp, '^game_'), false)) AS missed
FROM app_catalog c LEFT JOIN app_runs r ON c.pkgname = r.pkgname
WHERE regexp_matches(c.gp, '^game_')
GROUP BY 1, 2"""

OFFER_DAILY_FUNNEL = f"""
WITH ev AS (
    SELECT 'shows' AS stage, pkg, CAST(ts AS DATE) AS day FROM ad_show
    UNION ALL SELECT 'clicks', pkg, CAST(ts AS DATE) FROM ad_click
    UNION ALL SELECT 'installs', pkg, CAST(ts AS DATE) FROM ad_install
)
SELECT pkg, day, count(*) FILTER (WHERE stage = 'shows') AS shows,
       count(*) FILTER (WHERE stage = 'clicks') AS clicks,
       count(*) FILTER (WHERE stage = 'installs') AS installs
FROM ev WHERE pkg IN {OFFERS} GROUP BY pkg, day"""

# Job name -> SQL, for the jobs whose result SQL can state exactly.
BY_QUERY = {
    "game_app_corun_rank": GAME_APP_CORUN_RANK,
    "game_app_top_neighbors": GAME_APP_TOP_NEIGHBORS,
    "game_app_rank_by_target": GAME_APP_RANK_BY_TARGET,
    "game_app_corun_rank_distinct_pairs": GAME_APP_CORUN_RANK_DISTINCT_PAIRS,
    "game_app_pair_weights": GAME_APP_PAIR_WEIGHTS,
    "game_app_popularity": GAME_APP_POPULARITY,
    "corun_pair_volume": CORUN_PAIR_VOLUME,
    "device_activity_report": DEVICE_ACTIVITY_REPORT,
    "describe_app_runs": DESCRIBE_APP_RUNS,
    "top_devices_by_runs": TOP_DEVICES_BY_RUNS,
    "number_range_stats": NUMBER_RANGE_STATS,
    "interaction_table": INTERACTION_TABLE,
    "offer_ctr": OFFER_CTR,
    "offer_cvr": OFFER_CVR,
    "offer_neighbors": OFFER_NEIGHBORS,
    "audience_tiers": AUDIENCE_TIERS,
    "audience_tier_sizes": AUDIENCE_TIER_SIZES,
    "audience_ctr": AUDIENCE_CTR,
    "audience_cvr": AUDIENCE_CVR,
    "offer_funnel_report": OFFER_FUNNEL_REPORT,
    "audience_funnel_by_tier": AUDIENCE_FUNNEL_BY_TIER,
    "audience_offer_owners": AUDIENCE_OFFER_OWNERS,
    "per_offer_audience": PER_OFFER_AUDIENCE,
    "similar_app_recommendations": SIMILAR_APP_RECOMMENDATIONS,
    "app_coinstall_rank": APP_COINSTALL_RANK,
    "co_click_rank": CO_CLICK_RANK,
    "co_click_day_gaps": CO_CLICK_DAY_GAPS,
    "item_coaction_rank": ITEM_COACTION_RANK,
    "item_log_rejects": ITEM_LOG_REJECTS,
    "load_ratings": LOAD_RATINGS,
    "rating_line_errors": RATING_LINE_ERRORS,
    "describe_ratings": DESCRIBE_RATINGS,
    "rating_split": RATING_SPLIT,
    "item_mean_rmse": ITEM_MEAN_RMSE,
    "user_pearson": USER_PEARSON,
    "user_neighbors": USER_NEIGHBORS,
    "knn_estimates": KNN_ESTIMATES,
    "user_knn_recommendations": USER_KNN_RECOMMENDATIONS,
    "archive_app_runs_orc": APP_RUNS_ROWS,
    "load_app_runs_partitions": APP_RUNS_ROWS,
    "export_corun_rank_csv": GAME_APP_CORUN_RANK,
    "app_id_dictionary": APP_ID_DICTIONARY,
    "encode_corun_edges": ENCODE_CORUN_EDGES,
    "dictionary_item_count": DICTIONARY_ITEM_COUNT,
    "merge_install_history": MERGE_INSTALL_HISTORY,
    "load_libsvm_features": LOAD_LIBSVM_FEATURES,
    "labeled_vectors_dense": LABELED_VECTORS_DENSE,
    "vector_element": VECTOR_ELEMENT,
    "game_app_neighbor_coverage": GAME_APP_NEIGHBOR_COVERAGE,
    "game_category_coverage": GAME_CATEGORY_COVERAGE,
    "game_app_corun_rank_by_catalog_category": GAME_APP_CORUN_RANK_BY_CATALOG_CATEGORY,
    "offer_daily_funnel": OFFER_DAILY_FUNNEL,
    "install_attribution": INSTALL_ATTRIBUTION,
    "install_retention": INSTALL_RETENTION,
    "corun_rank_changes": CORUN_RANK_CHANGES,
    "recommendation_backtest": RECOMMENDATION_BACKTEST,
    "nightly_audience_run": NIGHTLY_AUDIENCE_RUN,
    "item_action_records": ITEM_ACTION_RECORDS,
    "sql_category_chart": SQL_CATEGORY_CHART,
}
