"""SQL statements of what the history jobs return, over ``listening_history``.

Portable SQL that DuckDB runs, written independently of the DataFrame code. Times are
the history text parsed as UTC; the reporting week is the seven days before
2026-11-30 00:00:00 UTC.
"""

from tunelens.plans.catalog_sql import MOOD_CASE

_TIMED = """SELECT *, try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS t FROM listening_history"""
_WEEK = "t >= TIMESTAMP '2026-11-23 00:00:00' AND t < TIMESTAMP '2026-11-30 00:00:00'"

USER_TOTALS_SQL = f"""
WITH h AS ({_TIMED})
SELECT user_id, count(*) AS track_count, CAST(sum(duration_ms) AS BIGINT) AS total_duration_ms
FROM h WHERE {_WEEK} GROUP BY user_id"""

USER_MOOD_COUNTS_SQL = f"""
WITH h AS ({_TIMED})
SELECT user_id, mood, count(*) AS count FROM h WHERE {_WEEK} GROUP BY user_id, mood"""

DOMINANT_MOOD_SQL = f"""
WITH h AS ({_TIMED}),
c AS (SELECT user_id, mood, count(*) AS n FROM h WHERE {_WEEK} GROUP BY user_id, mood),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, mood ASC) AS k FROM c)
SELECT user_id, mood AS most_common_mood, n AS most_common_mood_count FROM r WHERE k = 1"""

GLOBAL_MOOD_STATS_SQL = """
SELECT mood, count(*) AS plays, count(DISTINCT user_id) AS listeners,
       sum(duration_ms) / 60000.0 AS minutes,
       100.0 * count(*) / (SELECT count(*) FROM listening_history) AS share_pct
FROM listening_history GROUP BY mood"""

DAILY_ACTIVE_LISTENERS_SQL = f"""
WITH h AS ({_TIMED})
SELECT CAST(t AS DATE) AS play_date, count(*) AS plays, count(DISTINCT user_id) AS listeners,
       sum(duration_ms) / 60000.0 AS minutes
FROM h WHERE t IS NOT NULL GROUP BY CAST(t AS DATE)"""

HOURLY_MOOD_HEATMAP_SQL = f"""
WITH h AS ({_TIMED}),
c AS (SELECT CAST(hour(t) AS INTEGER) AS hour, mood, count(*) AS plays FROM h
      WHERE t IS NOT NULL GROUP BY hour(t), mood)
SELECT hour, mood, plays, 100.0 * plays / sum(plays) OVER (PARTITION BY hour) AS hour_share_pct FROM c"""

USER_MOOD_PROFILE_SQL = """
WITH c AS (SELECT user_id, mood, count(*) AS plays, sum(duration_ms) / 60000.0 AS minutes
           FROM listening_history WHERE user_id IS NOT NULL GROUP BY user_id, mood)
SELECT user_id, mood, plays, 100.0 * plays / sum(plays) OVER (PARTITION BY user_id) AS share_pct,
       minutes FROM c"""

TOP_TRACKS_PER_MOOD_WEEKLY_SQL = f"""
WITH h AS ({_TIMED}),
c AS (SELECT CAST(date_trunc('week', t) AS DATE) AS week_start, mood, track_id, count(*) AS plays,
             max(track_name) AS track_name
      FROM h WHERE t IS NOT NULL AND track_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY week_start, mood ORDER BY plays DESC, track_id ASC) AS rank
      FROM c)
SELECT week_start, mood, CAST(rank AS INTEGER) AS rank, track_id, plays, track_name FROM r WHERE rank <= 10"""

USER_MOOD_TRANSITIONS_SQL = f"""
WITH h AS ({_TIMED}),
r AS (SELECT user_id, mood,
             lag(mood) OVER (PARTITION BY user_id ORDER BY t ASC, mood ASC NULLS FIRST,
                             track_id ASC NULLS FIRST) AS prev
      FROM h WHERE user_id IS NOT NULL AND t IS NOT NULL)
SELECT prev AS from_mood, mood AS to_mood, count(*) AS transitions, count(DISTINCT user_id) AS users
FROM r WHERE prev IS NOT NULL AND prev <> mood GROUP BY prev, mood"""

DOMINANT_MOOD_CHANGE_SQL = f"""
WITH h AS ({_TIMED}),
w AS (SELECT user_id, mood,
             CASE WHEN t >= TIMESTAMP '2026-11-23 00:00:00' THEN 'current' ELSE 'previous' END AS wk
      FROM h WHERE t >= TIMESTAMP '2026-11-16 00:00:00' AND t < TIMESTAMP '2026-11-30 00:00:00'),
c AS (SELECT user_id, wk, mood, count(*) AS n FROM w GROUP BY user_id, wk, mood),
d AS (SELECT *, row_number() OVER (PARTITION BY user_id, wk ORDER BY n DESC, mood ASC) AS k FROM c),
p AS (SELECT user_id, max(CASE WHEN wk = 'previous' THEN mood END) AS previous_mood,
             max(CASE WHEN wk = 'current' THEN mood END) AS current_mood
      FROM d WHERE k = 1 GROUP BY user_id)
SELECT user_id, previous_mood, current_mood, previous_mood <> current_mood AS changed FROM p"""

LISTENING_STREAKS_SQL = f"""
WITH h AS ({_TIMED}),
d AS (SELECT DISTINCT user_id, CAST(t AS DATE) AS day FROM h WHERE user_id IS NOT NULL AND t IS NOT NULL),
g AS (SELECT user_id, day,
             day - CAST(row_number() OVER (PARTITION BY user_id ORDER BY day) AS INTEGER) AS grp FROM d),
s AS (SELECT user_id, grp, count(*) AS len, min(day) AS start FROM g GROUP BY user_id, grp),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY len DESC, start ASC) AS k,
             sum(len) OVER (PARTITION BY user_id) AS active FROM s)
SELECT user_id, CAST(active AS INTEGER) AS active_days, CAST(len AS INTEGER) AS longest_streak_days,
       start AS streak_start
FROM r WHERE k = 1"""

INACTIVE_LISTENERS_SQL = f"""
WITH h AS ({_TIMED}),
last AS (SELECT user_id, max(t) AS last_t FROM h
         WHERE user_id IS NOT NULL AND t < TIMESTAMP '2026-11-30 00:00:00' GROUP BY user_id),
recent AS (SELECT DISTINCT user_id FROM h WHERE user_id IS NOT NULL AND {_WEEK})
SELECT l.user_id, l.product, timezone('UTC', last.last_t) AS last_played_at
FROM listeners l LEFT JOIN last ON last.user_id = l.user_id
WHERE l.user_id NOT IN (SELECT user_id FROM recent)"""

COUNTRY_MOOD_SHARES_SQL = """
WITH c AS (SELECT h.user_id, l.country, h.mood FROM listening_history h
           JOIN listeners l ON l.user_id = h.user_id),
g AS (SELECT country, mood, count(*) AS plays, count(DISTINCT user_id) AS listeners
      FROM c GROUP BY country, mood)
SELECT country, mood, plays, listeners,
       100.0 * plays / sum(plays) OVER (PARTITION BY country) AS share_pct
FROM g"""

PERSONAL_RECOMMENDATIONS_SQL = f"""
WITH h AS ({_TIMED}),
c AS (SELECT user_id, mood, count(*) AS n FROM h WHERE {_WEEK} AND user_id IS NOT NULL
      GROUP BY user_id, mood),
m AS (SELECT user_id, mood FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, mood ASC) AS k
                               FROM c) x WHERE k = 1),
cand AS (SELECT mood, track_name, track_artist, max(track_popularity) AS pop
         FROM (SELECT *, {MOOD_CASE} AS mood FROM track_catalog) t
         GROUP BY mood, track_name, track_artist),
played AS (SELECT DISTINCT user_id, track_name FROM listening_history
           WHERE user_id IS NOT NULL AND track_name IS NOT NULL),
fresh AS (SELECT m.user_id, cand.* FROM m JOIN cand ON cand.mood = m.mood
          WHERE NOT EXISTS (SELECT 1 FROM played p WHERE p.user_id = m.user_id
                            AND p.track_name = cand.track_name)),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY pop DESC NULLS LAST,
                  track_name ASC NULLS LAST, track_artist ASC NULLS LAST) AS rank FROM fresh)
SELECT user_id, CAST(rank AS INTEGER) AS rank, mood, track_name, track_artist FROM r WHERE rank <= 3"""

APPROX_TOP_TRACKS_SQL = """
WITH c AS (SELECT track_id, count(*) AS plays_est FROM listening_history
           WHERE track_id IS NOT NULL GROUP BY track_id),
n AS (SELECT count(*) AS total FROM listening_history WHERE track_id IS NOT NULL)
SELECT track_id, plays_est, 100.0 * plays_est / total AS share_pct_est
FROM c, n WHERE plays_est >= ceil(0.001 * total)"""

RECOMMENDATION_UPTAKE_SQL = f"""
WITH h AS ({_TIMED}),
r AS (SELECT user_id, mood, t, unnest(recommendations) AS rec FROM h
      WHERE user_id IS NOT NULL AND t IS NOT NULL AND recommendations IS NOT NULL),
f AS (SELECT user_id, rec.track_name AS track_name, mood, min(t) AS first_at FROM r
      WHERE rec.track_name IS NOT NULL GROUP BY ALL),
p AS (SELECT user_id, track_name, t FROM h
      WHERE user_id IS NOT NULL AND t IS NOT NULL AND track_name IS NOT NULL),
k AS (SELECT f.*, EXISTS (SELECT 1 FROM p WHERE p.user_id = f.user_id AND p.track_name = f.track_name
                          AND p.t >= f.first_at AND p.t <= f.first_at + INTERVAL 7 DAY) AS taken FROM f)
SELECT mood, count(*) AS recommended, count(CASE WHEN taken THEN 1 END) AS taken,
       100.0 * count(CASE WHEN taken THEN 1 END) / count(*) AS uptake_pct
FROM k GROUP BY mood"""

LISTENER_RETENTION_SQL = f"""
WITH h AS ({_TIMED}),
m AS (SELECT user_id, CAST(date_trunc('week', timezone('UTC', signed_up_at)) AS DATE) AS cohort_week
      FROM listeners WHERE signed_up_at IS NOT NULL),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM m GROUP BY cohort_week),
a AS (SELECT DISTINCT user_id, CAST(date_trunc('week', t) AS DATE) AS week FROM h
      WHERE user_id IS NOT NULL AND t IS NOT NULL),
o AS (SELECT m.cohort_week, CAST((a.week - m.cohort_week) / 7 AS INTEGER) AS week_offset
      FROM a JOIN m ON m.user_id = a.user_id WHERE a.week >= m.cohort_week),
c AS (SELECT cohort_week, week_offset, count(*) AS active_listeners FROM o GROUP BY ALL)
SELECT c.cohort_week, c.week_offset, s.cohort_size, c.active_listeners,
       100.0 * c.active_listeners / s.cohort_size AS retention_pct
FROM c JOIN s ON s.cohort_week = c.cohort_week"""

RECOMMENDATION_VARIETY_SQL = """
WITH m AS (SELECT mood, count(*) AS plays,
                  count(CASE WHEN len(recommendations) > 0 THEN 1 END) AS plays_with_recommendations
           FROM listening_history GROUP BY mood),
e AS (SELECT mood, unnest(recommendations) AS r FROM listening_history),
i AS (SELECT mood, r.track_name AS track_name, r.track_artist AS track_artist, count(*) AS n
      FROM e GROUP BY ALL),
g AS (SELECT mood, sum(n) AS slots, count(*) AS items, max(n) AS top FROM i GROUP BY mood)
SELECT m.mood, m.plays, m.plays_with_recommendations, coalesce(g.slots, 0) AS recommendation_slots,
       coalesce(g.items, 0) AS distinct_recommended, 100.0 * g.top / g.slots AS top_item_share_pct
FROM m LEFT JOIN g ON g.mood = m.mood"""

PRODUCT_MOOD_SHARES_SQL = """
WITH c AS (SELECT h.user_id, l.product, h.mood FROM listening_history h
           JOIN listeners l ON l.user_id = h.user_id),
g AS (SELECT product, mood, count(*) AS plays, count(DISTINCT user_id) AS listeners
      FROM c GROUP BY product, mood)
SELECT product, mood, plays, listeners,
       100.0 * plays / sum(plays) OVER (PARTITION BY product) AS share_pct
FROM g"""

MOOD_AFTER_RECOMMENDATION_SQL = f"""
WITH h AS (SELECT user_id, track_id, t, mood, coalesce(len(recommendations), 0) > 0 AS shown FROM ({_TIMED})
           WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND t IS NOT NULL),
g AS (SELECT *, CASE WHEN t - lag(t) OVER w <= INTERVAL 30 SECOND THEN 0 ELSE 1 END AS s
      FROM h WINDOW w AS (PARTITION BY user_id, track_id ORDER BY t)),
n AS (SELECT *, sum(s) OVER (PARTITION BY user_id, track_id ORDER BY t, s DESC
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g),
l AS (SELECT user_id, track_id, min(t) AS started, arg_min(mood, (t, mood)) AS mood, bool_or(shown) AS shown
      FROM n GROUP BY user_id, track_id, sid),
f AS (SELECT *, lead(mood) OVER (PARTITION BY user_id ORDER BY started, track_id) AS next FROM l)
SELECT mood, count(*) AS listens, count(next) AS followed, count(*) FILTER (next = mood) AS stayed,
       100.0 * count(*) FILTER (next = mood) / nullif(count(next), 0) AS stayed_pct
FROM f WHERE shown GROUP BY mood"""

RECOMMENDATION_BACKTEST_SQL = f"""
WITH h AS (SELECT * FROM ({_TIMED}) WHERE user_id IS NOT NULL AND t IS NOT NULL),
c AS (SELECT user_id, mood, count(*) AS n FROM h
      WHERE t >= TIMESTAMP '2026-11-16 00:00:00' AND t < TIMESTAMP '2026-11-23 00:00:00' GROUP BY user_id, mood),
m AS (SELECT user_id, arg_min(mood, (-n, mood)) AS mood FROM c GROUP BY user_id),
cand AS (SELECT mood, track_name, track_artist, max(track_popularity) AS pop
         FROM (SELECT *, {MOOD_CASE} AS mood FROM track_catalog) GROUP BY mood, track_name, track_artist),
old AS (SELECT DISTINCT user_id, track_name FROM h WHERE t < TIMESTAMP '2026-11-23 00:00:00'),
fresh AS (SELECT m.user_id, cand.* FROM m JOIN cand USING (mood)
          WHERE NOT EXISTS (SELECT 1 FROM old WHERE old.user_id = m.user_id AND old.track_name = cand.track_name)),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY pop DESC NULLS LAST, track_name NULLS LAST,
                                   track_artist NULLS LAST) AS rank FROM fresh),
s AS (SELECT user_id, EXISTS (SELECT 1 FROM h WHERE h.user_id = r.user_id AND h.track_name = r.track_name AND {_WEEK}) AS played
      FROM r WHERE rank <= 3)
SELECT m.mood, count(DISTINCT m.user_id) AS users, count(s.user_id) AS recommended, count(*) FILTER (s.played) AS played,
       100.0 * count(*) FILTER (s.played) / nullif(count(s.user_id), 0) AS played_pct
FROM m LEFT JOIN s USING (user_id) GROUP BY m.mood"""
