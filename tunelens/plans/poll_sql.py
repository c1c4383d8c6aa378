"""SQL statements of what the player-poll jobs return, over ``player_polls``."""

from tunelens.plans.catalog_sql import MOOD_CASE

_TRACK_POLLS = """
SELECT user_id, polled_at, item.id AS track_id, item.name AS track_name,
       item.duration_ms AS duration_ms, progress_ms
FROM player_polls WHERE item IS NOT NULL AND item.type = 'track'"""

FILTER_TRACK_SNAPSHOTS_SQL = _TRACK_POLLS

ATTACH_FEATURES_SQL = f"""
SELECT p.user_id, p.polled_at, p.track_id, f.valence, f.energy, f.danceability, f.acousticness,
       f.instrumentalness, f.speechiness
FROM ({_TRACK_POLLS}) p JOIN audio_features f ON f.track_id = p.track_id"""

SNAPSHOTS_TO_PLAYS_SQL = f"""
SELECT p.user_id, p.track_id, p.track_name, f.valence, f.energy, f.danceability, f.acousticness,
       f.instrumentalness, f.speechiness, p.duration_ms,
       CAST(CAST(floor(epoch(p.polled_at)) AS BIGINT) AS VARCHAR) AS timestamp
FROM ({_TRACK_POLLS}) p JOIN audio_features f ON f.track_id = p.track_id"""

PLAYS_MISSING_FEATURES_SQL = f"""
SELECT p.track_id, count(*) AS polls, count(DISTINCT p.user_id) AS users, max(p.track_name) AS track_name,
       min(p.polled_at) AS first_polled_at, max(p.polled_at) AS last_polled_at
FROM ({_TRACK_POLLS}) p
WHERE p.track_id IS NOT NULL AND p.track_id NOT IN (SELECT track_id FROM audio_features)
GROUP BY p.track_id"""

LISTENING_SESSIONS_SQL = f"""
WITH p AS (SELECT * FROM ({_TRACK_POLLS}) x WHERE track_id IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(polled_at) OVER w IS NULL
                       OR polled_at - lag(polled_at) OVER w > INTERVAL 30 SECOND THEN 1 ELSE 0 END AS s
      FROM p WINDOW w AS (PARTITION BY user_id, track_id ORDER BY polled_at)),
n AS (SELECT *, sum(s) OVER (PARTITION BY user_id, track_id ORDER BY polled_at
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT user_id, track_id, min(polled_at) AS started_at, max(polled_at) AS ended_at, count(*) AS polls,
       max(progress_ms) AS heard_ms, max(duration_ms) AS duration_ms
FROM n GROUP BY user_id, track_id, sid"""

SKIP_RATE_BY_MOOD_SQL = f"""
WITH s AS ({LISTENING_SESSIONS_SQL}),
f AS (SELECT track_id, {MOOD_CASE} AS mood FROM audio_features),
l AS (SELECT coalesce(f.mood, 'Mixed') AS mood, s.heard_ms FROM s LEFT JOIN f ON f.track_id = s.track_id)
SELECT mood, count(*) AS listens, count(CASE WHEN heard_ms < 30000 THEN 1 END) AS skipped,
       100.0 * count(CASE WHEN heard_ms < 30000 THEN 1 END) / count(*) AS skip_pct
FROM l GROUP BY mood"""

MOOD_SEQUENCE_PATTERNS_SQL = f"""
WITH s AS ({LISTENING_SESSIONS_SQL}),
f AS (SELECT track_id, {MOOD_CASE} AS mood FROM audio_features),
l AS (SELECT s.user_id, s.track_id, s.started_at, coalesce(f.mood, 'Mixed') AS mood
      FROM s LEFT JOIN f ON f.track_id = s.track_id),
q AS (SELECT user_id, lag(mood, 2) OVER w AS m1, lag(mood, 1) OVER w AS m2, mood AS m3
      FROM l WINDOW w AS (PARTITION BY user_id ORDER BY started_at, track_id))
SELECT m1 AS mood_1, m2 AS mood_2, m3 AS mood_3, count(*) AS runs, count(DISTINCT user_id) AS users
FROM q WHERE m1 IS NOT NULL GROUP BY m1, m2, m3"""

DEVICE_MOOD_SHARE_SQL = f"""
WITH p AS (SELECT device.type AS device_type, item.id AS track_id FROM player_polls
           WHERE item IS NOT NULL AND item.type = 'track'),
f AS (SELECT track_id, {MOOD_CASE} AS mood FROM audio_features),
c AS (SELECT p.device_type, coalesce(f.mood, 'Mixed') AS mood, count(*) AS polls
      FROM p LEFT JOIN f ON f.track_id = p.track_id GROUP BY ALL)
SELECT device_type, mood, polls, 100.0 * polls / sum(polls) OVER (PARTITION BY device_type) AS share_pct
FROM c"""

_POLL_MOODS = f"""
SELECT p.*, coalesce(f.mood, 'Mixed') AS mood
FROM (SELECT item.id AS track_id, item.album.release_date AS released, item.explicit AS explicit,
             device.type AS device_type, device.volume_percent AS volume
      FROM player_polls WHERE item IS NOT NULL AND item.type = 'track') p
LEFT JOIN (SELECT track_id, {MOOD_CASE} AS mood FROM audio_features) f ON f.track_id = p.track_id"""

RELEASE_YEAR_MOODS_SQL = f"""
WITH r AS (SELECT CASE WHEN regexp_matches(released, '^[0-9]{{4}}') THEN CAST(substr(released, 1, 4) AS INTEGER) END
                  AS release_year, mood FROM ({_POLL_MOODS}) x),
c AS (SELECT release_year, mood, count(*) AS polls FROM r GROUP BY ALL)
SELECT release_year, mood, polls, 100.0 * polls / sum(polls) OVER (PARTITION BY release_year) AS year_share_pct
FROM c"""

EXPLICIT_SHARE_BY_MOOD_SQL = f"""
SELECT mood, count(*) AS polls, count(CASE WHEN explicit THEN 1 END) AS explicit_polls,
       100.0 * count(CASE WHEN explicit THEN 1 END) / count(*) AS explicit_pct
FROM ({_POLL_MOODS}) x GROUP BY mood"""

VOLUME_BY_MOOD_SQL = f"""
SELECT device_type, mood, count(*) AS polls, count(volume) AS volume_polls, avg(volume) AS mean_volume,
       quantile_cont(volume, 0.25) AS q1_volume, quantile_cont(volume, 0.5) AS median_volume,
       quantile_cont(volume, 0.75) AS q3_volume
FROM ({_POLL_MOODS}) x GROUP BY device_type, mood"""

ARTIST_LISTENING_SHARE_SQL = f"""
WITH p AS (SELECT row_number() OVER () AS pid, item.id AS track_id, item.artists AS artists
           FROM player_polls WHERE item IS NOT NULL AND item.type = 'track'),
u AS (SELECT pid, track_id, unnest(artists) AS a FROM p),
c AS (SELECT pid, track_id, a.id AS artist_id, min(a.name) AS artist_name FROM u GROUP BY pid, track_id, a.id),
pa AS (SELECT artist_id, count(*) AS polls, min(artist_name) AS artist_name FROM c GROUP BY artist_id),
s AS ({LISTENING_SESSIONS_SQL}),
lt AS (SELECT track_id, count(*) AS listens FROM s GROUP BY track_id),
la AS (SELECT c2.artist_id, sum(lt.listens) AS listens
       FROM (SELECT DISTINCT track_id, artist_id FROM c) c2 JOIN lt ON lt.track_id = c2.track_id
       GROUP BY c2.artist_id)
SELECT pa.artist_id, pa.artist_name, pa.polls, coalesce(la.listens, 0) AS listens,
       100.0 * pa.polls / (SELECT count(*) FROM p) AS poll_share_pct,
       100.0 * coalesce(la.listens, 0) / (SELECT count(*) FROM s) AS listen_share_pct
FROM pa LEFT JOIN la ON pa.artist_id IS NOT DISTINCT FROM la.artist_id"""

LISTEN_COMPLETION_BY_MOOD_SQL = f"""
WITH s AS ({LISTENING_SESSIONS_SQL}),
f AS (SELECT track_id, {MOOD_CASE} AS mood FROM audio_features),
l AS (SELECT coalesce(f.mood, 'Mixed') AS mood,
             CASE WHEN s.heard_ms IS NOT NULL AND s.duration_ms > 0
                  THEN least(greatest((s.heard_ms * 10) // s.duration_ms, 0), 9) END AS tenth
      FROM s LEFT JOIN f ON f.track_id = s.track_id),
c AS (SELECT mood, tenth, count(*) AS listens FROM l GROUP BY mood, tenth)
SELECT mood, tenth, listens, 100.0 * listens / sum(listens) OVER (PARTITION BY mood) AS mood_share_pct
FROM c"""

WEEKLY_ARTIST_CHART_SQL = f"""
WITH s AS ({LISTENING_SESSIONS_SQL}),
u AS (SELECT item.id AS track_id, unnest(item.artists) AS a FROM player_polls
      WHERE item IS NOT NULL AND item.type = 'track' AND item.id IS NOT NULL),
c AS (SELECT track_id, a.id AS artist_id, min(a.name) AS artist_name FROM u GROUP BY track_id, a.id),
nm AS (SELECT artist_id, min(artist_name) AS artist_name FROM c GROUP BY artist_id),
l AS (SELECT CAST(date_trunc('week', s.started_at) AS DATE) AS week_start, s.user_id, c.artist_id
      FROM s JOIN c ON c.track_id = s.track_id),
g AS (SELECT week_start, artist_id, count(*) AS listens, count(DISTINCT user_id) AS listeners
      FROM l GROUP BY week_start, artist_id),
r AS (SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY listens DESC, artist_id ASC NULLS LAST)
             AS rank FROM g)
SELECT r.week_start, CAST(r.rank AS INTEGER) AS rank, r.artist_id, nm.artist_name, r.listens, r.listeners
FROM r LEFT JOIN nm ON nm.artist_id IS NOT DISTINCT FROM r.artist_id WHERE r.rank <= 10"""

# Recommendations are joined to one text, as name|artist;name|artist.
POLLS_TO_NOW_PLAYING_SQL = f"""
WITH e AS (SELECT p.user_id, p.track_id, strftime(date_trunc('second', p.polled_at), '%Y-%m-%d %H:%M:%S') AS ts,
                  try_cast(p.duration_ms AS INTEGER) AS ms, p.track_name, {MOOD_CASE} AS mood
           FROM ({_TRACK_POLLS}) p JOIN audio_features f ON f.track_id = p.track_id WHERE p.user_id IS NOT NULL),
u AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST, track_id DESC,
                                   ms DESC NULLS LAST, track_name DESC NULLS LAST) AS k FROM e),
r AS (SELECT mood, track_name, track_artist,
             row_number() OVER (PARTITION BY mood ORDER BY track_popularity DESC NULLS LAST, track_name NULLS LAST,
                                track_artist NULLS LAST) AS rank
      FROM (SELECT *, {MOOD_CASE} AS mood FROM track_catalog)),
l AS (SELECT mood, string_agg(coalesce(track_name, '') || '|' || coalesce(track_artist, ''), ';' ORDER BY rank) AS recs
      FROM r WHERE rank <= 3 GROUP BY mood)
SELECT user_id, ts AS timestamp, mood, coalesce(track_name, '') AS track_name, coalesce(ms, 0) AS duration_ms,
       coalesce(recs, '') AS recommendations, coalesce(ms, 0) / 60000.0 AS duration_min
FROM u LEFT JOIN l USING (mood) WHERE k = 1"""
