"""SQL statements of what the catalog jobs return, over the ``track_catalog`` table.

Written independently of the DataFrame code, in portable SQL that DuckDB runs; the tests
compare each job with its statement.
"""

# The mood of a row, first matching rule wins.
MOOD_CASE = """CASE
  WHEN danceability > 0.7 AND energy > 0.7 THEN 'Dance'
  WHEN valence > 0.6 AND energy > 0.5 THEN 'Happy'
  WHEN valence < 0.3 AND energy < 0.4 THEN 'Sad'
  WHEN acousticness > 0.6 AND instrumentalness > 0.5 THEN 'Chill'
  WHEN speechiness > 0.66 THEN 'Rap'
  WHEN acousticness > 0.7 AND energy < 0.4 THEN 'Calm'
  WHEN valence BETWEEN 0.3 AND 0.6 AND acousticness > 0.5 AND energy < 0.5 THEN 'Dreamy'
  ELSE 'Mixed' END"""

CLASSIFIED_LINES = f"""SELECT *, {MOOD_CASE} AS mood FROM track_catalog"""

CLASSIFY_CATALOG_SQL = f"""
SELECT track_id, track_name, track_artist, valence, energy, danceability, acousticness,
       instrumentalness, speechiness, {MOOD_CASE} AS mood
FROM track_catalog"""

CATALOG_MOOD_COUNTS_SQL = f"""
WITH c AS ({CLASSIFIED_LINES})
SELECT mood, count(*) AS lines, count(DISTINCT track_id) AS tracks,
       100.0 * count(*) / (SELECT count(*) FROM track_catalog) AS share_pct
FROM c GROUP BY mood"""

TRACKS_BY_MOOD_SQL = f"""
WITH c AS ({CLASSIFIED_LINES})
SELECT mood, track_name, track_artist, count(*) AS lines
FROM c GROUP BY mood, track_name, track_artist"""

MOOD_RECOMMENDATIONS_SQL = f"""
WITH c AS ({CLASSIFIED_LINES}),
r AS (SELECT mood, track_name, track_artist,
             row_number() OVER (PARTITION BY mood ORDER BY track_popularity DESC NULLS LAST,
                                track_name ASC NULLS LAST, track_artist ASC NULLS LAST) AS rank
      FROM c)
SELECT mood, CAST(rank AS INTEGER) AS rank, track_name, track_artist FROM r WHERE rank <= 3"""

_DISTINCT_TRACKS = f"""
SELECT mood, track_name, track_artist, max(track_popularity) AS track_popularity
FROM ({CLASSIFIED_LINES}) c GROUP BY mood, track_name, track_artist"""

_RANKED = f"""
SELECT mood, CAST(row_number() OVER (PARTITION BY mood ORDER BY track_popularity DESC NULLS LAST,
                  track_name ASC NULLS LAST, track_artist ASC NULLS LAST) AS INTEGER) AS rank,
       track_name, track_artist, track_popularity
FROM ({_DISTINCT_TRACKS}) d"""

DISTINCT_MOOD_RECOMMENDATIONS_SQL = f"""SELECT * FROM ({_RANKED}) r WHERE rank <= 3"""

RANKED_TRACKS_SQL = _RANKED

PREVIEW_CATALOG_SQL = f"""
WITH c AS ({CLASSIFIED_LINES}),
p AS (SELECT track_name, track_artist, mood, duration_ms,
             row_number() OVER (ORDER BY track_name ASC NULLS FIRST, track_artist ASC NULLS FIRST,
                                mood ASC NULLS FIRST, duration_ms ASC NULLS FIRST) AS position
      FROM c)
SELECT CAST(position AS INTEGER) AS position, track_name, track_artist, mood, duration_ms
FROM p WHERE position <= 20"""

MOOD_FEATURE_PROFILE_SQL = f"""
WITH c AS ({CLASSIFIED_LINES})
SELECT mood, count(*) AS lines,
       avg(CASE WHEN isnan(valence) THEN NULL ELSE valence END) AS avg_valence,
       avg(CASE WHEN isnan(energy) THEN NULL ELSE energy END) AS avg_energy,
       avg(CASE WHEN isnan(danceability) THEN NULL ELSE danceability END) AS avg_danceability,
       avg(CASE WHEN isnan(acousticness) THEN NULL ELSE acousticness END) AS avg_acousticness,
       avg(CASE WHEN isnan(instrumentalness) THEN NULL ELSE instrumentalness END) AS avg_instrumentalness,
       avg(CASE WHEN isnan(speechiness) THEN NULL ELSE speechiness END) AS avg_speechiness,
       avg(CASE WHEN isnan(tempo) THEN NULL ELSE tempo END) AS avg_tempo
FROM c GROUP BY mood"""

GENRE_MOOD_MATRIX_SQL = f"""
WITH c AS ({CLASSIFIED_LINES}),
g AS (SELECT playlist_genre, mood, count(*) AS lines FROM c GROUP BY playlist_genre, mood)
SELECT playlist_genre, mood, lines,
       100.0 * lines / sum(lines) OVER (PARTITION BY playlist_genre) AS genre_share_pct
FROM g"""

ARTIST_MOOD_PROFILE_SQL = f"""
WITH c AS ({CLASSIFIED_LINES}),
a AS (SELECT track_artist, mood, count(DISTINCT track_id) AS n FROM c
      WHERE track_artist IS NOT NULL GROUP BY track_artist, mood),
r AS (SELECT *, row_number() OVER (PARTITION BY track_artist ORDER BY n DESC, mood ASC) AS k,
             count(*) OVER (PARTITION BY track_artist) AS moods FROM a),
t AS (SELECT track_artist, count(DISTINCT track_id) AS tracks FROM track_catalog
      WHERE track_artist IS NOT NULL GROUP BY track_artist)
SELECT t.track_artist, t.tracks, r.mood AS dominant_mood, r.n AS dominant_tracks,
       CAST(r.moods AS INTEGER) AS moods
FROM t JOIN r ON r.track_artist = t.track_artist AND r.k = 1"""

CATALOG_FEATURES_DISAGREEMENT_SQL = f"""
WITH c AS (SELECT track_id, track_name, {MOOD_CASE} AS catalog_mood FROM track_catalog),
f AS (SELECT track_id, {MOOD_CASE} AS features_mood FROM audio_features)
SELECT c.track_id, c.track_name, c.catalog_mood, f.features_mood
FROM c JOIN f ON c.track_id = f.track_id WHERE c.catalog_mood <> f.features_mood"""

CATALOG_DUPLICATE_NAMES_SQL = """
WITH p AS (SELECT track_name, track_artist, track_id, count(*) AS lines,
                  max(track_popularity) AS track_popularity
           FROM track_catalog WHERE track_name IS NOT NULL AND track_artist IS NOT NULL
           GROUP BY track_name, track_artist, track_id),
s AS (SELECT track_name, track_artist, count(*) AS ids FROM p GROUP BY track_name, track_artist)
SELECT p.track_name, p.track_artist, p.track_id, p.lines, p.track_popularity, s.ids
FROM p JOIN s ON s.track_name = p.track_name AND s.track_artist = p.track_artist WHERE s.ids >= 2"""
