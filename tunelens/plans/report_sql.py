"""SQL statements of what the stored-report jobs return, over ``weekly_reports``."""

_LATEST = """
SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY as_of DESC NULLS LAST, report_id DESC) AS k
FROM weekly_reports WHERE user_id IS NOT NULL"""

WEEKLY_SUMMARY_SQL = f"""
WITH r AS ({_LATEST})
SELECT l.user_id, coalesce(round(r.total_duration_min, 1), 0.0) AS minutes, r.most_common_mood
FROM listeners l LEFT JOIN r ON r.user_id = l.user_id AND r.k = 1"""

EXPLODE_MOOD_COUNTS_SQL = """
WITH e AS (SELECT report_id, user_id, as_of, unnest(map_entries(mood_counts)) AS kv
           FROM weekly_reports WHERE mood_counts IS NOT NULL)
SELECT report_id, user_id, as_of, kv.key AS mood, kv.value AS count FROM e"""

MOOD_SHARES_SQL = """
WITH b AS (SELECT report_id, user_id, as_of, mood_counts,
                  coalesce(list_sum(map_values(mood_counts)), 0) AS total
           FROM weekly_reports WHERE mood_counts IS NOT NULL),
e AS (SELECT report_id, user_id, as_of, total, unnest(map_entries(mood_counts)) AS kv FROM b)
SELECT report_id, user_id, as_of, kv.key AS mood, kv.value AS count,
       CASE WHEN total = 0 OR kv.value IS NULL THEN 0.0
            ELSE round(100.0 * kv.value / total, 1) END AS share_pct
FROM e"""

WEEKLY_STATS_SERVICE_SQL = f"""
WITH r AS ({_LATEST}),
lr AS (SELECT l.user_id, coalesce(round(r.total_duration_min, 1), 0.0) AS minutes,
              r.most_common_mood, r.mood_counts,
              coalesce(list_sum(map_values(r.mood_counts)), 0) AS total
       FROM listeners l LEFT JOIN r ON r.user_id = l.user_id AND r.k = 1),
e AS (SELECT user_id, minutes, most_common_mood, total, unnest(map_entries(mood_counts)) AS kv
      FROM lr WHERE cardinality(mood_counts) > 0)
SELECT user_id, minutes, most_common_mood, kv.key AS mood, kv.value AS count,
       CASE WHEN total = 0 OR kv.value IS NULL THEN 0.0
            ELSE round(100.0 * kv.value / total, 1) END AS share_pct
FROM e
UNION ALL
SELECT user_id, minutes, most_common_mood, NULL, NULL, NULL
FROM lr WHERE mood_counts IS NULL OR cardinality(mood_counts) = 0"""
