"""tunelens: music listening analytics on Spark.

Labels tracks and plays with a mood from their audio features, attaches same-mood
recommendations to live plays, keeps the listening history and builds per-user weekly
reports, shares and listening statistics. Every operator is a DataFrame transformation
made of Spark built-ins, shared by the batch jobs and the Structured Streaming jobs.
"""

DEFAULT_AS_OF = "2026-11-30 00:00:00"
