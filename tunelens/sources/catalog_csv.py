"""The combined catalog as a CSV file with a header row.

Columns are bound by header name, never by position, and converted to their declared
types with ``try_cast``: a field that does not parse is NULL instead of failing the job.
Quoted fields may hold commas, doubled quotes and line breaks; white space is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared types of the catalog's analysis columns.
CATALOG_TYPES = {
    "track_name": T.StringType(),
    "track_artist": T.StringType(),
    "track_popularity": T.IntegerType(),
    "valence": T.DoubleType(),
    "energy": T.DoubleType(),
    "danceability": T.DoubleType(),
    "tempo": T.DoubleType(),
    "acousticness": T.DoubleType(),
    "instrumentalness": T.DoubleType(),
    "speechiness": T.DoubleType(),
    "liveness": T.DoubleType(),
    "loudness": T.DoubleType(),
    "duration_ms": T.LongType(),
}

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "nanValue": "NaN",
    "mode": "PERMISSIVE",
}


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """The 13 analysis columns of a catalog CSV, bound by header name and typed.

    Every field is read as text first, so no value is lost to a positional schema.
    """
    raw = spark.read.options(**CSV_OPTIONS).option("inferSchema", "false").csv(path)
    cols = []
    for name, dtype in CATALOG_TYPES.items():
        c = F.col(f"`{name}`")
        cols.append((c if isinstance(dtype, T.StringType) else c.try_cast(dtype)).alias(name))
    return raw.select(*cols)


def write_catalog_csv(df: DataFrame, path: str) -> None:
    """Write rows as CSV with a header into a new folder, quoting as the reader expects.

    An existing folder is an error: an export never replaces what is already there.
    """
    df.write.mode("errorifexists").options(**CSV_OPTIONS).option("quoteAll", "false").csv(path)
