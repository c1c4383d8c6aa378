"""Decoding and encoding of the play-topic and update-topic messages.

Messages are UTF-8 JSON objects. Decoding keeps one row per message: a value that is not
valid UTF-8 or not a JSON object gives a row of NULL fields. Fields match keys by exact
name; a value of the wrong JSON type (a quoted number in a double field, a fraction in an
integer field) is NULL without affecting the other fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECOMMENDATION = T.StructType(
    [
        T.StructField("track_name", T.StringType()),
        T.StructField("track_artist", T.StringType()),
    ]
)
RECOMMENDATIONS = T.ArrayType(RECOMMENDATION)

# The 11 fields of a play event, as the player producer publishes them.
PLAY_FIELDS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("track_id", T.StringType()),
        T.StructField("track_name", T.StringType()),
        T.StructField("valence", T.DoubleType()),
        T.StructField("energy", T.DoubleType()),
        T.StructField("danceability", T.DoubleType()),
        T.StructField("acousticness", T.DoubleType()),
        T.StructField("instrumentalness", T.DoubleType()),
        T.StructField("speechiness", T.DoubleType()),
        T.StructField("duration_ms", T.LongType()),
        T.StructField("timestamp", T.StringType()),
    ]
)

# An update message; older writers named the duration ``col4``.
UPDATE_FIELDS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("track_id", T.StringType()),
        T.StructField("track_name", T.StringType()),
        T.StructField("duration_ms", T.LongType()),
        T.StructField("col4", T.LongType()),
        T.StructField("mood", T.StringType()),
        T.StructField("recommendations", RECOMMENDATIONS),
        T.StructField("timestamp", T.StringType()),
    ]
)

# The seven columns of an enriched play: a history row and an update message.
HISTORY_COLUMNS = (
    "user_id",
    "track_id",
    "track_name",
    "duration_ms",
    "mood",
    "recommendations",
    "timestamp",
)

_JSON_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true"}


def utf8_text(c: Column | str) -> Column:
    """Binary as UTF-8 text; invalid UTF-8 gives NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.try_validate_utf8(c.cast("string"))


def _plain_numbers(text: Column) -> Column:
    """The text with 0 for bare NaN and infinities, which Spark's key functions do not accept."""
    special = text.contains("NaN") | text.contains("Infinity")
    return F.when(special, F.regexp_replace(text, r":\s*(NaN|-?Infinity)\s*(?=[,}])", ":0")).otherwise(text)


def is_json_object(text: Column) -> Column:
    """True when the text is one valid JSON object and nothing else.

    Looking for keys stops at the end of the object; in brackets, what follows it shows.
    """
    text = _plain_numbers(text)
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.coalesce(F.json_object_keys(text).isNotNull() & alone, F.lit(False))


def json_object_text(value: Column | str) -> Column:
    """The UTF-8 text of a message value when it holds one JSON object, else NULL."""
    text = utf8_text(value)
    return F.when(is_json_object(text), text)


def _wire_schema(schema: T.StructType) -> T.StructType:
    """The schema parsed from the wire: text fields as VARIANT, to see their JSON type."""
    return T.StructType(
        [
            T.StructField(f.name, T.VariantType() if isinstance(f.dataType, T.StringType) else f.dataType)
            for f in schema.fields
        ]
    )


def _double_field(raw: Column, name: str, text: Column) -> Column:
    """A JSON number, bare NaN and infinities included; the parser also takes them in quotes."""
    special = F.isnan(raw) | (F.abs(raw) == F.lit(float("inf")))
    return F.when(~special | text.rlike(f'"{name}"\\s*:\\s*-?(NaN|Infinity)'), raw)


def _literal(raw: Column, name: str, text: Column) -> Column:
    """A JSON number as it was written, which the parsed value no longer shows.

    The key may also stand in an inner object, so the literal is the first that follows such a
    key and has the value; where none does, as with an escaped key, the value gives its own text.
    """
    written = F.regexp_extract_all(text, F.lit(f'"{name}"\\s*:\\s*([-+.0-9eE]+)'), F.lit(1))
    same = F.filter(written, lambda number: number.try_cast("double") == raw.try_cast("double"))
    return F.coalesce(F.get(same, F.lit(0)), raw.cast("string"))


def _text_field(raw: Column, name: str, text: Column, numbers_as_text: bool) -> Column:
    """A JSON string's text; with ``numbers_as_text`` also a JSON number as it was written."""
    kind = F.schema_of_variant(raw)
    found = F.when(kind == F.lit("STRING"), raw.cast("string"))
    if numbers_as_text:
        number = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
        found = found.when(number, _literal(raw, name, text))
    return found


def with_decoded(
    df: DataFrame,
    value: str,
    schema: T.StructType,
    name: str = "_msg",
    numbers_as_text: tuple[str, ...] = (),
) -> DataFrame:
    """Append the decoded struct of ``value`` as column ``name``.

    Text fields take JSON strings only (a number or object there is NULL); the fields in
    ``numbers_as_text`` also take a JSON number as its literal text. The parse runs once
    per row in its own projection; field conversion and extraction follow in later ones.
    """
    raw = F.from_json(json_object_text(value), _wire_schema(schema), _JSON_OPTIONS)
    # The parse feeds a one-element explode. Spark moves a filter below a projection by
    # inlining the projected expressions, which would repeat the parse inside every later
    # filter on a decoded field; a filter never moves below the generator of its column.
    parsed = df.select("*", F.explode(F.array(raw)).alias("_raw"))
    fields = []
    for f in schema.fields:
        raw = F.col("_raw")[f.name]
        if isinstance(f.dataType, T.StringType):
            raw = _text_field(raw, f.name, utf8_text(value), f.name in numbers_as_text)
        elif isinstance(f.dataType, T.DoubleType):
            raw = _double_field(raw, f.name, utf8_text(value))
        fields.append(raw.alias(f.name))
    decoded = F.when(F.col("_raw").isNotNull(), F.struct(*fields))
    return parsed.withColumn(name, decoded).drop("_raw")


def decodable(value: Column | str) -> Column:
    """True when a message value is UTF-8 text holding one JSON object."""
    return is_json_object(utf8_text(value))


def encode_json(*columns: str) -> Column:
    """A JSON object of the named columns; NULL fields are left out."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]))
