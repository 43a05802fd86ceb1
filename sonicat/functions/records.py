"""JSON record encoding and decoding for topic messages.

Decoding is permissive and row-preserving: a malformed message yields a
record of nulls rather than an error or a dropped row, a wrongly typed field
is null on its own, and unknown keys are ignored. Parsing is strict JSON:
single quotes and NaN literals are not accepted.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sonicat import schemas

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def narrow(schema: StructType, fields: Iterable[str] | None) -> StructType:
    """Keep only ``fields`` of ``schema`` so the parser skips the rest."""
    if fields is None:
        return schema
    wanted = set(fields)
    return StructType([f for f in schema.fields if f.name in wanted])


def decode_value(value: Column, schema: StructType) -> Column:
    """Parse a UTF-8 JSON message value against ``schema``; null unless the value is one JSON object."""
    return F.when(message_problem(value).isNull(), F.from_json(value.cast("string"), schema, STRICT_JSON))


def decode(messages: DataFrame, schema: StructType, fields=None, keep=()) -> DataFrame:
    """Decode ``value`` into a ``record`` struct, keeping ``keep`` columns."""
    return messages.select(*keep, decode_value(F.col("value"), narrow(schema, fields)).alias("record"))


def decode_albums(messages: DataFrame, fields=None, keep=()) -> DataFrame:
    """Album messages to album records."""
    return decode(messages, schemas.ALBUM, fields, keep)


def decode_artists(messages: DataFrame, fields=None, keep=()) -> DataFrame:
    """Artist messages to artist records."""
    return decode(messages, schemas.ARTIST, fields, keep)


def decode_tracks(messages: DataFrame, fields=None, keep=()) -> DataFrame:
    """Track messages to enriched track records."""
    return decode(messages, schemas.TRACK, fields, keep)


def json_text(cols) -> Column:
    """JSON text of one object holding ``cols``, nulls written explicitly."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def encode_records(df: DataFrame, cols=None) -> DataFrame:
    """Turn each row into a UTF-8 JSON message ``value`` (binary)."""
    cols = list(cols or df.columns)
    return df.select(F.encode(json_text(cols), "UTF-8").alias("value"))


def message_problem(value: Column) -> Column:
    """Why a message value is not one JSON object, or null when it is.

    'empty' for a null or zero-byte value, 'invalid_json' for bytes that are
    not valid UTF-8 JSON, 'not_object' for valid JSON other than an object.
    The text is parsed inside brackets and inside braces, which makes trailing
    text or a second value fail: a surplus closing mark can end only one of them.
    """
    text = value.cast("string")
    wrapped = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", STRICT_JSON)
    braced = F.from_json(F.concat(F.lit('{"value":'), text, F.lit("}")), "map<string,string>", STRICT_JSON)
    return (
        F.when(value.isNull() | (F.octet_length(value) == 0), F.lit("empty"))
        .when(~F.is_valid_utf8(text), F.lit("invalid_json"))
        .when(wrapped.isNull() | (F.size(wrapped) != 1) | braced.isNull(), F.lit("invalid_json"))
        .when(~text.rlike(r"^\s*\{"), F.lit("not_object"))
    )


def project_albums(decoded: DataFrame) -> DataFrame:
    """The stored album columns: release date and name."""
    return decoded.select("record.release_date", "record.name")


def project_artists(decoded: DataFrame) -> DataFrame:
    """The stored artist columns: name, follower total (as ``total``) and popularity."""
    return decoded.select("record.name", "record.followers.total", "record.popularity")


def project_tracks(decoded: DataFrame) -> DataFrame:
    """The stored track columns: the record expanded by one level."""
    return decoded.select("record.*")


ALBUM_STORE_FIELDS = ("release_date", "name")
ARTIST_STORE_FIELDS = ("name", "followers", "popularity")


def stored_rows(messages: DataFrame, topic: str) -> DataFrame:
    """What the ingest job of ``topic`` stores for each of its messages."""
    if topic == "albums":
        return project_albums(decode_albums(messages, ALBUM_STORE_FIELDS))
    if topic == "artists":
        return project_artists(decode_artists(messages, ARTIST_STORE_FIELDS))
    if topic == "tracks":
        return project_tracks(decode_tracks(messages))
    raise ValueError(f"unknown topic {topic!r}")
