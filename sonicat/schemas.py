"""Entity record schemas shared by the batch and streaming jobs.

Every field is nullable. Field order follows the published record layout, so
decoding and re-encoding a record keeps its shape.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


URLS = _struct(("web", StringType()))

CREDIT = _struct(
    ("external_urls", URLS),
    ("href", StringType()),
    ("id", StringType()),
    ("name", StringType()),
    ("type", StringType()),
    ("uri", StringType()),
)

IMAGE = _struct(("height", IntegerType()), ("url", StringType()), ("width", IntegerType()))

ALBUM = _struct(
    ("album_type", StringType()),
    ("artists", ArrayType(CREDIT)),
    ("available_markets", ArrayType(StringType())),
    ("external_urls", URLS),
    ("href", StringType()),
    ("id", StringType()),
    ("images", ArrayType(IMAGE)),
    ("name", StringType()),
    ("release_date", StringType()),
    ("release_date_precision", StringType()),
    ("total_tracks", IntegerType()),
    ("type", StringType()),
    ("uri", StringType()),
)

ARTIST = _struct(
    ("external_urls", URLS),
    ("followers", _struct(("href", StringType()), ("total", IntegerType()))),
    ("genres", ArrayType(StringType())),
    ("href", StringType()),
    ("id", StringType()),
    ("images", ArrayType(IMAGE)),
    ("name", StringType()),
    ("popularity", IntegerType()),
    ("type", StringType()),
    ("uri", StringType()),
)

FEATURE = _struct(
    ("danceability", DoubleType()),
    ("energy", DoubleType()),
    ("key", IntegerType()),
    ("loudness", DoubleType()),
    ("mode", IntegerType()),
    ("speechiness", DoubleType()),
    ("acousticness", DoubleType()),
    ("instrumentalness", DoubleType()),
    ("liveness", DoubleType()),
    ("valence", DoubleType()),
    ("tempo", DoubleType()),
    ("type", StringType()),
    ("id", StringType()),
    ("uri", StringType()),
    ("track_href", StringType()),
    ("analysis_url", StringType()),
    ("duration_ms", IntegerType()),
    ("time_signature", IntegerType()),
)

# A lookup's fields apart from the id of the track that it describes.
FEATURE_FIELDS = tuple(name for name in FEATURE.fieldNames() if name != "id")

# The fourteen listing fields of a track, followed by the three enrichment fields.
TRACK = _struct(
    ("artists", ArrayType(CREDIT)),
    ("available_markets", ArrayType(StringType())),
    ("disc_number", IntegerType()),
    ("duration_ms", IntegerType()),
    ("explicit", BooleanType()),
    ("external_urls", URLS),
    ("href", StringType()),
    ("id", StringType()),
    ("is_local", BooleanType()),
    ("name", StringType()),
    ("preview_url", StringType()),
    ("track_number", IntegerType()),
    ("type", StringType()),
    ("uri", StringType()),
    ("feature", FEATURE),
    ("popularity", IntegerType()),
    ("release_year", StringType()),
)

# A landed topic log has the layout of a Kafka source row.
MESSAGE_LOG = _struct(
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("timestamp", TimestampType()),
    ("key", BinaryType()),
    ("value", BinaryType()),
)

# The six audio features averaged by the yearly feature reports.
REPORT_FEATURES = (
    "danceability",
    "energy",
    "acousticness",
    "instrumentalness",
    "liveness",
    "speechiness",
)
