"""What the next crawl or publishing run has to do: missing entities and unpublished changes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sonicat.functions.records import decode_albums, json_text
from sonicat.operators.catalog import ALBUM_FIELDS, current_albums


def unpublished_albums(albums: DataFrame, messages: DataFrame) -> DataFrame:
    """Albums whose current record was never published (``new``) or differs from the one last published (``changed``).

    ``value`` is the record as JSON. Records are compared through digests of their JSON
    text, so no published record is shuffled; of an id published over and over, each task
    passes on one message.
    """
    value = json_text(ALBUM_FIELDS)
    current = current_albums(albums).select("id", value.alias("value"), F.sha2(value, 256).alias("digest"))
    decoded = decode_albums(messages.where(F.col("topic") == "albums"), keep=("timestamp", "partition", "offset"))
    sent = decoded.where(F.col("record.id").isNotNull()).select(
        "record.id", F.struct("timestamp", "partition", "offset", F.sha2(json_text([f"record.{name}" for name in ALBUM_FIELDS]), 256).alias("digest")).alias("sent")
    )
    last = sent.groupBy("id").agg(F.max("sent").alias("sent"))
    compared = current.join(last, "id", "left").where(F.col("sent").isNull() | (F.col("digest") != F.col("sent.digest")))
    return compared.select("id", F.when(F.col("sent").isNull(), "new").otherwise("changed").alias("change"), "value")


def crawl_backlog(artists: DataFrame, albums: DataFrame, artist_albums: DataFrame, tracks: DataFrame, audio_features: DataFrame,
                  track_popularity: DataFrame, listing_pages: DataFrame) -> DataFrame:
    """Every (kind, id) that the catalog refers to but does not hold.

    References and held rows meet in one count by kind and id. Each task first adds up
    its own, so an id that is referred to everywhere does not gather in one place.
    """

    def entry(kind: str | Column, id: str | Column, held: bool = False) -> Column:
        return F.struct((F.lit(kind) if isinstance(kind, str) else kind).alias("kind"), (F.col(id) if isinstance(id, str) else id).alias("id"), F.lit(held).alias("held"))

    def entries(table: DataFrame, *single: Column, credited: bool = False) -> DataFrame:
        listed = F.array(*single)
        if credited:
            artists_of = F.transform(F.coalesce("artists.id", F.array().cast("array<string>")), lambda id: entry("artist", id))
            listed = F.concat(listed, artists_of)
        return table.select(F.explode(listed).alias("e")).select("e.*")

    items = listing_pages.select("parent_type", F.explode("items.id").alias("id"))
    listed_as = F.when(F.col("parent_type") == "artist", "album").when(F.col("parent_type") == "album", "track")
    found = [
        entries(artists, entry("artist", "id", True)),
        entries(albums, entry("album", "id", True), credited=True),
        entries(artist_albums, entry("artist", "artist_id"), entry("album", "album_id")),
        entries(tracks, entry("track", "id", True), entry("album", "album_id"), entry("feature", "id"), entry("popularity", "id"), credited=True),
        entries(audio_features, entry("feature", "id", True)),
        entries(track_popularity, entry("popularity", "id", True)),
        entries(items, entry(listed_as, "id")),
    ]
    everything = found[0]
    for part in found[1:]:
        everything = everything.unionByName(part)
    known = everything.where(F.col("kind").isNotNull() & F.col("id").isNotNull()).groupBy("kind", "id").agg(F.max("held").alias("held"))
    return known.where(~F.col("held")).select("kind", "id")
