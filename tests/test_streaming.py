"""Streaming jobs: equal to their batch forms, and restarts add nothing."""

import datetime as dt
import random

from pyspark.sql import functions as F

from sonicat import schemas
from sonicat.functions.dates import parse_release_date
from sonicat.functions.records import decode_albums, stored_rows
from sonicat.operators import log
from sonicat.operators.reports import feature_means_by_year
from sonicat.sources.stores import Store, read_collection
from sonicat.sources.topics import TopicSource, publish_topic, read_topic_batch
from sonicat.streaming import dedupe, ingest
from tests.compare import assert_same_rows, spark_rows

DRAIN = {"availableNow": True}


def landed(spark, root):
    return spark.read.parquet(f"{root}/messages.parquet")


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_ingest_albums_equals_batch_and_restart_adds_only_new_files(spark, mid_root, tmp_path):
    log_dir = str(tmp_path / "log")
    messages = landed(spark, mid_root)
    first, second = messages.where(F.col("offset") % 2 == 0), messages.where(F.col("offset") % 2 == 1)
    first.write.parquet(f"{log_dir}/part=1")
    source, store, ck = TopicSource("parquet", log_dir, {"recursiveFileLookup": "true"}), Store("parquet", str(tmp_path / "store")), str(tmp_path / "ck")
    run(ingest.ingest_albums(spark, source, store, ck, DRAIN))
    want_first = stored_rows(first.where("topic = 'albums'"), "albums")
    assert_same_rows(spark_rows(read_collection(spark, store, "Albums")), spark_rows(want_first))
    run(ingest.ingest_albums(spark, source, store, ck, DRAIN))
    assert read_collection(spark, store, "Albums").count() == want_first.count()
    second.write.parquet(f"{log_dir}/part=2")
    run(ingest.ingest_albums(spark, source, store, ck, DRAIN))
    want_all = stored_rows(messages.where("topic = 'albums'"), "albums")
    assert_same_rows(spark_rows(read_collection(spark, store, "Albums")), spark_rows(want_all))


def brute_force_originals(rows, horizon_us=600_000_000):
    """Exact redelivery rule by direct comparison of every pair of one partition."""
    unique = {}
    for r in rows:
        unique.setdefault((r["partition"], r["offset"]), r)
    kept = []
    for (p, o), r in unique.items():
        t = int(r["timestamp"].replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000) if r["timestamp"].tzinfo is None else int(r["timestamp"].timestamp() * 1_000_000)
        redelivered = False
        for (p2, o2), r2 in unique.items():
            if p2 != p or o2 >= o or r2["value"] != r["value"]:
                continue
            t2 = int(r2["timestamp"].replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000) if r2["timestamp"].tzinfo is None else int(r2["timestamp"].timestamp() * 1_000_000)
            if t - horizon_us <= t2 <= t:
                redelivered = True
                break
        if not redelivered:
            kept.append((p, o))
    return sorted(kept)


def test_redelivery_filter_matches_brute_force_and_survives_restart(spark, odd_root, tmp_path):
    tracks = landed(spark, odd_root).where("topic = 'tracks'")
    # Made-up redeliveries: a copy of some rows under a new offset, 5 minutes and 20 minutes later.
    extra = tracks.where(F.col("offset") % 7 == 0).select(
        "topic", "partition", (F.col("offset") + 100000).alias("offset"), (F.col("timestamp") + F.expr("INTERVAL 5 MINUTES")).alias("timestamp"), "key", "value"
    )
    late = tracks.where(F.col("offset") % 11 == 0).select(
        "topic", "partition", (F.col("offset") + 200000).alias("offset"), (F.col("timestamp") + F.expr("INTERVAL 20 MINUTES")).alias("timestamp"), "key", "value"
    )
    log_dir = str(tmp_path / "log")
    tracks.unionByName(extra).unionByName(late).write.parquet(log_dir)
    rows = spark.read.parquet(log_dir).collect()
    want = brute_force_originals([r.asDict() for r in rows])
    source, store, ck = TopicSource("parquet", log_dir), Store("parquet", str(tmp_path / "s")), str(tmp_path / "ck")
    run(dedupe.stream_dedupe_tracks(spark, source, store, ck, DRAIN))
    got = sorted((r.partition, r.offset) for r in dedupe.read_originals(spark, store).collect())
    assert got == want
    run(dedupe.stream_dedupe_tracks(spark, source, store, ck, DRAIN))
    assert dedupe.read_originals(spark, store).count() == len(want)


def test_published_records_decode_back_to_feed_rows(spark, data_root_dir, tmp_path):
    from sonicat.plans.enrich import TRACK_FIELDS, catalog_feeds, publish_feeds
    from sonicat.operators import catalog as cat

    root = f"{data_root_dir}/sf0.1"
    target = TopicSource("parquet", str(tmp_path / "topics"))
    feeds = catalog_feeds(spark, root)
    publish_feeds(feeds, target)
    published = read_topic_batch(spark, target)
    for topic, schema, feed, fields in (
        ("artists", schemas.ARTIST, feeds.artists, cat.ARTIST_FIELDS),
        ("albums", schemas.ALBUM, feeds.albums, cat.ALBUM_FIELDS),
        ("tracks", schemas.TRACK, feeds.tracks, TRACK_FIELDS),
    ):
        decoded = published.where(F.col("topic") == topic).select(F.from_json(F.col("value").cast("string"), schema).alias("r")).select("r.*")
        expected = feed.select(*fields)
        assert decoded.count() == expected.count() > 0
        assert decoded.exceptAll(expected).count() == 0 and expected.exceptAll(decoded).count() == 0


def test_published_tracks_decode_back_to_the_table(spark, mid_root):
    from sonicat.plans import connectors

    tracks = spark.read.parquet(f"{mid_root}/tracks.parquet")
    published = connectors.publish_topic(spark, mid_root)
    assert published.where("topic <> 'tracks'").count() == 0
    decoded = published.select(F.from_json("value", tracks.schema).alias("r")).select("r.*")
    assert decoded.count() == tracks.count()
    assert decoded.exceptAll(tracks).count() == 0 and tracks.exceptAll(decoded).count() == 0


def test_sorted_report_is_in_order(spark, mid_root):
    from sonicat.plans import reports as report_jobs

    rows = [(r.year, r.month) for r in report_jobs.sort_report(spark, mid_root).collect()]
    key = [(y is not None, y or 0, m is not None, m or 0) for y, m in rows]
    assert key == sorted(key)


def test_redeliveries_are_found_in_any_order_of_arrival(spark, tmp_path):
    # Made-up messages of few payloads, close in time, so that most have several possible originals.
    rnd = random.Random(4)
    start = dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)
    rows = []
    for n in range(700):
        value = rnd.choice([b'{"id":"a"}', b'{"id":"b"}', None])
        rows.append(("tracks", rnd.randrange(2), n, start + dt.timedelta(seconds=rnd.choice([0, 300, 600, 601, rnd.randrange(60_000)])), None, value))
    want = brute_force_originals([dict(zip(schemas.MESSAGE_LOG.fieldNames(), row)) for row in rows])
    rnd.shuffle(rows)
    source, store = TopicSource("parquet", str(tmp_path / "log")), Store("parquet", str(tmp_path / "store"))
    for part in (rows[:100], rows[50:400], rows[400:], []):
        if part:
            spark.createDataFrame(part, schemas.MESSAGE_LOG).coalesce(1).write.mode("append").parquet(str(tmp_path / "log"))
        run(dedupe.stream_dedupe_tracks(spark, source, store, str(tmp_path / "ck"), DRAIN))
    assert sorted((r.partition, r.offset) for r in dedupe.read_originals(spark, store).collect()) == want
