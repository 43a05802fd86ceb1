"""Catalog reports on small tables written out by hand, with their whole expected results. All rows are made up for the tests."""

import json
from datetime import UTC, datetime, timedelta

import pytest

from sonicat.operators.neighbours import nearest
from sonicat.plans import catalog, graph, listings, messages, reports
from sonicat.sources.tables import read_table, table_path

START = datetime(2025, 3, 1, tzinfo=UTC)


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


@pytest.fixture
def landed(spark, small_root, tmp_path):
    """Writes the given rows, whose missing fields are null, as catalog tables; returns their folder."""

    def write(**tables):
        for name, rows in tables.items():
            spark.createDataFrame(rows, read_table(spark, small_root, name).schema).write.parquet(table_path(str(tmp_path), name))
        return str(tmp_path)

    return write


def rows(df, *columns):
    return sorted((tuple(row) for row in df.select(*(columns or df.columns)).collect()), key=str)


def credits(*ids):
    return [{"id": i} for i in ids]


def page(parent, offset, total, items):
    return {"parent_type": "artist", "parent_id": parent, "page_offset": offset, "total": total, "items": items}


def test_listings(spark, landed):
    item = lambda i, uri="u": {"id": i, "type": "album", "uri": uri, "href": None}
    first = page("A", 0, 5, [item("x"), None, item("y")])
    root = landed(listing_pages=[first, first, page("A", 3, 4, [item("x", None)]), page("B", 0, 0, []), page("C", 0, 1, None)])
    assert rows(listings.flatten_pages(spark, root)) == [
        ("artist", "A", 0, "x", "album", "u", None),
        ("artist", "A", 2, "y", "album", "u", None),
        ("artist", "A", 3, "x", "album", None, None),
    ]
    assert rows(listings.listing_completeness(spark, root)) == [("artist", "A", 5, 2, 3, 2, 1), ("artist", "B", 0, 1, 0, 0, 0), ("artist", "C", 1, 1, 0, 1, 0)]


def message(partition, offset, seconds, value=b"{}", topic="t"):
    return {"topic": topic, "partition": partition, "offset": offset, "timestamp": at(seconds), "value": value}


def test_gaps_and_lateness_of_the_log(spark, landed):
    late = message(0, 9, 10)
    root = landed(messages=[message(0, 1, 100), message(0, 2, 39.5), message(0, 3, 40), message(0, 6, 200), late, late, message(1, 0, 0)])
    found = messages.offset_gaps(spark, root)
    assert rows(found, "partition", "rows", "offsets", "min_offset", "max_offset", "missing", "relanded") == [(0, 6, 5, 1, 9, 4, 1), (1, 1, 1, 0, 0, 0, 0)]
    assert rows(found.selectExpr("partition", "CAST(first_ts AS STRING)", "CAST(last_ts AS STRING)")) == [
        (0, "2025-03-01 00:00:10", "2025-03-01 00:03:20"),
        (1, "2025-03-01 00:00:00", "2025-03-01 00:00:00"),
    ]
    # Exactly a minute behind is not late.
    assert rows(messages.late_messages(spark, root), "partition", "offset", "lateness_seconds") == [(0, 2, 60), (0, 9, 190), (0, 9, 190)]


def test_copies_of_messages(spark, landed):
    root = landed(messages=[message(1, 0, 1, b"a"), message(0, 9, 2, b"a"), message(0, 5, 3, b"a"), message(0, 6, 4, None), message(2, 1, 5, None), message(0, 1, 6, b"a", "u"), message(0, 2, 7, b"A")])
    found = messages.dedupe_messages(spark, root).selectExpr("topic", "CAST(value AS STRING) AS value", "partition", "offset", "unix_seconds(timestamp) % 60 AS second", "copies")
    assert rows(found) == [("t", "A", 0, 2, 7, 1), ("t", "a", 0, 5, 3, 3), ("t", None, 0, 6, 4, 2), ("u", "a", 0, 1, 6, 1)]


def looked_up(id, popularity, seconds):
    return {"id": id, "popularity": popularity, "fetched_at": at(seconds)}


def test_popularity_of_tracks(spark, landed):
    tracks = [{"id": i, "artists": credits("x", None)} for i in "abcdefg"] + [{"id": "b", "artists": credits("y", "y")}, {"id": "h", "artists": None}]
    lookups = [("a", 90, 0), ("a", 10, 5), ("b", 50, 1), ("c", 50, 1), ("d", 60, 1), ("e", None, 2), ("e", 99, 1), ("g", 49, 1), ("h", 80, 1), ("b", 50, 1)]
    root = landed(tracks=tracks, track_popularity=[looked_up(*x) for x in lookups])
    assert rows(catalog.top_tracks_per_artist(spark, root)) == [("x", 1, "d", 60), ("x", 2, "b", 50), ("x", 3, "c", 50), ("y", 1, "b", 50)]
    assert rows(catalog.popularity_changes(spark, root)) == [("a", 2, 90, 10, -80), ("e", 2, 99, None, None)]


def test_genres(spark, landed):
    artist = lambda id, genres, popularity, followers: {"id": id, "genres": genres, "popularity": popularity, "followers": followers}
    many = {"total": 2_000_000_000}
    root = landed(artists=[artist("x", ["K-Pop", " k-pop ", None, " "], 10, many), artist("y", ["k-pop", "rock"], None, many), artist("z", ["k-pop"], 40, {"total": None}), artist("w", None, 5, None), artist("v", ["jazz"], None, None)])
    assert rows(catalog.genre_popularity(spark, root)) == [("jazz", 1, None, 0), ("k-pop", 3, 25.0, 4_000_000_000), ("rock", 1, None, 2_000_000_000)]


ALBUMS = [
    {"id": "p", "release_date": "2019-05", "total_tracks": 3, "available_markets": ["DE", None], "fetched_at": at(1)},
    {"id": "p", "release_date": "2020-05-01", "total_tracks": 2, "available_markets": ["FR", "fr"], "fetched_at": at(2)},
    {"id": "q", "release_date": "2019-02-30", "total_tracks": None, "available_markets": None, "fetched_at": at(1)},
    {"id": "r", "release_date": None, "total_tracks": 1, "available_markets": ["FR"], "fetched_at": at(1)},
    {"id": "s", "release_date": " 2011 ", "total_tracks": 0, "available_markets": [], "fetched_at": at(1)},
]
TRACKS = [
    {"id": "a", "album_id": "p", "available_markets": ["US"]},
    {"id": "a", "album_id": "p", "available_markets": ["US"]},
    {"id": "b", "album_id": "p", "available_markets": ["FR", "US"]},
    {"id": "c", "album_id": "q"},
    {"id": "d", "album_id": "r"},
    {"id": "e", "album_id": "gone", "available_markets": ["fr"]},
]


def test_albums_and_their_tracks(spark, landed):
    pairs = [("x", "p"), ("x", "p"), ("x", "q"), ("x", "s"), ("y", "gone"), ("y", "r"), ("nobody", "p")]
    root = landed(
        albums=ALBUMS,
        tracks=TRACKS,
        artists=[{"id": "x", "name": "X"}, {"id": "y", "name": None}, {"id": "z", "name": "Z"}],
        artist_albums=[{"artist_id": a, "album_id": b} for a, b in pairs],
        track_popularity=[looked_up("a", 10, 1), looked_up("b", 90, 1), looked_up("b", 30, 2), looked_up("c", None, 1)],
    )
    assert rows(catalog.album_track_completeness(spark, root)) == [("p", 2, 2, True), ("q", None, 1, None), ("r", 1, 1, True), ("s", 0, 0, True)]
    assert rows(reports.market_coverage(spark, root)) == [("FR", 2, 1), ("US", 0, 2), ("fr", 1, 1)]
    assert rows(reports.artist_catalog_summary(spark, root)) == [("x", "X", 3, 3, 2011, 2020), ("y", None, 1, 1, None, None), ("z", "Z", 0, 0, None, None)]
    assert rows(reports.popularity_by_year(spark, root)) == [("2019", 1, 0, None, None), ("2020", 2, 2, 20.0, 30)]


def test_stored_tracks_that_disagree_with_the_catalog(spark, landed):
    stored = lambda offset, seconds, **record: message(0, offset, seconds, json.dumps(record).encode(), "tracks")
    root = landed(
        albums=ALBUMS,
        tracks=TRACKS,
        track_popularity=[looked_up("a", 10, 1), looked_up("b", 30, 2), looked_up("d", 7, 2)],
        messages=[
            stored(0, 9, id="a", popularity=10, release_year="2020"),
            stored(1, 5, id="a", popularity=99, release_year="1999"),
            stored(2, 5, id="b", popularity=30, release_year="2020"),
            stored(3, 5, id="b", popularity=31, release_year="2020"),
            stored(4, 5, id="d", popularity=7, release_year=None),
            stored(5, 5, id="e", popularity=None, release_year="2001"),
            stored(6, 5, id="unlisted", popularity=1),
            message(0, 7, 5, b"null", "tracks"),
        ],
    )
    assert rows(messages.reconcile_tracks(spark, root)) == [("b", 31, 30, "2020", "2020"), ("e", None, None, "2001", None)]


def test_artists_reached_and_credited_together(spark, landed):
    chain = [("seed", "1"), ("one", "1"), ("one", "2"), ("two", "2"), ("two", "3"), ("three", "3"), ("three", "4"), ("four", "4"), ("seed", "3"), ("far", "9")]
    root = landed(
        artists=[{"id": "seed", "genres": ["K-POP"]}, {"id": "far", "genres": [" k-pop"]}, {"id": "alone", "genres": ["k-pop", None]}],
        artist_albums=[{"artist_id": a, "album_id": b} for a, b in chain],
        tracks=[{"id": "a", "artists": credits("y", "x", "x", None)}, {"id": "a", "artists": credits("Z")}, {"id": "b", "artists": credits("x", "y")}, {"id": "c", "artists": credits("x")}],
    )
    assert rows(graph.crawl_reach(spark, root)) == [("alone", 0), ("four", 2), ("one", 1), ("seed", 0), ("three", 1), ("two", 1)]
    assert rows(graph.artist_collaborations(spark, root)) == [("Z", "x", 1), ("Z", "y", 1), ("x", "y", 2)]


def test_many_tracks_that_sound_the_same(spark):
    points = spark.range(3000).selectExpr("format_string('t%04d', id) AS id", "IF(id < 2990, 0.5D, id / 3000D) AS x", "0.0D AS y")
    found = rows(nearest(points.where("id IN ('t0002', 't2000', 't2999')"), points, k=3, cols=("x", "y")), "track_id", "rank", "neighbour_id")
    assert found == [
        *(("t0002", rank, id) for rank, id in ((1, "t0000"), (2, "t0001"), (3, "t0003"))),
        *(("t2000", rank, id) for rank, id in ((1, "t0000"), (2, "t0001"), (3, "t0002"))),
        *(("t2999", rank, id) for rank, id in ((1, "t2998"), (2, "t2997"), (3, "t2996"))),
    ]
