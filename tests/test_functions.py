"""Dates, JSON decoding and message checks on hand-built rows."""

import json

from pyspark.sql import functions as F

from sonicat import schemas
from sonicat.functions.dates import parse_release_date, release_calendar, release_year_text
from sonicat.functions.records import decode_albums, decode_artists, decode_tracks, encode_records, json_text, message_problem
from sonicat.functions.text import title_key


def test_release_dates(spark):
    cases = [
        ("2019-07-15", "2019-07-15", "2019"),
        ("2019-07", "2019-07-01", "2019"),
        ("2019", "2019-01-01", "2019"),
        ("2019-7-5", "2019-07-05", "2019"),
        ("2019-02-30", None, "2019"),
        ("0000", "0000-01-01", "0000"),
        ("junk", None, "junk"),
        ("", None, ""),
        (None, None, None),
        (" 2020-01-02", "2020-01-02", " 202"),
        ("2020/03/01", None, "2020"),
        ("1999-13-01", None, "1999"),
        ("2019-07-15 junk", None, "2019"),
        ("unknown", None, "unkn"),
        ("12019", None, "1201"),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "d string")
    out = df.select(parse_release_date("d").cast("string").alias("day"), release_year_text("d").alias("y")).collect()
    assert [(r.day, r.y) for r in out] == [(c[1], c[2]) for c in cases]


def test_release_calendar_year_zero_and_january(spark):
    df = spark.createDataFrame([("a", "0000"), ("b", "2019"), ("c", None)], "id string, release_date string")
    rows = {r.id: (r.year, r.month) for r in release_calendar(df).select("id", "year", "month").collect()}
    assert rows == {"a": (0, 1), "b": (2019, 1), "c": (None, None)}


def _messages(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value binary")


def test_decoding_is_permissive_and_row_preserving(spark):
    # Made-up message payloads for the test, including deliberately broken ones.
    values = [
        b'{"id": "x", "name": "A\\u00e9 \\"q\\"\\n", "total_tracks": 12, "release_date": "2019"}',
        b'{"id": "x", "total_tracks": 1.5, "name": 7, "artists": {"id": "no-list"}}',
        b'{"ID": "upper", "unknown": 1}',
        b'{"id": "trunc',
        b"null",
        b"[]",
        b"",
        None,
        b'{"total_tracks": "12", "available_markets": ["KR", null]}',
    ]
    rows = decode_albums(_messages(spark, values)).select("record.*").collect()
    assert len(rows) == len(values)
    assert rows[0]["name"] == 'Aé "q"\n' and rows[0]["total_tracks"] == 12
    assert rows[1]["total_tracks"] is None and rows[1]["name"] == "7" and rows[1]["artists"] is None and rows[1]["id"] == "x"
    assert rows[2]["id"] is None
    for r in rows[3:8]:
        assert all(v is None for v in r)
    assert rows[8]["total_tracks"] is None and rows[8]["available_markets"] == ["KR", None]


def test_artist_follower_total_and_track_feature(spark):
    # Made-up artist and track payloads for the test.
    artist = _messages(spark, [b'{"name": "n", "followers": {"href": null, "total": 5}, "popularity": 3}', b'{"followers": [1]}'])
    got = [tuple(r) for r in decode_artists(artist).select("record.name", "record.followers.total", "record.popularity").collect()]
    assert got == [("n", 5, 3), (None, None, None)]
    track = _messages(spark, [b'{"id": "t", "feature": {"instrumentalness": 0.25, "key": 2}, "release_year": "2019"}', b'{"id": "u", "feature": null}'])
    got = [tuple(r) for r in decode_tracks(track).select("record.id", "record.feature.instrumentalness", "record.feature.key").collect()]
    assert got == [("t", 0.25, 2), ("u", None, None)]


def test_encoding_round_trips_tracks(spark, small_root):
    tracks = spark.read.parquet(f"{small_root}/tracks.parquet")
    encoded = tracks.select(F.col("id").alias("k"), F.encode(json_text(tracks.columns), "UTF-8").alias("value"))
    decoded = encoded.select("k", F.from_json(F.col("value").cast("string"), tracks.schema).alias("r")).select("r.*")
    assert decoded.exceptAll(tracks).count() == 0 and tracks.exceptAll(decoded).count() == 0
    sample = json.loads(encoded.first().value.decode("utf-8"))
    assert set(sample) == set(tracks.columns)


def test_encoding_keeps_explicit_nulls(spark):
    df = spark.createDataFrame([("a", None)], "id string, name string")
    text = encode_records(df).first().value.decode("utf-8")
    assert json.loads(text) == {"id": "a", "name": None}


def test_message_problems(spark):
    # Made-up message payloads for the test, most of them deliberately malformed.
    values = [
        (b'{"a": 1}', None),
        (b'  {"a": [1, {"b": null}]}\n', None),
        (b"{}", None),
        (None, "empty"),
        (b"", "empty"),
        (b'{"a": ', "invalid_json"),
        (b'{"a": 1} x', "invalid_json"),
        (b"\xff\xfe", "invalid_json"),
        (b"{'a': 1}", "invalid_json"),
        (b"   ", "invalid_json"),
        (b"null", "not_object"),
        (b"[1, 2]", "not_object"),
        (b"42", "not_object"),
        (b'"text"', "not_object"),
    ]
    df = _messages(spark, [v for v, _ in values])
    got = [r[0] for r in df.select(message_problem(F.col("value"))).collect()]
    assert got == [want for _, want in values]


def test_title_key_normalises_accents_case_and_spaces(spark):
    df = spark.createDataFrame([("  Café   Blue ",), ("CAFÉ blue",), ("",), (None,)], "t string")
    got = [r[0] for r in df.select(title_key("t")).collect()]
    assert got[0] == got[1] == "café blue" and got[2] == "" and got[3] is None


def test_schemas_have_declared_sizes():
    assert len(schemas.ALBUM.fields) == 13 and len(schemas.ARTIST.fields) == 10
    assert len(schemas.TRACK.fields) == 17 and len(schemas.FEATURE.fields) == 18
