"""Upkeep jobs and current tables: against plain Python, any order of arrival, restarts and reruns."""

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sonicat import schemas
from sonicat.operators import changes, fields, timeline
from sonicat.operators.catalog import ALBUM_FIELDS, current_albums
from sonicat.plans import upkeep
from sonicat.sources.merged import FAN_IN, MergedTable
from sonicat.sources.stores import Store, merge_by_key, read_batches
from sonicat.sources.tables import Catalog
from sonicat.sources.topics import TopicSource, read_topic_batch
from sonicat.streaming import current, features, replay
from tests.compare import duck

ONE_FILE = {"maxFilesPerTrigger": "1", "recursiveFileLookup": "true"}
DRAIN = {"availableNow": True}
DAY = dt.timedelta(days=1)
START = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def drain(query):
    query.awaitTermination()
    assert query.exception() is None


def log_of(spark, rows, topic="tracks"):
    """A message log with the (partition, offset, timestamp, text) of ``rows``."""
    log = [(topic, p, o, t, None, None if text is None else text.encode()) for p, o, t, text in rows]
    return spark.createDataFrame(log, schemas.MESSAGE_LOG)


def fields_of(value, path=None):
    kinds = {dict: "object", list: "array", str: "string", bool: "boolean", int: "integer", float: "decimal", type(None): "null"}
    found = set() if path is None else {(path, kinds[type(value)])}
    if isinstance(value, dict):
        for key, inner in value.items():
            found |= fields_of(inner, key if path is None else f"{path}.{key}")
    elif isinstance(value, list):
        for inner in value:
            found |= fields_of(inner, f"{path}[]")
    return found


def test_message_fields_of_odd_messages(spark, tmp_path):
    deep = '{"a":' * 15 + "[1.5]" + "}" * 15
    texts = [
        '{"a":{"b":[[1,0.0],{}]},"a.b":[],"ID":null," k ":"1.5","é":true,"":{"x":1e3},"n":-12345678901234567890123}',
        '{"a":{"b":[2]}}', '{"a":1,"a":"x","b":{"c":0,"c":0.5}}', deep, '{"s":"say \\"1.5\\" \\\\","z":-0}', "{}", "[1]", "null", '{"a":', "", None,
    ]
    got = fields.message_fields(log_of(spark, [(0, i, START, text) for i, text in enumerate(texts)]), str(tmp_path)).collect()
    want = Counter()
    for text in (texts[0], texts[1], deep, texts[4]):
        want.update(fields_of(json.loads(text)))
    want.update([("a", "integer"), ("a", "string"), ("b", "object"), ("b.c", "integer"), ("b.c", "decimal")])
    assert {(r["path"], r["type"]): r["messages"] for r in got} == dict(want)


def test_message_fields_of_the_log(spark, odd_root):
    want = Counter()
    for topic, value in duck(odd_root).execute("SELECT topic, value FROM messages").fetchall():
        try:
            record = json.loads(value.decode())
        except (AttributeError, ValueError):
            continue
        if isinstance(record, dict):
            want.update((topic, *field) for field in fields_of(record))
    got = upkeep.profile_message_fields(spark, odd_root).collect()
    assert {(r["topic"], r["path"], r["type"]): r["messages"] for r in got} == dict(want)


def test_merged_table_repeats_a_batch_and_reads_as_of_one(spark, tmp_path):
    table = MergedTable(str(tmp_path), ("k",), ("t",))
    assert table.read(spark) is None
    for n in range(FAN_IN * 2 + 1):
        for _ in range(2 if n in (3, FAN_IN - 1) else 1):
            table.add(spark.createDataFrame([(n % 5, n), (100, -n)], "k int, t int"), n)
    value = lambda before=None: {r["k"]: r["t"] for r in table.read(spark, before).collect()}
    last = FAN_IN * 2
    assert value() == {k: max(n for n in range(last + 1) if n % 5 == k) for k in range(5)} | {100: 0}
    assert value(before=4) == {0: 0, 1: 1, 2: 2, 3: 3, 100: 0}


def test_live_reports_equal_a_recount_after_every_batch(spark, tmp_path):
    steps = [
        [("a", "2019", 1), ("b", "2020-02", 1), ("c", None, 1)],
        [("a", "2019-05-01", 3), ("b", "junk", 2), ("d", "2020-02-30", 1)],
        [("a", "1999", 2), ("c", " 2020-2 ", 5), ("b", "2020-02", 1)],
        [("d", "0000", 9), ("a", "2019-05-02", 4)],
    ]
    store, seen = Store("parquet", str(tmp_path / "store")), []
    for step in steps:
        rows = spark.createDataFrame([(i, d, START + n * DAY) for i, d, n in step], "id string, release_date string, fetched_at timestamp")
        rows.coalesce(1).write.mode("append").parquet(str(tmp_path / "albums"))
        fetches = current.read_albums_stream(spark, str(tmp_path / "albums"))
        drain(current.live_release_reports(spark, fetches, store, str(tmp_path / "state"), str(tmp_path / "ck"), DRAIN))
        seen += step
        newest = {i: d for i, d, n in sorted(seen, key=lambda r: r[2])}
        dates = {"2019": (2019, 1), "2020-02": (2020, 2), "2019-05-01": (2019, 5), "2019-05-02": (2019, 5), "1999": (1999, 1), " 2020-2 ": (2020, 2), "0000": (0, 1)}
        want = Counter()
        for date in newest.values():
            year, month = dates.get(date, (None, None))
            want.update([("by_year", year, None), ("by_month", None, month), ("by_year_month", year, month)])
        got = [tuple(r) for r in current.stored_reports(spark, store).collect()]
        assert sorted(got, key=str) == sorted([(*key, n) for key, n in want.items()], key=str)


def test_changes_are_new_or_differ_and_publishing_them_leaves_none(spark, odd_root, tmp_path):
    target = TopicSource("parquet", str(tmp_path / "topics"))
    changed = upkeep.publish_changes(spark, odd_root, target)
    catalog = Catalog(spark, odd_root)
    sent = current.identified_records(catalog.messages, "albums").collect()
    last = {}
    for row in sorted(sent, key=lambda r: (r["timestamp"], r["partition"], r["offset"])):
        last[row["id"]] = tuple(row[name] for name in ALBUM_FIELDS)
    want = {}
    for row in current_albums(catalog.albums).select(*ALBUM_FIELDS).collect():
        if row["id"] not in last or last[row["id"]] != tuple(row):
            want[row["id"]] = ("changed" if row["id"] in last else "new", tuple(row))
    decoded = changed.select("id", "change", F.from_json("value", schemas.ALBUM).alias("r")).select("id", "change", "r.*").collect()
    assert {"new", "changed"} <= {change for change, _ in want.values()}
    assert {r[0]: (r[1], tuple(r)[2:]) for r in decoded} == want
    published = catalog.messages.drop("key").unionByName(read_topic_batch(spark, target))
    assert changes.unpublished_albums(catalog.albums, published).isEmpty()


def test_as_of_takes_the_latest_lookup_not_after_the_event(spark):
    at = lambda hours: START + dt.timedelta(hours=hours)
    events = [(1, "a", at(0)), (2, "a", at(5)), (3, "a", at(5.5)), (4, "a", at(900)), (5, "b", at(3)), (6, None, at(3)), (7, "c", at(3)), (8, "a", at(5))]
    lookups = [("a", at(5), 50), ("a", at(5.2), None), ("a", at(30), 70), ("a", at(30.1), 71), ("b", at(3.01), 9), ("c", at(-2000), 4), (None, at(0), 1)]
    got = timeline.as_of(
        spark.createDataFrame(events, "n int, id string, time timestamp"), "time",
        spark.createDataFrame(lookups, "id string, fetched timestamp, popularity int"), "fetched", "id",
    )
    values = {r["n"]: r["found"] and (r["found"]["fetched"], r["found"]["popularity"]) for r in got.collect()}
    naive = lambda hours: at(hours).replace(tzinfo=None)
    local = {n: v and (v[0].astimezone(dt.timezone.utc).replace(tzinfo=None), v[1]) for n, v in values.items()}
    assert local == {1: None, 2: (naive(5), 50), 3: (naive(5.2), None), 4: (naive(30.1), 71), 5: None, 6: None, 7: (naive(-2000), 4), 8: (naive(5), 50)}


def test_history_gives_back_every_fetch(spark):
    records = "AABBBACCA"
    times = [0, 0.1, 0.2, 3, 3.1, 3.2, 50, 51, 52]
    rows = [("x", [record], START + hours * DAY) for record, hours in zip(records, times)] + [("y", None, START)]
    fetches = spark.createDataFrame(rows + rows[1:3], "id string, markets array<string>, fetched_at timestamp")
    versions = timeline.history(fetches, "id", "fetched_at").orderBy("id", "valid_from").collect()
    assert [(r["markets"], r["fetches"]) for r in versions] == [(["A"], 2), (["B"], 3), (["A"], 1), (["C"], 2), (["A"], 1), (None, 1)]
    assert [r["valid_to"] for r in versions[:-2]] == [r["valid_from"] for r in versions[1:-1]]
    assert versions[-2]["valid_to"] is None and versions[-1]["valid_to"] is None


def test_replay_starts_at_offsets_and_a_restart_goes_on(spark, tmp_path):
    rows = [(0, 1, -1), (0, 2, 1), (0, 3, -2), (1, 7, -3), (1, 8, -1)]
    later = [(0, 0, 5), (0, 4, -1), (1, 9, 2), (1, 10, -5), (2, 1, -1), (2, 2, 0)]
    source, store = TopicSource("parquet", str(tmp_path / "log")), Store("parquet", str(tmp_path / "store"))
    for part in (rows, later, []):
        if part:
            log_of(spark, [(p, o, START + n * DAY, f"{p}-{o}") for p, o, n in part]).coalesce(1).write.mode("append").parquet(str(tmp_path / "log"))
        drain(replay.replay_topic(spark, source, "tracks", START, store, "Replayed", str(tmp_path / "state"), str(tmp_path / "ck"), DRAIN))
    got = sorted((r["partition"], r["offset"]) for r in read_batches(spark, store, "Replayed").collect())
    assert got == [(0, 2), (0, 3), (0, 4), (1, 9), (1, 10), (2, 2)]


def test_features_reach_messages_sent_before_and_after_them(spark, tmp_path):
    def lookups(*rows):
        frame = spark.createDataFrame([(i, e, START + n * DAY) for i, e, n in rows], "id string, energy double, fetched_at timestamp")
        frame.coalesce(1).write.mode("append").parquet(str(tmp_path / "lookups"))

    def messages(*rows):
        log_of(spark, [(0, o, START + n * DAY, text) for o, n, text in rows]).coalesce(1).write.mode("append").parquet(str(tmp_path / "log"))

    def stored():
        found = features.read_features_stream(spark, str(tmp_path / "lookups"))
        source = TopicSource("parquet", str(tmp_path / "log"))
        drain(features.stream_track_features(spark, source, found, str(tmp_path / "store"), str(tmp_path / "ck"), DRAIN))
        return {r["offset"]: r["feature"] and r["feature"]["energy"] for r in features.featured_table(str(tmp_path / "store")).read(spark).collect()}

    messages((1, 0, '{"id":"a"}'), (2, 1, '{"id":"b"}'), (3, 1, "junk"))
    lookups(("a", 0.1, -1), ("z", 0.9, 0))
    assert stored() == {1: 0.1, 2: None, 3: None}
    messages((4, 2, '{"id":"z"}'), (5, 40, '{"id":"z"}'))
    lookups(("b", 0.2, 2), ("a", 0.3, 5), ("a", 0.4, 45))
    assert stored() == {1: 0.3, 2: 0.2, 3: None, 4: 0.9, 5: None}


def test_merging_after_a_change_of_shuffle_partitions_keeps_one_row_per_key(spark, tmp_path):
    store = Store("parquet", str(tmp_path / "store"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n, partitions in enumerate(("4", "6", "3")):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            rows = spark.range(20).select(F.col("id"), F.lit(n).alias("version"))
            merged = merge_by_key(spark, store, "table", rows, ["id"], ["version"], str(tmp_path / f"scratch-{n}"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert merged.count() == 20 and merged.where("version = 2").count() == 20
