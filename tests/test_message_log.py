"""The landed message log as a file and as a folder, and what counts as a message. All messages are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sonicat import schemas
from sonicat.functions.records import decode_albums, message_problem
from sonicat.operators.graph import weighted_pagerank
from sonicat.plans.reports import explicit_share_by_year
from sonicat.sources.topics import TopicSource, publish_topic, read_topic_batch

VALUES = [b'{"name":"a","release_date":"2020"}', b'{"name":"b"}]', b'{"name":"c"} junk', b'{"name":"\xff"}', b'{"name":"d"}}', b"[]", None]


def log(spark, values=VALUES, topic="albums"):
    start = dt.datetime(2025, 3, 1)
    rows = [(topic, 0, i, start + dt.timedelta(hours=100 * (len(values) - i)), None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.MESSAGE_LOG)


def test_only_one_json_object_is_a_message(spark):
    found = [r[0] for r in log(spark).orderBy("offset").select(message_problem(F.col("value"))).collect()]
    assert found == [None, "invalid_json", "invalid_json", "invalid_json", "invalid_json", "not_object", "empty"]
    names = [r[0] for r in decode_albums(log(spark), keep=("offset",)).orderBy("offset").select("record.name").collect()]
    assert names == ["a", None, None, None, None, None, None]


def test_publishing_again_continues_the_log(spark, tmp_path):
    target = TopicSource("parquet", f"{tmp_path}/log")
    for _ in range(2):
        publish_topic(log(spark).select("value"), target, "albums")
    found = read_topic_batch(spark, target, "albums")
    assert found.count() == found.select("partition", "offset").distinct().count() == 2 * len(VALUES)


def test_ranks_that_do_not_converge_are_an_error(spark, tmp_path):
    edges = spark.createDataFrame([("a", "b", 1), ("b", "c", 1)], "artist_a string, artist_b string, tracks int")
    with pytest.raises(RuntimeError):
        weighted_pagerank(edges, str(tmp_path), tol=1e-12, max_rounds=2)


def test_year_without_known_explicit_flags_has_no_share(spark, tmp_path, small_root):
    for name in ("albums", "tracks"):
        rows = spark.read.parquet(f"{small_root}/{name}.parquet")
        rows = rows.withColumn("explicit", F.lit(None).cast("boolean")) if name == "tracks" else rows
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    shares = explicit_share_by_year(spark, str(tmp_path)).select("share").collect()
    assert shares and all(r["share"] is None for r in shares)
