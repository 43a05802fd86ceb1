"""Invariants that hold on any catalog: reports sum to their input, lookups keep rows."""

import pytest
from pyspark.sql import functions as F

from sonicat.operators import catalog as cat
from sonicat.operators import reports as rep
from sonicat.plans import catalog as catalog_jobs
from sonicat.plans import reports as report_jobs


@pytest.mark.parametrize("which", ["small", "odd"])
def test_release_reports_each_sum_to_the_album_rows(spark, small_root, odd_root, which):
    root = small_root if which == "small" else odd_root
    albums = spark.read.parquet(f"{root}/albums.parquet")
    total = albums.count()
    for name, df in rep.release_reports(albums).items():
        assert df.agg(F.sum("count")).first()[0] == total, name
    stored = report_jobs.release_reports(spark, root)
    sums = {r.report: r.n for r in stored.groupBy("report").agg(F.sum("count").alias("n")).collect()}
    assert sums == {"by_year": total, "by_month": total, "by_year_month": total}


def test_release_reports_rerun_replaces(spark, small_root, tmp_path):
    from sonicat.plans.reports import write_release_reports
    from sonicat.sources.stores import Store

    albums = spark.read.parquet(f"{small_root}/albums.parquet")
    store = Store("parquet", str(tmp_path))
    first = sorted(repr(tuple(r)) for r in write_release_reports(albums, store).collect())
    second = sorted(repr(tuple(r)) for r in write_release_reports(albums, store).collect())
    assert first == second and len(first) > 0


@pytest.mark.parametrize("which", ["small", "odd"])
def test_lookups_keep_the_track_rows(spark, small_root, odd_root, which):
    root = small_root if which == "small" else odd_root
    tracks = cat.distinct_tracks(spark.read.parquet(f"{root}/tracks.parquet"))
    n = tracks.count()
    assert cat.attach_features(tracks, spark.read.parquet(f"{root}/audio_features.parquet")).count() == n
    assert cat.attach_popularity(tracks, spark.read.parquet(f"{root}/track_popularity.parquet")).count() == n
    assert cat.with_release_year(tracks, cat.current_albums(spark.read.parquet(f"{root}/albums.parquet"))).count() == n
    assert catalog_jobs.attach_popularity(spark, root).count() == n


def test_null_year_group_sorts_first(spark, odd_root):
    rows = report_jobs.releases_by_year(spark, odd_root).collect()
    assert rows[0].year is None
    years = [r.year for r in rows[1:]]
    assert years == sorted(years)
