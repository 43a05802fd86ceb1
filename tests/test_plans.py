"""Plan checks: pruned scans, no Cartesian products, no row-at-a-time Python."""

import contextlib
import io

import pytest

from sonicat.plans import approx, catalog, graph, listings, messages, reports
from sonicat.plans.enrich import enriched_track_feed


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


JOBS = {
    "releases_by_year": reports.releases_by_year,
    "release_calendar": reports.release_calendar,
    "feature_means_by_year": reports.feature_means_by_year,
    "market_coverage": reports.market_coverage,
    "artist_catalog_summary": reports.artist_catalog_summary,
    "albums_of_artists": catalog.albums_of_artists,
    "tracks_of_albums": catalog.tracks_of_albums,
    "slice_track_counts": catalog.slice_track_counts,
    "top_tracks_per_artist": catalog.top_tracks_per_artist,
    "genre_popularity": catalog.genre_popularity,
    "late_messages": messages.late_messages,
    "dedupe_messages": messages.dedupe_messages,
    "reconcile_tracks": messages.reconcile_tracks,
    "listing_completeness": listings.listing_completeness,
    "artist_collaborations": graph.artist_collaborations,
    "approx_artists_per_market": approx.approx_artists_per_market,
    "enrich_catalog": enriched_track_feed,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_cartesian_products_or_python_rows(spark, mid_root, name):
    plan = plan_text(JOBS[name](spark, mid_root))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan, f"{name} plan has {bad}"


def test_release_counts_read_one_column(spark, mid_root):
    plan = plan_text(reports.releases_by_year(spark, mid_root))
    assert "ReadSchema: struct<release_date:string>" in plan
    assert "partial_count" in plan


def test_per_artist_top_k_is_limited_before_the_shuffle(spark, mid_root):
    plan = plan_text(catalog.top_tracks_per_artist(spark, mid_root))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_latest_fetch_is_limited_before_the_shuffle(spark, mid_root):
    from sonicat.operators.catalog import current_albums

    plan = plan_text(current_albums(spark.read.parquet(f"{mid_root}/albums.parquet")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_genre_filter_prunes_artist_columns(spark, mid_root):
    plan = plan_text(catalog.artists_by_genre(spark, mid_root))
    assert "ReadSchema: struct<id:string,name:string,genres:array<string>,popularity:int>" in plan


def test_slice_is_cut_before_tables_are_shuffled(spark, mid_root):
    lines = plan_text(enriched_track_feed(spark, mid_root)).split("\n\n")[0].splitlines()
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    reads = [k for k, line in enumerate(lines) if "Scan parquet" in line]
    assert len(reads) >= 6
    for k in reads:
        # The first join or shuffle above a table read: the cut to the slice's ids, or the sending of those ids.
        at, above = depth(lines[k]), []
        for line in reversed(lines[:k]):
            if depth(line) < at:
                at = depth(line)
                above.append(line)
        first = next((line for line in above if "Join" in line or "Exchange" in line), "")
        assert "Join" in first or "BroadcastExchange" in first, "\n".join(lines)
