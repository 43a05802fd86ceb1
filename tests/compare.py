"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("artists", "albums", "artist_albums", "tracks", "audio_features", "track_popularity", "listing_pages", "messages")


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def norm(v, digits=9):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    return v


def spark_rows(df, digits=9):
    return [tuple(norm(x, digits) for x in r) for r in df.collect()]


def duck_rows(con, sql, digits=9):
    return [tuple(norm(x, digits) for x in r) for r in con.execute(sql).fetchall()]


def _coarse(v):
    if isinstance(v, float):
        return ("f", round(v, 5))
    if isinstance(v, tuple):
        return ("t", tuple(_coarse(x) for x in v))
    return ("v", repr(v))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got, want, label=""):
    """Same multiset of rows, floats compared with a relative tolerance."""
    if Counter(got) == Counter(want):
        return
    g = sorted(got, key=_coarse)
    w = sorted(want, key=_coarse)
    bad = [(x, y) for x, y in zip(g, w) if not _close(x, y)]
    if len(g) != len(w) or bad:
        missing = list((Counter(want) - Counter(got)).elements())[:5]
        extra = list((Counter(got) - Counter(want)).elements())[:5]
        raise AssertionError(f"{label}: {len(got)} rows vs {len(want)} expected; missing {missing}; extra {extra}")
