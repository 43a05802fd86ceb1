"""Release and feature reports.

Release counts group albums by the calendar reading of their date (a null
group collects unparseable and missing dates); feature reports group tracks
by the text reading, the first four characters of the album's date. All are
partial-then-final hash aggregations whose output is small.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonicat.functions.dates import release_calendar
from sonicat.schemas import REPORT_FEATURES

REPORT_TABLES = {
    "by_year": "NumberAlbumReleaseByYear",
    "by_month": "NumberAlbumReleaseByMonth",
    "by_year_month": "NumberAlbumReleaseByYearAndMonth",
}
REPORT_KEYS = {"by_year": ("year",), "by_month": ("month",), "by_year_month": ("year", "month")}


def sort_report(df: DataFrame, keys) -> DataFrame:
    """Sort ascending by ``keys``, nulls first."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def release_counts(albums: DataFrame, keys) -> DataFrame:
    """Album rows per parsed-date group ``keys`` (``year`` and/or ``month``)."""
    dated = release_calendar(albums.select("release_date"))
    return dated.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def releases_by_year(albums: DataFrame) -> DataFrame:
    return sort_report(release_counts(albums, ["year"]), ["year"])


def releases_by_month(albums: DataFrame) -> DataFrame:
    return sort_report(release_counts(albums, ["month"]), ["month"])


def releases_by_year_month(albums: DataFrame) -> DataFrame:
    return sort_report(release_counts(albums, ["year", "month"]), ["year", "month"])


def reports_from_counts(ym: DataFrame) -> dict[str, DataFrame]:
    """The three sorted release reports from the (year, month) counts.

    The yearly and monthly reports are sums over that small table, so the
    albums are scanned once when ``ym`` is kept between the three uses.
    """
    by_year = ym.groupBy("year").agg(F.sum("count").cast("bigint").alias("count"))
    by_month = ym.groupBy("month").agg(F.sum("count").cast("bigint").alias("count"))
    return {
        "by_year": sort_report(by_year, ["year"]),
        "by_month": sort_report(by_month, ["month"]),
        "by_year_month": sort_report(ym, ["year", "month"]),
    }


def release_reports(albums: DataFrame) -> dict[str, DataFrame]:
    """The three release reports of ``albums``."""
    return reports_from_counts(release_counts(albums, ["year", "month"]))


def union_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """The three reports as one table of (report, year, month, count)."""
    parts = []
    for name, df in reports.items():
        year = F.col("year") if "year" in df.columns else F.lit(None).cast("int")
        month = F.col("month") if "month" in df.columns else F.lit(None).cast("int")
        parts.append(df.select(F.lit(name).alias("report"), year.alias("year"), month.alias("month"), "count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dated_track_features(tracks: DataFrame) -> DataFrame:
    """Tracks with a release year, reduced to (release_year, feature)."""
    return tracks.where(F.col("release_year").isNotNull()).select("release_year", "feature")


def feature_means_by_year(tracks: DataFrame, features=REPORT_FEATURES) -> DataFrame:
    """Mean of each ``feature.<name>`` per release-year text, nulls skipped."""
    dated = dated_track_features(tracks)
    return dated.groupBy("release_year").agg(*[F.avg(f"feature.{f}").alias(f) for f in features])
