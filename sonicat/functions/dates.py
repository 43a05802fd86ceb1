"""Release-date functions.

Albums carry partial dates: a year, a year and month, or a full day. Two
readings exist and are kept apart on purpose:

* the calendar reading (``parse_release_date``) validates the text and
  yields a real date, a missing month or day meaning 1, so year-only albums
  count as January;
* the text reading (``release_year_text``) is the first four characters of
  the raw text, unvalidated, as the track feed has always published it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Y, Y-M or Y-M-D with a four-digit year and one- or two-digit month and day.
DATE_SHAPE = r"^\d{4}(-\d{1,2}(-\d{1,2})?)?$"


def strip_blanks(col: Column) -> Column:
    """Remove surrounding white space (Unicode aware)."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def parse_release_date(col) -> Column:
    """Parse a partial release date into a date, null when not a real date.

    The shape is checked first; the cast then fills a missing month or day
    with 1 and rejects impossible days such as February 30.
    """
    text = strip_blanks(F.col(col) if isinstance(col, str) else col)
    return F.when(text.rlike(DATE_SHAPE), text.try_cast("date"))


def release_year_text(col) -> Column:
    """First four characters of the release-date text, unvalidated."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring(c, 1, 4)


def release_calendar(albums: DataFrame, date_col: str = "release_date") -> DataFrame:
    """Add ``release_day``, ``year`` and ``month`` parsed from ``date_col``."""
    day = parse_release_date(date_col)
    return (
        albums.withColumn("release_day", day)
        .withColumn("year", F.year("release_day"))
        .withColumn("month", F.month("release_day"))
    )
