"""Parse match dates and season labels. Malformed input returns null or false instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def valid_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null if it is invalid."""
    return F.when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def _extract_number(text: Column, pattern: str) -> Column:
    return F.regexp_extract(text, pattern, 1).try_cast("bigint")


def season_start_year(season: Column) -> Column:
    """Extract the start year from a season label, or return null if it does not start with four digits."""
    return _extract_number(season, r"\A([0-9]{4})")


def season_sort_year(season: Column) -> Column:
    """Return a chronological sort key from up to four leading digits of the season, or 0 if there are none."""
    return F.coalesce(_extract_number(season, r"\A([0-9]{1,4})"), F.lit(0))


def season_covers_year(season: Column, year: Column) -> Column:
    """Check whether a season such as `2004` or `1999/00` starts or ends in the given calendar year."""
    start_year = _extract_number(season, r"\A([0-9]{4})(?:/[0-9]{2})?\z")
    end_year_suffix = _extract_number(season, r"\A[0-9]{4}/([0-9]{2})\z")
    end_year = start_year + F.pmod(end_year_suffix - start_year, F.lit(100))
    return F.coalesce((year == start_year) | (year == end_year), F.lit(False))
