"""Normalizing and parsing user-entered dates and hours, and building lookup keys from them."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    lpad,
    regexp_extract,
    regexp_replace,
    replace,
    split_part,
    trim,
    when,
)

MONTH_NAMES = tuple(
    "january february march april may june july august september october november december".split()
)

_YEAR_PATTERN = "(?!0000)(?<year>[0-9]{4})"
_MONTH_PATTERN = "(?<month>0?[1-9]|1[0-2])"
_DAY_PATTERN = "(?<day>0?[1-9]|[12][0-9]|3[01])"
_ISO_DATE_PATTERN = f"{_YEAR_PATTERN}-{_MONTH_PATTERN}-{_DAY_PATTERN}"


def _parse_date_pattern(text: Column, pattern: str, century: str = "") -> Column:
    """Parse a string that fully matches the pattern and is a valid date; otherwise return null."""
    anchored_pattern = rf"\A{pattern}\z"
    reordered = regexp_replace(
        text, anchored_pattern, century + "${year}-${month}-${day}"
    )
    iso_text = text if pattern == _ISO_DATE_PATTERN else reordered
    return when(text.rlike(anchored_pattern), iso_text.try_cast("date"))


def parse_month_name(name: Column) -> Column:
    """Map an English month name to 1-12 by its first three letters; return 0 if none matches."""
    return array_position(
        lit([month[:3] for month in MONTH_NAMES]), lower(name.substr(1, 3))
    )


def _parse_named_month_date(text: Column) -> Column:
    month_pattern = "|".join(f"{month}|{month[:3]}" for month in MONTH_NAMES)
    day, month_name, year = (
        split_part(text, lit(" "), lit(part)) for part in (1, 2, 3)
    )
    iso_text = concat_ws("-", year, parse_month_name(month_name).cast("string"), day)
    return when(
        text.rlike(rf"(?i)\A{_DAY_PATTERN} (?:{month_pattern}) {_YEAR_PATTERN}\z"),
        iso_text.try_cast("date"),
    )


def normalize_date_text(text: Column) -> Column:
    """Trim spaces, remove any trailing time and normalize separators to hyphens."""
    trimmed = trim(text)
    date_part = regexp_replace(trimmed, r"(?s)[ T][0-9]{1,2}:.*", "")
    normalized = when(text.contains(":"), date_part).otherwise(trimmed)
    for separator in "/.":
        normalized = replace(normalized, lit(separator), lit("-"))
    return normalized


def parse_date(normalized: Column, year_day_month: bool = False) -> Column:
    """Parse the output of :func:`normalize_date_text` as a date, or return null if invalid.

    Day-first formats take precedence, and year-first strings are parsed as ISO. With
    ``year_day_month``, year-day-month is tried before ISO, so ``2026-04-05`` is 4 May.
    """
    preferred = (
        [
            _parse_date_pattern(
                normalized, f"{_YEAR_PATTERN}-{_DAY_PATTERN}-{_MONTH_PATTERN}"
            )
        ]
        if year_day_month
        else []
    )
    return coalesce(
        *preferred,
        _parse_date_pattern(normalized, _ISO_DATE_PATTERN),
        _parse_date_pattern(
            normalized, f"{_DAY_PATTERN}-{_MONTH_PATTERN}-{_YEAR_PATTERN}"
        ),
        _parse_date_pattern(
            normalized, f"{_MONTH_PATTERN}-{_DAY_PATTERN}-{_YEAR_PATTERN}"
        ),
        _parse_date_pattern(
            normalized, _YEAR_PATTERN + "(?<month>[0-9]{2})(?<day>[0-9]{2})"
        ),
        _parse_named_month_date(normalized),
        _parse_date_pattern(
            normalized,
            f"{_DAY_PATTERN}-{_MONTH_PATTERN}-" + "(?<year>[0-9]{2})",
            century="20",
        ),
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, or return null if invalid."""
    return when(
        text.rlike(rf"\A{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}\z"), text.try_cast("date")
    )


def extract_first_number(text: Column) -> Column:
    """Extract the first run of ASCII digits without leading zeros, or an empty string if none."""
    return regexp_extract(text, "0*([0-9]+)", 1)


def parse_hour_of_day(digits: Column) -> Column:
    """Parse :func:`extract_first_number` output of any length as an hour (0-23), or return null."""
    hour = when(length(digits).between(1, 2), digits.try_cast("int"))
    return when(hour <= 23, hour)


def format_hour_key(day: Column, hour: Column) -> Column:
    """Build the ``yyyy-MM-dd HH:00:00`` prediction lookup key, or null if either input is null."""
    padded_hour = lpad(hour.cast("string"), 2, "0")
    return concat(day.cast("string"), lit(" "), padded_hour, lit(":00:00"))


def parse_hour_key(text: Column) -> Column:
    """Parse a :func:`format_hour_key` string as a timestamp; return null for any other format."""
    key_pattern = (
        rf"\A{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}} (?:[01][0-9]|2[0-3]):00:00\z"
    )
    return when(text.rlike(key_pattern), text.try_cast("timestamp_ntz"))
