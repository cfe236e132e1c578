"""Parse free-text dates in English and Vietnamese."""

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    date_from_unix_date,
    date_sub,
    lit,
    lower,
    map_from_arrays,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    replace,
    split_part,
    to_date,
    trim,
    try_element_at,
    unix_date,
    when,
)

from weatherframe.functions import clock, dates
from weatherframe.operators.frames import with_column_evaluated_once
from weatherframe.operators.requests import normalize_dates

# Relative day expressions, mapped to their offset in days from the request date.
_RELATIVE_DAY_OFFSETS = {
    "day before yesterday": -2,
    "hôm kia": -2,
    "yesterday": -1,
    "hôm qua": -1,
    "today": 0,
    "tonight": 0,
    "now": 0,
    "hôm nay": 0,
    "tomorrow": 1,
    "mai": 1,
    "day after tomorrow": 2,
    "kia": 2,
}

# Vietnamese weekday patterns, and the accented characters in all supported Vietnamese words.
_VIETNAMESE_WEEKDAYS = {
    "monday": "thứ (?:hai|2)",
    "tuesday": "thứ (?:ba|3)",
    "wednesday": "thứ (?:tư|4)",
    "thursday": "thứ (?:năm|5)",
    "friday": "thứ (?:sáu|6)",
    "saturday": "thứ (?:bảy|7)",
    "sunday": "chủ nhật",
}
_ACCENTED_CHARS = "àáảăậầôớủưứữ"

_WEEKDAY_PATTERN = (
    "(?:mon(?:day)?|tue(?:s|sday)?|wed(?:nesday)?|thu(?:r|rs|rsday)?|fri(?:day)?|sat(?:urday)?"
    "|sun(?:day)?)"
)
_MONTH_NAME_PATTERN = "|".join(
    [*dates.MONTH_NAMES, "sept", *(name[:3] for name in dates.MONTH_NAMES)]
)

# Common time zone abbreviations, and the area prefixes of IANA zone names.
_ZONE_ABBREVIATIONS = """
    acdt acst adt aedt aest akdt akst art ast awst brt bst cat cdt cest cet clt cot cst ct eat edt
    eest eet est et gmt gst hdt hkt hst ict idt irst ist jst kst mdt mmt msk mst mt myt ndt npt nst
    nzdt nzst pdt pet pht pkt pst pt sast sgt sst trt ut utc wat west wet wib wit wita
"""
_ZONE_AREAS = """
    africa america antarctica arctic asia atlantic australia brazil canada chile etc europe indian
    mexico pacific us
"""
_NAMED_ZONE_PATTERN = (
    rf"(?:(?:{'|'.join(_ZONE_AREAS.split())})(?:/[a-z][a-z0-9_+-]*+)++"
    rf"|(?:{'|'.join(_ZONE_ABBREVIATIONS.split())}|z)(?!\p{{L}}))"
)
_UTC_OFFSET_PATTERN = r" ?(?:[+-][0-9]{1,2}(?::?[0-9]{2})?)?"

# Patterns irrelevant to the date, replaced with spaces in this order in the lowercased text.
_NOISE_PATTERNS = (
    r"\([^()]*\)|\[[^\[\]]*\]",
    r"(?<!\p{L})" + _NAMED_ZONE_PATTERN + _UTC_OFFSET_PATTERN,
    r"(?:(?<=[0-9 ])t|\b)[0-9]{1,2}:[0-9]{2}(?::[0-9]{2}(?:[.,][0-9]+)?)? *+(?:[ap]\.?m\b\.?)?"
    + _UTC_OFFSET_PATTERN,
    r"(?<=[0-9]{8})t[0-9]{4,6}" + _UTC_OFFSET_PATTERN,
    r"\b[0-9]{1,2} ?(?:[ap]m|h(?:[0-9]{2})?)\b" + _UTC_OFFSET_PATTERN,
    r"\+[0-9]{2}:?[0-9]{2}\b|-(?:0[0-9]|1[0-2])(?:00|30|45)\b",
    r"(?<=[0-9])(?:st|nd|rd|th)\b",
    r"ngày|tháng|năm|\b(?:the|of|on|at)\b",
    r"(?<=[0-9])(?=\p{L})|(?<=\p{L})(?=[0-9])",
    r"[^\p{L}\p{N}]+",
)

# Date parts: day, month number, month name, four-digit year and two-digit year.
_DATE_PART_PATTERNS = {
    "D": "[0-9]{1,2}",
    "M": "(?:0?[1-9]|1[0-2])",
    "N": f"(?:{_MONTH_NAME_PATTERN})",
    "Y": "(?!0000)[0-9]{4}",
    "y": "[0-9]{2}",
}

# Formats in priority order; day-first takes precedence over month-first for ambiguous dates.
_COMPLETE_FORMATS = (
    "YMD",
    "DMY",
    "MDY",
    "DNY",
    "NDY",
    "YND",
    "DMy",
    "MDy",
    "DNy",
    "NDy",
)
_PARTIAL_FORMATS = ("DM", "MD", "DN", "ND", "MY", "NY", "YM", "YN", "N", "Y")


def _compose_accents(text: Column) -> Column:
    """Replace decomposed (NFD) Vietnamese characters with their precomposed forms."""
    nfd_to_composed = {
        unicodedata.normalize("NFD", char): char for char in _ACCENTED_CHARS
    }
    for decomposed in sorted(nfd_to_composed, key=len, reverse=True):
        text = replace(text, lit(decomposed), lit(nfd_to_composed[decomposed]))
    return text


def _normalize_date_text(text: Column) -> Column:
    """Reduce the text to its date-related tokens, lowercased and separated by single spaces."""
    normalized = regexp_replace(_compose_accents(lower(text)), r"\s+", " ")
    for english_name, pattern in _VIETNAMESE_WEEKDAYS.items():
        normalized = regexp_replace(
            normalized, pattern + r"(?![\p{L}0-9])", english_name
        )
    for pattern in _NOISE_PATTERNS:
        normalized = regexp_replace(normalized, pattern, " ")
    return regexp_replace(
        trim(normalized), r"\b([0-9]{4})([0-9]{2})([0-9]{2})\b", "$1 $2 $3"
    )


def _parse_relative_date(text: Column, today: Column) -> Column:
    """Parse dates such as "tomorrow", "in 3 days", "2 weeks ago", "friday" or "last monday"."""
    offset_map = map_from_arrays(
        lit(list(_RELATIVE_DAY_OFFSETS)), lit(list(_RELATIVE_DAY_OFFSETS.values()))
    )
    count = regexp_substr(text, lit("[0-9]+")).try_cast("int").cast("long")
    days = count * when(text.rlike("week|tuần"), 7).otherwise(1)
    offset = (
        when(text.rlike(r"\A(?:in [0-9]+ (?:day|week)s?|[0-9]+ (?:tuần )?nữa)\z"), days)
        .when(text.rlike(r"\A[0-9]+ (?:(?:day|week)s? ago|(?:tuần )?trước)\z"), -days)
        .otherwise(try_element_at(offset_map, text))
    )
    epoch_day = unix_date(today) + offset
    is_in_range = (epoch_day * clock.SECONDS_PER_DAY).between(
        clock.MIN_EPOCH_SECONDS, clock.MAX_EPOCH_SECONDS
    )
    offset_date = when(is_in_range, date_from_unix_date(epoch_day.try_cast("int")))
    weekday = regexp_extract(
        text, rf"\A(?:this |next |last )?({_WEEKDAY_PATTERN})\z", 1
    ).substr(1, 3)
    lookback_days = (
        when(text.startswith("next"), 0).when(text.startswith("last"), 8).otherwise(1)
    )
    matched_weekday = when(weekday != "", weekday)
    return coalesce(
        offset_date,
        call_function("next_day", date_sub(today, lookback_days), matched_weekday),
    )


def _parse_date_with_format(text: Column, date_format: str, today: Column) -> Column:
    """Parse the text with one format, returning null on a mismatch or an invalid date."""
    pattern = (
        r"\A" + " ".join(_DATE_PART_PATTERNS[part] for part in date_format) + r"\z"
    )
    date_parts = {
        part: split_part(text, lit(" "), lit(position))
        for position, part in enumerate(date_format, 1)
    }
    year = date_parts.get("Y", F.year(today).cast("string"))
    month = date_parts.get("M", lit("1"))
    if "y" in date_parts:
        year = concat(lit("20"), date_parts["y"])
    if "N" in date_parts:
        month = dates.parse_month_name(date_parts["N"]).cast("string")
    iso_date = concat_ws("-", year, month, date_parts.get("D", lit("1")))
    return when(text.rlike(pattern), iso_date.try_cast("date"))


def read_free_text_dates(requests: DataFrame) -> DataFrame:
    """Parse ``date_input`` into ``target_date`` and classify its format as ``wording``.

    * ``standard``: a format that the service itself accepts, interpreted the same way.
    * ``worded``: a complete date mixed with weekday names, ordinals, times or time zones.
    * ``partial``: the year defaults to that of ``received_at``; the day and month default to 1.
    * ``relative``: an offset from the date of ``received_at``; a bare weekday resolves to its next
      occurrence on or after that date.

    A weekday, time or time zone next to a date never changes it. Both columns are null if the text
    is not a valid date in the years 0001 to 9999.
    """
    today = to_date("received_at")
    with_standard_date = normalize_dates(requests, "standard")
    unparsed_text = when(col("standard").isNull(), col("date_input"))
    parsed = with_column_evaluated_once(
        with_standard_date, "_words", _normalize_date_text(unparsed_text)
    )
    date_parts = trim(regexp_replace("_words", rf"\b{_WEEKDAY_PATTERN}\b ?", ""))
    parsed = with_column_evaluated_once(parsed, "_parts", date_parts)
    for name, formats in (("worded", _COMPLETE_FORMATS), ("partial", _PARTIAL_FORMATS)):
        candidates = (
            _parse_date_with_format(col("_parts"), date_format, today)
            for date_format in formats
        )
        parsed = with_column_evaluated_once(parsed, name, coalesce(*candidates))
    parsed = parsed.withColumn("relative", _parse_relative_date(col("_words"), today))

    categories = ("standard", "worded", "partial", "relative")
    wording = coalesce(
        *(when(col(category).isNotNull(), category) for category in categories)
    )
    return parsed.select(
        *requests.columns,
        coalesce(*categories).alias("target_date"),
        wording.alias("wording"),
    )
