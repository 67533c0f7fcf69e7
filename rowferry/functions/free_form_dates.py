"""Fallback parser for date strings that match none of the documented formats.

The input is normalized and split into date, time and time zone components, which are parsed
separately. Parsing ignores case and surrounding whitespace, and accepts:

* an optional weekday, which is not validated;
* ``14 Mar 2026``, ``14th March 2026``, ``14-Mar-26``, ``March 14, 2026``, ``2026/3/14``,
  ``2026.03.14``, ``20260314``, ``3/14/26`` and ``14.03.2026``;
* an optional time such as ``8:05``, ``08:05:00.750`` or ``8:05 PM``;
* an optional time zone after the time: an offset, a name from ``ZONE_OFFSETS``, or ``GMT+7``.

Nothing is inferred: a string with no day (``2026``), an invalid day or an unknown time zone name
parses to null.
"""

from collections.abc import Mapping, Sequence

from rowferry.functions.dates import (
    UTC,
    month_number,
    offset_to_zone,
    parse_timestamp_ntz,
)
from rowferry.functions.sql_text import let, literal
from rowferry.functions.text import TRIM_CHAR_CLASS, matches_fully, whole

# RFC 5322 time zone names, followed by the three Indonesian time zones.
ZONE_OFFSETS = {
    "Z": "+0000",
    "UT": "+0000",
    "UTC": "+0000",
    "GMT": "+0000",
    "EDT": "-0400",
    "EST": "-0500",
    "CDT": "-0500",
    "CST": "-0600",
    "MDT": "-0600",
    "MST": "-0700",
    "PDT": "-0700",
    "PST": "-0800",
    "WIB": "+0700",
    "WITA": "+0800",
    "WIT": "+0900",
}

# Two-digit years below the pivot map to the 2000s and the rest to the 1900s, as in RFC 5322.
CENTURY_PIVOT = 50

_MONTH_PATTERN = (
    "(?=(?<month>[A-Z]{3}))(?:JAN(?:UARY)?|FEB(?:RUARY)?|MAR(?:CH)?|APR(?:IL)?|MAY|JUNE?|JULY?"
    r"|AUG(?:UST)?|SEP(?:T|TEMBER)?|OCT(?:OBER)?|NOV(?:EMBER)?|DEC(?:EMBER)?)\.?"
)
_WEEKDAY_PATTERN = (
    r"(?:MON|TUES?|WED(?:NES)?|THU(?:RS?)?|FRI|SAT(?:UR)?|SUN)(?:DAY)?\.?"
)
_DAY_PATTERN = r"(?<day>\d{1,2})(?:ST|ND|RD|TH)?"
_YEAR_PATTERN = r"(?<year>\d{4}|\d{2})"

# Date patterns in order of precedence.
_DATE_PATTERNS = (
    rf"{_DAY_PATTERN}[ -]{_MONTH_PATTERN}[ -]{_YEAR_PATTERN}",
    rf"{_MONTH_PATTERN}[ -]{_DAY_PATTERN}[ -]{_YEAR_PATTERN}",
    rf"(?<year>\d{{4}})[/.-](?<month>\d{{1,2}})[/.-]{_DAY_PATTERN}",
    r"(?<year>\d{4})(?<month>\d{2})(?<day>\d{2})",
    rf"(?<month>0?\d|1[0-2])[/-]{_DAY_PATTERN}[/-]{_YEAR_PATTERN}",
    rf"{_DAY_PATTERN}[/.-](?<month>\d{{1,2}})[/.-]{_YEAR_PATTERN}",
)

_OFFSET_PATTERN = r"(?:GMT|UTC)?([+-])([01]?\d|2[0-3])(?::?([0-5]\d))?"
_DATETIME_PARTS_PATTERN = (
    rf"(?:{_WEEKDAY_PATTERN} )?([A-Z0-9 ./-]{{6,24}}?)"
    rf"(?:[ T](\d{{1,2}})(:\d{{2}})(?:(:\d{{2}})(?:\.\d+)?)?(?: ?([AP])M)?"
    rf"(?: ?(?:{_OFFSET_PATTERN}|({'|'.join(ZONE_OFFSETS)}))(?: \(.*\))?)?)?"
)
_PART_NAMES = (
    "calendar",
    "hour",
    "minute",
    "second",
    "half_day",
    "offset_sign",
    "offset_hours",
    "offset_minutes",
    "zone_name",
)


def parse_free_form_timestamp(text: str, time_zone: str = UTC) -> str:
    """Parse a free-form date string as ``TIMESTAMP_NTZ``; null if it cannot be parsed."""
    normalized = (
        f"upper(trim(regexp_replace({text}, {literal(f'[,{TRIM_CHAR_CLASS}]+')}, ' ')))"
    )
    groups = [f"${group}" for group in range(1, len(_PART_NAMES) + 1)]
    parts_array = let(
        "_tidy", normalized, _extract_groups("_tidy", [_DATETIME_PARTS_PATTERN], groups)
    )
    parts = {name: f"_parts[{index}]" for index, name in enumerate(_PART_NAMES)}

    hour = _to_24_hour(parts["hour"], parts["half_day"])
    time = f"IF({parts['hour']} = '', '', concat(' ', {hour}, {parts['minute']}, {parts['second']}))"
    local_time = parse_timestamp_ntz(
        f"concat({_to_year_first_date(parts['calendar'])}, {time})"
    )
    converted = (
        f"IF(_offset IS NULL, _time, {offset_to_zone('_time', '_offset', time_zone)})"
    )
    return let(
        "_parts",
        parts_array,
        let("_time", local_time, let("_offset", _offset(parts), converted)),
    )


def _extract_groups(text: str, patterns: Sequence[str], groups: Sequence[str]) -> str:
    """Extract the given groups of the first matching pattern as an array; null if none matches."""
    replacement = literal("|".join(groups))
    cases = (
        f"WHEN {matches_fully(text, pattern)} THEN regexp_replace({text}, {whole(pattern)}, {replacement})"
        for pattern in patterns
    )
    return f"split(CASE {' '.join(cases)} END, '[|]')"


def _to_year_first_date(date_text: str) -> str:
    """Reformat the date component as ``yyyy-M-d``."""
    year = f"lpad(_date[0], 4, IF(_date[0] < '{CENTURY_PIVOT}', '20', '19'))"
    month = f"IF(length(_date[1]) = 3, string({month_number('initcap(_date[1])')}), _date[1])"
    date_parts = _extract_groups(
        date_text, _DATE_PATTERNS, ["${year}", "${month}", "${day}"]
    )
    return let("_date", date_parts, f"concat({year}, '-', {month}, '-', _date[2])")


def _offset(parts: Mapping[str, str]) -> str:
    """Return the UTC offset as ``+hhmm``, or null if the input has no time zone."""
    zones = ", ".join(f"'{name}', '{offset}'" for name, offset in ZONE_OFFSETS.items())
    zone_offset = f"try_element_at(map({zones}), {parts['zone_name']})"
    hhmm = f"lpad({parts['offset_hours']}, 2, '0'), lpad({parts['offset_minutes']}, 2, '0')"
    return f"IF({parts['offset_sign']} = '', {zone_offset}, concat({parts['offset_sign']}, {hhmm}))"


def _to_24_hour(hour: str, am_pm: str) -> str:
    """Convert an hour to 24-hour format; null for invalid values such as ``13 PM``."""
    hour_int = f"CAST({hour} AS INT)"
    return f"""CASE
        WHEN {am_pm} = '' THEN {hour_int}
        WHEN {hour_int} >= 1 AND {hour_int} <= 12 THEN {hour_int} % 12 + IF({am_pm} = 'P', 12, 0)
    END"""
