"""Parse mixed-format date strings and write the backup format, ``yyyy-MM-dd HH:mm:ss``.

All arithmetic uses ``TIMESTAMP_NTZ`` values, so results do not depend on the session or system
time zone. Only strings with an explicit UTC offset are converted to the ``time_zone`` argument.
"""

from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

from rowferry.functions.sql_text import literal, without_codegen
from rowferry.functions.text import is_blank, matches_fully, whole

UTC = "UTC"
TEMPORAL_TYPES = (DateType, TimestampType, TimestampNTZType)

# English month and weekday abbreviations.
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")

_TIME_PATTERN = r"\d{2}:\d{2}:\d{2}"
_OFFSET_HOURS_PATTERN = r"[+-](?:[01]\d|2[0-3])"

# The documented date formats, each with an example.
DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"  # 2026-03-14
DATETIME_PATTERN = rf"{DATE_PATTERN} {_TIME_PATTERN}"  # 2026-03-14 08:05:00
ISO_LOCAL_PATTERN = (
    rf"{DATE_PATTERN}T{_TIME_PATTERN}(?:\.\d+)?"  # 2026-03-14T08:05:00.750
)
ISO_UTC_PATTERN = rf"{ISO_LOCAL_PATTERN}Z"  # 2026-03-14T08:05:00Z
ISO_OFFSET_PATTERN = (
    rf"{ISO_LOCAL_PATTERN}{_OFFSET_HOURS_PATTERN}:[0-5]\d"  # 2026-03-14T15:05:00+07:00
)
NUMERIC_DATE_PATTERN = r"(\d{1,2})[/-](\d{1,2})[/-](\d{4})((?: \d{1,2}:\d{2}(?::\d{2})?)?)"  # 3/14/2026 8:05
JAVASCRIPT_DATE_PATTERN = (  # Sat Mar 14 2026 15:05:00 GMT+0700 (Zone Name)
    rf"(?:{'|'.join(WEEKDAYS)}) (?:{'|'.join(MONTHS)}) \d{{2}} \d{{4}} {_TIME_PATTERN} "
    rf"GMT{_OFFSET_HOURS_PATTERN}[0-5]\d(?: \(.*\))?"
)
BACKUP_DATE_PATTERN = rf"{DATE_PATTERN}(?: {_TIME_PATTERN})?"

_NUMERIC_DATE_PREFIX_PATTERN = r"\A(\d{1,2})[/-](\d{1,2})[/-]\d{4}"


def format_backup_timestamp(
    value: str, data_type: DataType, time_zone: str = UTC
) -> str:
    """Convert a date or timestamp to the backup format, truncating fractional seconds."""
    if isinstance(data_type, DateType):
        return f"concat(CAST({value} AS STRING), ' 00:00:00')"
    if isinstance(data_type, TimestampType):
        since_epoch = f"make_dt_interval(0, 0, 0, unix_seconds({value}))"
        value = utc_to_zone(f"(TIMESTAMP_NTZ '1970-01-01' + {since_epoch})", time_zone)
    return f"substring_index(CAST({value} AS STRING), '.', 1)"


def parse_timestamp_ntz(text: str) -> str:
    """Parse a year-first string as ``TIMESTAMP_NTZ``; null if the date or time is invalid."""
    return f"try_cast({text} AS TIMESTAMP_NTZ)"


def utc_to_zone(utc_time: str, time_zone: str) -> str:
    """Convert a ``TIMESTAMP_NTZ`` from UTC to local time in ``time_zone``."""
    if time_zone == UTC:
        return utc_time
    return f"convert_timezone('UTC', {literal(time_zone)}, {utc_time})"


def offset_to_zone(local_time: str, offset: str, time_zone: str) -> str:
    """Convert a ``TIMESTAMP_NTZ`` from a UTC offset (``+hhmm`` or ``+hh:mm``) to ``time_zone``."""
    hours = f"CAST(substr({offset}, 1, 3) AS INT)"
    minutes = f"CAST(concat(substr({offset}, 1, 1), substr({offset}, -2)) AS INT)"
    return utc_to_zone(
        f"({local_time} - make_dt_interval(0, {hours}, {minutes}))", time_zone
    )


def month_number(abbreviation: str) -> str:
    """Map ``Jan`` through ``Dec`` to 1 through 12, and any other string to 0."""
    return f"find_in_set({abbreviation}, '{','.join(MONTHS)}')"


def format_timestamp_ntz(timestamp: str) -> str:
    """Convert a whole-second ``TIMESTAMP_NTZ`` to backup format; null outside years 0001-9999."""
    valid_pattern = whole(rf"(?!0000){DATETIME_PATTERN}")
    return (
        f"get(regexp_extract_all(CAST({timestamp} AS STRING), {valid_pattern}, 0), 0)"
    )


def parse_known_formats(text: str, time_zone: str = UTC) -> str:
    """Parse a string in a documented format as ``TIMESTAMP_NTZ``; null if unrecognized or invalid.

    Numeric dates are parsed month-first unless the first number is greater than 12.
    """
    iso_ts = parse_timestamp_ntz(f"substr({text}, 1, 19)")
    javascript_ts = parse_timestamp_ntz(
        f"concat(substr({text}, 12, 4), '-', {month_number(f'substr({text}, 5, 3)')}, '-', "
        f"substr({text}, 9, 2), substr({text}, 16, 9))"
    )
    starts_with_month = f"{text} RLIKE '^(?:0?[0-9]|1[0-2])[/-]'"
    numeric_ts = parse_timestamp_ntz(
        f"regexp_replace({text}, {whole(NUMERIC_DATE_PATTERN)}, "
        f"IF({starts_with_month}, '$3-$1-$2$4', '$3-$2-$1$4'))"
    )
    return f"""CASE
        WHEN {matches_fully(text, f"{BACKUP_DATE_PATTERN}|{ISO_LOCAL_PATTERN}")} THEN {iso_ts}
        WHEN {matches_fully(text, JAVASCRIPT_DATE_PATTERN)}
            THEN {offset_to_zone(javascript_ts, f"substr({text}, 29, 5)", time_zone)}
        WHEN {matches_fully(text, NUMERIC_DATE_PATTERN)} THEN {numeric_ts}
        WHEN {matches_fully(text, ISO_UTC_PATTERN)} THEN {utc_to_zone(iso_ts, time_zone)}
        WHEN {matches_fully(text, ISO_OFFSET_PATTERN)}
            THEN {offset_to_zone(iso_ts, f"substr({text}, -6)", time_zone)}
    END"""


def format_recognised_date(text: str, time_zone: str = UTC) -> str:
    """Convert a string in a documented format to the backup format; null for any other string.

    Strings that already match the backup format are not validated, so that zero dates pass through
    to the target, which applies its own validation.
    """
    return f"""CASE
        WHEN {matches_fully(text, DATETIME_PATTERN)} THEN {text}
        WHEN {matches_fully(text, DATE_PATTERN)} THEN concat({text}, ' 00:00:00')
        ELSE {format_timestamp_ntz(parse_known_formats(text, time_zone))}
    END"""


def normalize_date(text: str, time_zone: str = UTC) -> str:
    """Normalize a date string to the backup format; null if blank, unchanged if unrecognized."""
    fallback = f"IF({is_blank(text)}, NULL, {without_codegen(text)})"
    return f"IF({text} IS NULL, NULL, coalesce({format_recognised_date(text, time_zone)}, {fallback}))"


def date_form(text: str) -> str:
    """Classify a date string by format without validating it."""
    return f"""CASE
        WHEN {is_blank(text)} THEN 'blank'
        WHEN {matches_fully(text, DATETIME_PATTERN)} THEN 'datetime'
        WHEN {matches_fully(text, DATE_PATTERN)} THEN 'date'
        WHEN contains({text}, 'GMT') AND contains({text}, '(') THEN 'named_zone'
        WHEN contains({text}, 'T') OR contains({text}, 'Z') THEN 't_or_z'
        WHEN {text} RLIKE {literal(_NUMERIC_DATE_PREFIX_PATTERN)} THEN 'numeric'
        ELSE 'other'
    END"""


def is_day_month_ambiguous(text: str) -> str:
    """Check whether day-first and month-first parsing give two different valid dates."""
    first, second = (
        f"try_cast(regexp_extract({text}, {literal(_NUMERIC_DATE_PREFIX_PATTERN)}, {group}) AS INT)"
        for group in (1, 2)
    )
    both_are_months = (
        f"least({first}, {second}) >= 1 AND greatest({first}, {second}) <= 12"
    )
    return f"coalesce({first} <> {second} AND {both_are_months}, false)"
