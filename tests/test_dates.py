"""Tests for parsing and formatting date strings."""

from datetime import datetime, timedelta, timezone

import pytest
from hypothesis import given, strategies
from hypothesis import settings as examples

from rowferry.operators import cleaning, profile
from tests.support import to_multiset, create_df, settings

JAVASCRIPT_DATE = "Sat Mar 14 2026 15:05:00 GMT+0700"

# Each case holds the raw value, the expected UTC value and, if different, the Asia/Jakarta value.
CLEANING_CASES = [
    (None, None),
    ("", None),
    (" \t\u00a0\u3000", None),
    ("2026-03-14 08:05:00", "2026-03-14 08:05:00"),
    ("2026-03-14", "2026-03-14 00:00:00"),
    ("0000-00-00", "0000-00-00 00:00:00"),
    (JAVASCRIPT_DATE, "2026-03-14 08:05:00", "2026-03-14 15:05:00"),
    (
        f"{JAVASCRIPT_DATE} (Any (zone)\nname)",
        "2026-03-14 08:05:00",
        "2026-03-14 15:05:00",
    ),
    ("Mon Dec 31 2025 23:45:00 GMT-0030", "2026-01-01 00:15:00", "2026-01-01 07:15:00"),
    ("2026-03-14T08:05:59.9999999Z", "2026-03-14 08:05:59", "2026-03-14 15:05:59"),
    ("2026-03-14T08:05:00+05:30", "2026-03-14 02:35:00", "2026-03-14 09:35:00"),
    ("2026-03-08T02:30:00.750", "2026-03-08 02:30:00"),
    ("03/14/2026", "2026-03-14 00:00:00"),
    ("03-04-2026", "2026-03-04 00:00:00"),
    ("14-03-2026", "2026-03-14 00:00:00"),
    ("3/4-2026 8:05", "2026-03-04 08:05:00"),
    ("29/2/2024 23:59:59", "2024-02-29 23:59:59"),
]

UNCHANGED_VALUES = [
    "n/a",
    " 2026-03-14",
    "2026-03-14\n",
    "２０２６-03-14",
    "2026-04-31T08:00:00Z",
    "2026-03-14T24:00:00",
    "2026-03-14T08:05:00+25:00",
    "0001-01-01T00:00:00+09:00",
    "Sat Feb 30 2026 15:05:00 GMT+0700",
    "02/30/2026",
    "13/13/2026",
    "3/14/2026 25:00",
    "3/14/26",
    "20260314",
]

FALLBACK_PARSING_CASES = {
    "Sat, 14 Mar 2026 08:00:00 GMT": "2026-03-14 08:00:00",
    "14 Mar 2026 08:00 -0330 (Any Name)": "2026-03-14 11:30:00",
    "sat, 14 mar 26 20:00:00 est": "2026-03-15 01:00:00",
    "Saturday, March 14th, 2026 12:05 AM": "2026-03-14 00:05:00",
    "March 4 2026 3:05pm WIB": "2026-03-04 08:05:00",
    "2026-03-14 08:05:00.750 UTC+7": "2026-03-14 01:05:00",
    "2026-03-14T08:05Z": "2026-03-14 08:05:00",
    " 2026-03-14\n": "2026-03-14 00:00:00",
    "1 Sept. 2026": "2026-09-01 00:00:00",
    "14-Mar-75": "1975-03-14 00:00:00",
    "20260314": "2026-03-14 00:00:00",
    "2026/3/14": "2026-03-14 00:00:00",
    "3/4/26": "2026-03-04 00:00:00",
    "14/3/26": "2026-03-14 00:00:00",
    "04.03.2026": "2026-03-04 00:00:00",
}

UNPARSEABLE_VALUES = [
    "TBD",
    "2026",
    "Mar 2026",
    "0000-00-00",
    "31 Apr 2026",
    "14 Marsh 2026",
    "14 Mar 2026 13:00 PM",
    "14 Mar 2026 08:00 XYZ",
    "2026-03-14 25:00:00",
]


def texts(spark, values):
    return create_df(spark, "raw string", [(value,) for value in values])


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York"])
def test_documented_formats_are_normalized_regardless_of_session_timezone(
    spark, session_zone
):
    expected = [
        (raw, *normalized, *normalized)[:3] for raw, *normalized in CLEANING_CASES
    ]
    expected += [(raw, raw, raw) for raw in UNCHANGED_VALUES]
    with settings(spark, {"spark.sql.session.timeZone": session_zone}):
        df = cleaning.normalize_dates(
            texts(spark, [row[0] for row in expected]), "raw", "utc"
        )
        assert to_multiset(
            cleaning.normalize_dates(df, "raw", "local", "Asia/Jakarta")
        ) == to_multiset(expected)


def test_unrecognised_values_are_counted(spark):
    df = texts(spark, [*(raw for raw, *_ in CLEANING_CASES), *UNCHANGED_VALUES])
    assert cleaning.count_unrecognised_dates(df, "raw") == len(UNCHANGED_VALUES)


def test_fallback_parses_free_form_dates_and_rejects_invalid_values(spark):
    expected = [
        (raw, cleaned, "rescued") for raw, cleaned in FALLBACK_PARSING_CASES.items()
    ]
    expected += [(raw, None, "unreadable") for raw in UNPARSEABLE_VALUES]
    expected += [(None, None, "empty"), (" ", None, "empty")]
    expected += [(JAVASCRIPT_DATE, "2026-03-14 08:05:00", "documented")]
    df = texts(spark, [row[0] for row in expected])
    assert to_multiset(
        cleaning.parse_dates_with_fallback(df, "raw", "cleaned")
    ) == to_multiset(expected)


@examples(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    strategies.lists(
        strategies.tuples(
            strategies.datetimes(datetime(1001, 1, 1), datetime(9998, 1, 1)),
            strategies.integers(-14 * 60, 14 * 60),
        ),
        min_size=50,
    )
)
def test_timezone_aware_formats_parse_to_same_instant(spark, instants):
    expected = []
    for utc, offset_minutes in instants:
        local = utc.replace(tzinfo=timezone.utc).astimezone(
            timezone(timedelta(minutes=offset_minutes))
        )
        date_strings = (
            local.isoformat(),
            f"{local:%a %b %d %Y %T GMT%z}",
            f"{local:%a, %d %B %Y %T %z}",
        )
        expected += [(date_string, f"{utc:%F %T}") for date_string in date_strings]
    parsed_df = cleaning.parse_dates_with_fallback(
        texts(spark, [raw for raw, _ in expected]), "raw", "cleaned"
    )
    assert to_multiset(parsed_df.select("raw", "cleaned")) == to_multiset(expected)


def test_format_timestamps_truncates_to_seconds_and_ignores_dst(spark):
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        df = spark.sql(
            """SELECT TIMESTAMP_NTZ '2026-03-08 02:30:59.999999', DATE '0987-06-05',
                      TIMESTAMP '1969-12-31 23:59:59.5Z', CAST(NULL AS DATE), '2026-03-14'"""
        )
        formatted = tuple(cleaning.format_timestamps(df, "+07:00").first())
    assert formatted == (
        "2026-03-08 02:30:59",
        "0987-06-05 00:00:00",
        "1970-01-01 06:59:59",
        None,
        "2026-03-14",
    )


def test_date_profile_counts_formats_and_ambiguous_values(spark):
    values = [
        "3/4/2026",
        "3/4/2026",
        "4/4/2026",
        "13/4/2026",
        "0/4/2026",
        "3/4/2026T",
        " ",
        None,
    ]
    profile_df = profile.profile_date_formats(
        texts(spark, values).selectExpr("*", "1 AS s"), "raw", "s"
    )
    assert to_multiset(profile_df) == to_multiset(
        [(1, "numeric", 5, 4, 2), (1, "t_or_z", 1, 1, 0), (1, "blank", 1, 1, 0)]
    )
