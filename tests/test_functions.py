"""Edge-case tests for column expressions. The malformed values are synthetic."""

from datetime import UTC, date, datetime

from pyspark.sql import functions as F

from shiftbook.functions import clocks, dates, text
from shiftbook.schemas import BINARY, DATE, INT, STRING, TIMESTAMP, columns
from shiftbook.sources.metadata import collect_bounded, create_local_df


def assert_maps(spark, function, data_type, expected: dict):
    df = create_local_df(
        spark, [(value,) for value in expected], columns(value=data_type)
    )
    assert (
        dict(
            collect_bounded(
                df.select("value", function(F.col("value")).alias("result"))
            )
        )
        == expected
    )


def test_format_clock_pads_to_four_digits(spark):
    expected = {
        0: "00:00",
        5: "00:05",
        30: "00:30",
        605: "06:05",
        1403: "14:03",
        None: None,
    }
    assert_maps(spark, clocks.format_clock, INT, expected)


def test_every_minute_round_trips_through_text(spark):
    def round_trip(minute):
        return clocks.clock_to_minutes(clocks.read_clock(clocks.format_minutes(minute)))

    assert_maps(spark, round_trip, INT, {minute: minute for minute in range(1440)})


def test_read_clock_parses_all_stored_formats(spark):
    expected = {
        "06:05": 605,
        "0605": 605,
        "605  ": 605,
        " 5": 5,
        "59": 59,
        "23:59": 2359,
    }
    malformed = [
        "",
        "     ",
        "03:0 ",
        "24:00",
        "2360",
        "60",
        "6:05",
        "-5",
        "06:05\n",
        "00605",
        None,
    ]
    assert_maps(spark, clocks.read_clock, STRING, expected | dict.fromkeys(malformed))


def test_signed_minute_diff_wraps_around_midnight(spark):
    def diff_from_10pm(minutes):
        return clocks.signed_minute_diff(minutes, F.lit(22 * 60))

    assert_maps(spark, diff_from_10pm, INT, {30: 150, 1310: -10, 599: 719, 600: -720})


def test_transcode_matches_python_for_every_byte(spark):
    for charset in ("cp1250", "iso-8859-2"):
        expected = {
            bytes([byte]): bytes([byte]).decode(charset, "replace")
            for byte in range(256)
        }

        def decode(raw, charset=charset):
            return text.transcode(text.decode_latin1(raw), charset)

        assert_maps(spark, decode, BINARY, expected)


def test_clean_name_keeps_two_words_decoded_with_separate_charsets(spark):
    expected = {
        bytes.fromhex("A5B98C9C8F9F 20 A1B1A6B6ACBC"): "ĄąŚśŹź ĄąŚśŹź",
        b"D'ARC ANNA MARIA  ": "D ARC ANNA",
        b"  NOWAK   ewa": "NOWAK ewa",
        b"SOLO      ": "SOLO",
        b"     ": "",
    }
    assert_maps(
        spark,
        lambda raw: text.clean_name(raw, "cp1250", "iso-8859-2"),
        BINARY,
        expected,
    )


def test_fold_name_normalizes_only_case_whitespace_and_polish_diacritics(spark):
    assert_maps(
        spark, text.fold_name, STRING, {" Żółć   łukasz ": "ZOLC LUKASZ", "é-ß": "é-ß"}
    )


def test_blanks_become_null(spark):
    assert_maps(
        spark, text.blank_to_null, STRING, {"": None, "   ": None, "605 ": "605 "}
    )


def test_previous_month_crosses_year_boundary(spark):
    expected = {
        date(2024, 1, 31): date(2023, 12, 1),
        date(2024, 3, 31): date(2024, 2, 1),
    }
    assert_maps(
        spark, lambda day: dates.calendar_context(day)["previous_month"], DATE, expected
    )


def test_audit_times_are_utc_and_truncated_to_seconds(spark):
    end_of_day = datetime(2024, 3, 3, 23, 59, 59, 999_999, tzinfo=UTC)
    assert_maps(
        spark,
        dates.audit_time,
        TIMESTAMP,
        {end_of_day: end_of_day.replace(microsecond=0)},
    )
    assert_maps(spark, dates.utc_date, TIMESTAMP, {end_of_day: date(2024, 3, 3)})
