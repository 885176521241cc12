"""Tests for column expressions against explicit expected values."""

from pyspark.sql import functions as F

from rainfare.functions import geo, text, times
from tests.support import at, table

NEW_YORK = "America/New_York"


def assert_column_mapping(spark, column_fn, dtype, expected):
    df = table(spark, f"value {dtype}", [(value,) for value in expected])
    assert dict(df.select("value", column_fn(F.col("value"))).collect()) == expected


def test_trim_strips_control_characters_but_not_unicode_whitespace(spark):
    cases = {
        "\t\x00 a b \x1f": "a b",
        "\xa0a\xa0": "\xa0a\xa0",
        " \t": "",
        "": "",
        "é ": "é",
    }
    assert_column_mapping(spark, text.trim, "string", cases | {None: None})


def test_parse_decimal_accepts_only_plain_decimal_notation(spark):
    valid = {".70": 0.7, "5.": 5.0, " -1.5\t": -1.5, "+3": 3.0}
    invalid = dict.fromkeys(["", ".", "NaN", "1e3", "1d", "1.2.3", "٣", "- 1"])
    assert_column_mapping(spark, text.parse_decimal, "string", valid | invalid)


def test_parse_integer_accepts_only_32_bit_integers(spark):
    valid = {"-2147483648": -(2**31), " 007 ": 7}
    invalid = dict.fromkeys(["2147483648", "1.0", ""])
    assert_column_mapping(spark, text.parse_integer, "string", valid | invalid)


def test_parse_timestamp_returns_null_for_invalid_timestamps(spark):
    invalid = [
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "0000-01-01 00:00:00",
        "2024-01-01 00:00",
    ]
    valid = {time: at(time) for time in ("2024-02-29 23:59:59", "2024-03-10 02:30:00")}
    assert_column_mapping(
        spark, text.parse_timestamp, "string", valid | dict.fromkeys(invalid)
    )


def test_epoch_minute_floors_before_and_after_epoch(spark):
    cases = {
        "1970-01-01 00:01:59.9": 1,
        "1969-12-31 23:59:59.5": -1,
        "1969-12-31 23:58:59.5": -2,
    }
    assert_column_mapping(
        spark, times.epoch_minute, "timestamp_ntz", {at(t): n for t, n in cases.items()}
    )


def test_dst_gaps_and_overlaps_use_earlier_offset(spark):
    def to_utc(time):
        return times.from_epoch_seconds(
            (times.minute_ms(time, NEW_YORK) / 1000).cast("long")
        )

    cases = {
        "2024-03-10 02:30:59": "2024-03-10 07:30",
        "2023-11-05 01:30": "2023-11-05 05:30",
    }
    assert_column_mapping(
        spark,
        to_utc,
        "timestamp_ntz",
        {at(local): at(utc) for local, utc in cases.items()},
    )


def test_text_keys_are_unpadded_and_can_collide(spark):
    cases = {
        at("2013-01-01 15:11:48"): "2013011511",
        at("2013-01-11 05:11:07"): "2013011511",
    }
    assert_column_mapping(spark, times.text_key, "timestamp_ntz", cases | {None: None})


def test_grid_cells_cover_service_area_including_boundaries(spark):
    coordinates = [
        (-75.0, 40.0),
        (-73.0, 42.0),
        (-73.985, 40.755),
        (0.0, 0.0),
        (-74.0, None),
    ]
    cells = table(
        spark, "pickup_longitude double, pickup_latitude double", coordinates
    ).select(geo.cell_id("pickup").alias("cell"))
    assert cells.select("cell", *geo.cell_coordinates("cell", "cell")).collect() == [
        (0, -7500, 4000),
        (40_400, -7300, 4200),
        (20_376, -7399, 4075),
        (None, None, None),
        (None, None, None),
    ]
