"""Tests for column expressions against exact arithmetic and Python's time zone rules."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction
from math import copysign, floor

import pytest
from pyspark.sql import functions as F

from tests.support import as_utc, collect_tuples
from touchledger.functions import times
from touchledger.functions.kpis import roas_band
from touchledger.functions.labels import (
    calendar_attributes,
    default_campaign,
    funnel_stage,
)
from touchledger.functions.numbers import rounded_ratio
from touchledger.functions.parsing import parse_event_time
from touchledger.functions.weights import linear_weight
from touchledger.operators.frames import create_local_dataframe


def round_half_away_from_zero(value: Fraction, scale: int) -> float:
    return copysign(floor(abs(value) * 10**scale + Fraction(1, 2)), value) / 10**scale


def test_rounded_ratio_is_exact_at_and_near_ties(spark):
    amounts = [
        "0",
        "1",
        "-1",
        "2.01",
        "200",
        "-200",
        "3",
        "999999999999.99",
        "200000000000000",
    ]
    pairs = [(Decimal(a), Decimal(b)) for a in amounts for b in amounts]
    df = spark.createDataFrame(pairs, "a decimal(18,2), b decimal(18,2)")
    for a, b, actual in collect_tuples(df.select("*", rounded_ratio("a", "b", 2))):
        assert actual == (
            round_half_away_from_zero(Fraction(a) / Fraction(b), 2) if b else None
        )


def test_linear_weight_rounds_half_up_to_six_decimals(spark):
    totals = [*range(1, 700), 3200, 16_000, 80_000, 400_000, 2_000_000, 2_000_001]
    df = create_local_dataframe(spark, {"n": totals}, "n bigint")
    for total, weight in collect_tuples(df.select("n", linear_weight("n"))):
        assert float(weight) == round_half_away_from_zero(Fraction(1, total), 6)


@pytest.mark.parametrize(
    ("zone", "change"),
    [
        ("America/New_York", datetime(2024, 11, 3)),
        ("America/New_York", datetime(2025, 3, 9)),
        ("Australia/Lord_Howe", datetime(2025, 4, 6)),
        ("Pacific/Apia", datetime(2011, 12, 30)),
        ("Asia/Kolkata", datetime(1945, 10, 15)),
    ],
)
def test_ambiguous_and_nonexistent_local_times_become_null(spark, zone, change):
    local_times = [
        change + timedelta(minutes=15 * quarter_hour, microseconds=offset_micros)
        for quarter_hour in range(-200, 200)
        for offset_micros in (-1, 0)
    ]
    df = create_local_dataframe(
        spark, {"wall": [*local_times, None]}, "wall timestamp_ntz"
    )
    actual = dict(collect_tuples(df.select("wall", times.localize_time("wall", zone))))
    assert actual == {
        local_time: as_utc(local_time, zone) for local_time in [*local_times, None]
    }
    assert any(actual[local_time] is None for local_time in local_times)


def test_time_arithmetic_ignores_session_time_zone_dst(spark):
    dst_gap_time = datetime(2025, 3, 9, 2, 30, 0, 7)
    result_df = create_local_dataframe(
        spark, {"t": [dst_gap_time]}, "t timestamp_ntz"
    ).select(
        times.floor_time("t", times.HOUR),
        times.from_epoch_micros(times.epoch_micros("t")),
        times.micros_between(times.wall_clock(datetime(2025, 3, 9, 1, 30)), "t"),
        times.day_in_zone("t", "America/Los_Angeles"),
        times.week_of("t"),
    )
    assert collect_tuples(result_df) == [
        (
            datetime(2025, 3, 9, 2),
            dst_gap_time,
            times.HOUR + 7,
            date(2025, 3, 8),
            date(2025, 3, 3),
        )
    ]


def test_parse_event_time_supports_custom_format(spark):
    df = create_local_dataframe(
        spark, {"text": ["09/03/2025 02:30", "31/02/2025 10:00"]}, "text string"
    )
    parsed_df = df.select(parse_event_time(F.col("text"), "dd/MM/yyyy HH:mm"))
    assert collect_tuples(parsed_df) == [(datetime(2025, 3, 9, 2, 30),), (None,)]


def test_last_monday_of_2024_is_in_iso_week_one(spark):
    df = create_local_dataframe(spark, {"day": [date(2024, 12, 30)]}, "day date")
    attributes_df = df.select(*calendar_attributes("day").values())
    assert collect_tuples(attributes_df) == [("Monday", 1, "December", False)]


def test_only_null_and_empty_campaigns_default_to_unknown(spark):
    df = create_local_dataframe(
        spark, {"campaign": [None, "", " ", "Winter Sale"]}, "campaign string"
    )
    assert collect_tuples(df.select(default_campaign(), funnel_stage())) == [
        ("unknown", "Unknown"),
        ("unknown", "Unknown"),
        (" ", "Unknown"),
        ("Winter Sale", "Consideration"),
    ]


def test_roas_bands_have_inclusive_lower_bounds(spark):
    columns = {
        "roas": [2.0, 1.999, 1.0, 0.999, None, None],
        "spend": [1, 1, 1, 1, None, 0],
    }
    bands_df = create_local_dataframe(spark, columns, "roas double, spend int").select(
        roas_band("roas", "spend")
    )
    expected = ["target", "break_even", "break_even", "below", "below", "no_spend"]
    assert [band for (band,) in collect_tuples(bands_df)] == expected
