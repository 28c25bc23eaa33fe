"""Edge-case tests for column expressions."""

import math
import statistics
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, struct

from tests.support.comparing import collect_column
from tests.support.rows import arrivals, noon_plus, create_df, utc
from tillwatch.functions import clock, geo, numbers, risk
from tillwatch.functions.sampling import deterministic_uniform


def evaluate(spark, *expressions):
    return list(spark.range(1).select(*expressions).first())


def make_location_point(lat, lon, hours=0):
    lat = lit(lat).cast("double")
    lon = lit(lon).cast("double")
    return struct(
        lit(noon_plus(hours=hours)).alias("event_time"),
        lat.alias("lat"),
        lon.alias("lon"),
    )


@pytest.mark.parametrize(
    "instant",
    [
        utc(2026, 3, 1),
        utc(2026, 3, 1, 23, 59, 59, 999_000),
        utc(1969, 12, 31, 23, 59, 59),
        utc(9999, 12, 31),
    ],
)
def test_date_parts_use_utc_regardless_of_session_time_zone(spark, instant):
    column = lit(instant)
    day, hour, week_start = evaluate(
        spark,
        clock.utc_date(column),
        clock.utc_hour(column),
        clock.utc_week_start(column),
    )
    assert (day, hour) == (instant.date(), instant.hour)
    assert (day - week_start).days == instant.weekday()


def test_day_start_is_utc_midnight(spark):
    assert evaluate(
        spark, clock.utc_day_start(date(2026, 3, 1)) == lit(utc(2026, 3, 1))
    ) == [True]


@pytest.mark.parametrize(
    ("origin", "destination", "km"),
    [
        ((0, 0), (0, 0), 0),
        ((0, 0), (1, 0), 111.195),
        ((0, 179.5), (0, -179.5), 111.195),
        ((0, 0), (0, 180), 20015.087),
        ((-6.6, -77.1), (6.6, 102.9), 20015.087),
    ],
)
def test_distance(spark, origin, destination, km):
    assert evaluate(
        spark,
        geo.distance_km(
            make_location_point(*origin), make_location_point(*destination)
        ),
    ) == [pytest.approx(km, abs=1e-3)]


@pytest.mark.parametrize(
    "broken", [(None, 1), (1, None), (math.nan, 1), (1, math.inf), (-math.inf, 1)]
)
def test_distance_is_null_for_missing_or_non_finite_coordinates(spark, broken):
    point = make_location_point(*broken)
    assert evaluate(
        spark,
        geo.has_position(point),
        geo.distance_km(make_location_point(1, 1), point),
    ) == [False, None]


def test_zero_lat_lon_position_is_present_but_invalid(spark):
    checks = (
        geo.has_position(make_location_point(0, 0)),
        geo.has_valid_position(make_location_point(0, 0)),
        geo.has_valid_position(make_location_point(0, 1)),
    )
    assert evaluate(spark, *checks) == [True, False, True]


def test_speed_is_null_when_elapsed_time_is_zero(spark):
    speeds = [
        geo.speed_kmh(
            lit(100.0), make_location_point(0, 0), make_location_point(1, 1, hours)
        )
        for hours in (0, 0.5)
    ]
    assert evaluate(spark, *speeds) == [None, 200.0]


def test_risk_level_is_assigned_after_rounding(spark):
    expected_levels = {
        0.549949: None,
        0.54995: "BAJO",
        0.6999: "BAJO",
        0.69995: "MEDIO",
        0.84996: "ALTO",
        1.0: "ALTO",
    }
    assert evaluate(
        spark,
        *[
            risk.risk_level(risk.to_score(lit(probability)))
            for probability in expected_levels
        ],
    ) == list(expected_levels.values())


def test_out_of_range_nan_and_null_probabilities_are_invalid(spark):
    probabilities = [0.0, 1.0, -1.0, 1.0001, math.nan, None]
    is_valid = evaluate(
        spark,
        *[
            risk.is_valid_probability(lit(value).cast("double"))
            for value in probabilities
        ],
    )
    assert is_valid == [True, True, False, False, False, False]


def test_percent_rounds_half_up_and_is_null_for_zero_denominator(spark):
    pairs = [(1, 32), (201, 20_000), (1, 3), (0, 0), (3 * 10**11, 10**12)]
    percentages = [
        numbers.percent(lit(numerator).cast("long"), lit(denominator).cast("long"))
        for numerator, denominator in pairs
    ]
    assert evaluate(spark, *percentages) == [3.13, 1.01, 33.33, None, 30.0]


@pytest.mark.parametrize(
    "amounts",
    [
        ["0.10"] * 3,
        ["9999999999.99", "9999999999.98", "9999999999.96"],
        ["0.01", "9999999999.99"],
    ],
)
def test_moments_are_accurate_for_constant_and_large_amounts(spark, amounts):
    df = create_df(spark, arrivals(*[{"amount": amount} for amount in amounts]))
    moments = numbers.Moments(
        count("*"), F.sum(numbers.amount_cents()), F.sum(numbers.squared_cents())
    )
    expected = [
        float(statistic(map(Decimal, amounts)))
        for statistic in (statistics.mean, statistics.stdev)
    ]
    assert list(df.agg(moments.mean, moments.deviation).first()) == pytest.approx(
        expected, rel=1e-12, abs=0
    )


def test_samples_are_uniform_independent_and_deterministic(spark):
    def draw_samples(salt, num_partitions):
        ids_df = spark.range(20_000).repartition(num_partitions)
        return collect_column(
            ids_df.select("id", deterministic_uniform("id", salt).alias("draw")),
            "draw",
            "id",
        )

    samples = draw_samples("one", 1)
    assert samples == draw_samples("one", 5)
    assert 0 <= min(samples) and max(samples) < 1
    assert statistics.quantiles(samples, n=4) == pytest.approx(
        [0.25, 0.5, 0.75], abs=0.02
    )
    assert abs(statistics.correlation(samples, draw_samples("another", 1))) < 0.03
