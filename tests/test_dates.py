"""Tests for date expressions at year boundaries and daylight saving time (DST) transitions."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from moundwatch.functions.dates import truncate_to_hour, in_years, seconds_between
from moundwatch.operators.lookups import literal_table
from tests.building import session_settings


@pytest.mark.parametrize("years", [(), (2020,), (2023, 2019, 2020, 2020)])
def test_in_years_supports_non_consecutive_years(spark, years):
    days = [
        day
        for year in range(2018, 2025)
        for day in (date(year, 1, 1), date(year, 12, 31))
    ]
    filtered_rows = (
        literal_table(spark, [[day] for day in days], "day date")
        .filter(in_years("day", years))
        .collect()
    )
    assert sorted(row.day for row in filtered_rows) == [
        day for day in days if day.year in years
    ]


def test_timestamp_functions_ignore_dst_gap_in_session_time_zone(spark):
    timestamps = [
        (datetime(2025, 3, 9, 2, 59, 59, 999_999), datetime(2025, 3, 9, 3, 1))
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        df = literal_table(
            spark, timestamps, "thrown timestamp_ntz, received timestamp_ntz"
        )
        delay = seconds_between(F.col("thrown"), F.col("received")).cast("double")
        result = df.select(truncate_to_hour("thrown"), delay).first()
    assert tuple(result) == (datetime(2025, 3, 9, 2), 60.000001)
