"""Tests for bootstrapping the warehouse and its dimension tables."""

from collections import Counter
from datetime import date
from reliefledger.plans.dimensions import build_calendar, date_spine, seed_locations
from reliefledger.sources.us_locations import us_location_list
from tests.builders import RUN_TIME, collect_by_key, project


def test_default_locations(spark):
    locations = collect_by_key(us_location_list(spark), "state")
    assert [locations[code].list_pos for code in ("AL", "WY", "DC", "MP")] == [
        1,
        50,
        51,
        56,
    ]
    assert Counter(row.region for row in locations.values()) == {
        "South": 19,
        "West": 16,
        "Midwest": 12,
        "Northeast": 9,
    }
    assert len({row.division for row in locations.values()}) == 9


def test_calendar_rows(spark):
    days = collect_by_key(build_calendar(spark, RUN_TIME), "date_key")
    assert [
        tuple(days[key])[1:]
        for key in (20000101, 20000102, 20200930, 20210101, 20241230)
    ] == [
        (date(2000, 1, 1), 2000, 1, "January  ", 1, 1, 6, "Saturday ", True, 52),
        (date(2000, 1, 2), 2000, 1, "January  ", 2, 1, 0, "Sunday   ", True, 52),
        (date(2020, 9, 30), 2020, 9, "September", 30, 3, 3, "Wednesday", False, 40),
        (date(2021, 1, 1), 2021, 1, "January  ", 1, 1, 5, "Friday   ", False, 53),
        (date(2024, 12, 30), 2024, 12, "December ", 30, 4, 1, "Monday   ", False, 1),
    ]


def test_date_spine_skips_reversed_and_unbounded_ranges(spark):
    date_ranges = [
        (date(2020, 1, 2), date(2020, 1, 1)),
        (None, date(2020, 1, 1)),
        (date(2021, 1, 1), date(2021, 1, 1)),
    ]
    spine_df = date_spine(
        spark.createDataFrame(date_ranges, "first_day date, last_day date")
    )
    assert [row.full_date for row in spine_df.collect()] == [date(2021, 1, 1)]
