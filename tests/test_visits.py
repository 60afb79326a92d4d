"""Visits put together from events, on rows made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from sparkmart.plans import visits


def _at(day: int, hour: int, minute: int, second: int = 0):
    return dt.datetime(2024, 1, day, hour, minute, second)


def test_visits_end_with_a_pause_and_know_how_far_they_got(spark):
    rows = [
        (1, _at(1, 9, 59, 59), "view", 1.0),  # two slots of half an hour, one visit
        (1, _at(1, 10, 29, 58), "purchase", 20.5),
        (1, _at(1, 10, 59, 58), "click", 1.0),  # a pause of exactly half an hour ends a visit
        (1, _at(8, 0, 0), "error", None),
        (2, _at(1, 9, 0), "signup", None),
        (2, _at(1, 9, 0), "signup", None),  # the same moment again
        (2, _at(1, 9, 5), None, 3.0),
        (2, _at(1, 9, 6), "purchase", float("nan")),
        (None, _at(1, 9, 0), "purchase", 5.0),
        (3, None, "purchase", 5.0),
    ]
    events = spark.createDataFrame(rows, "user_id bigint, ts timestamp_ntz, event_type string, value double")
    found = visits.visit_sessions(events).orderBy("user_id", "visit")
    assert [tuple(r)[:2] + tuple(r)[4:] for r in found.collect()] == [
        (1, 1, 2, 0, "purchase", 1, Decimal("20.50")),
        (1, 2, 1, 0, "click", 0, Decimal("0.00")),
        (1, 3, 1, 1, None, 0, Decimal("0.00")),
        (2, 1, 4, 0, "purchase", 1, Decimal("0.00")),
    ]
    weeks = {r.week.day: tuple(r)[1:] for r in visits.visit_funnel(found).collect()}
    assert weeks[1] == (3, 3, 3, 2, 2, 0, Decimal("20.50"), 2 / 3)
    assert weeks[8] == (1, 0, 0, 0, 0, 1, Decimal("0.00"), 0.0)
    assert visits.visit_sessions(events.where("false")).count() == 0


def test_a_user_with_most_events_is_a_few_slots(spark):
    """One user with an event every second for two days, but for a pause each noon."""
    seconds = spark.range(2 * 86_400).where("id % 86400 not between 43200 and 46800")
    events = seconds.selectExpr("7 as user_id", "timestamp_seconds(1704067200 + id) as ts", "'view' as event_type", "1.0D as value")
    found = visits.visit_sessions(events).orderBy("visit").collect()
    assert [r.events for r in found] == [43_200, 86_400 - 3_601, 39_599]
