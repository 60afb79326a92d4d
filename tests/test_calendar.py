"""Business days, week starts and calendar keys."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from sparkmart.functions import business_days, calendar_columns, day_diff, week_label


def _bd(spark, pairs):
    df = spark.createDataFrame(pairs, "a timestamp_ntz, b timestamp_ntz")
    return [r[0] for r in df.select(business_days("a", "b")).collect()]


def test_business_day_edge_cases(spark):
    fri, sat, sun, mon = (dt.datetime(2024, 6, d) for d in (7, 8, 9, 10))
    prev_fri = dt.datetime(2024, 6, 7, 23, 59)
    pairs = [(fri, mon), (fri, sat), (sat, sun), (sun, mon), (mon, prev_fri), (None, mon), (fri, None)]
    assert _bd(spark, pairs) == [1, 1, 0, 0, -1, None, None]


def test_business_days_match_numpy_and_flip_sign(spark):
    rng = random.Random(7)
    base = dt.datetime(2023, 1, 1)
    pairs = []
    for _ in range(400):
        a = base + dt.timedelta(days=rng.randint(0, 700), hours=rng.randint(0, 23))
        b = base + dt.timedelta(days=rng.randint(0, 700), minutes=rng.randint(0, 1439))
        pairs.append((a, b))
    got = _bd(spark, pairs)
    back = _bd(spark, [(b, a) for a, b in pairs])
    # weekdays in [earlier, later), negated when the end is the earlier date
    want = [
        int(np.busday_count(a.date(), b.date())) if a.date() <= b.date() else -int(np.busday_count(b.date(), a.date()))
        for a, b in pairs
    ]
    assert got == want
    assert back == [-x for x in want]


def test_day_diff_counts_midnights(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23), dt.datetime(2024, 1, 2, 1))], "a timestamp_ntz, b timestamp_ntz")
    assert df.select(day_diff("a", "b")).first()[0] == 1


def test_calendar_keys_of_new_year(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 1),), (dt.date(2024, 12, 30),), (None,)], "d date")
    rows = df.select(*[c.alias(n) for n, c in calendar_columns("d").items()]).collect()
    assert rows[0].asDict() == {
        "year": "2021",
        "month": "01",
        "year_month": "2021-01",
        "quarter": 1,
        "week_ISO": "2020-12-28",
        "week_number": 53,
    }
    assert rows[1]["week_ISO"] == "2024-12-30" and rows[1]["week_number"] == 1
    assert rows[2]["week_ISO"] is None


def test_week_label_is_monday_for_every_weekday(spark):
    days = [(dt.date(2024, 7, 1) + dt.timedelta(days=i),) for i in range(7)]
    got = [r[0] for r in spark.createDataFrame(days, "d date").select(week_label(F.col("d"))).collect()]
    assert got == ["2024-07-01"] * 7


def test_run_date_defaults_to_today_in_utc():
    from sparkmart.functions.calendar import parse_as_of

    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    assert dt.timedelta(0) <= now - parse_as_of(None) < dt.timedelta(days=1, minutes=1)
