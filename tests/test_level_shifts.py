"""Changes of level in weekly bookings, compared with every possible cut of short series."""

import datetime as dt
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from seatwise.jobs import inputs, usage_jobs
from seatwise.operators.level_shifts import best_cut, level_shifts


def cuts(n, shortest, start=0):
    """All lists of run starts for the weeks from ``start`` on."""
    yield [start]
    for end in range(start + shortest, n - shortest + 1):
        for rest in cuts(n, shortest, end):
            yield [start, *rest]


def cheapest(counts, shortest):
    def rank(cut):
        runs = np.split(2 * np.sqrt(counts), cut[1:])
        return round(sum(((r - r.mean()) ** 2).sum() for r in runs) + 3 * math.log(len(counts)) * len(runs), 6), len(cut), cut
    return min(cuts(len(counts), shortest), key=rank)


@pytest.mark.parametrize("shortest", [2, 4])
def test_best_cut_equals_trying_all(shortest):
    draw = random.Random(shortest)
    for _ in range(150):
        levels = [draw.choice([0, 1, 9, 30, 100]) for _ in range(4)]
        counts = np.array([max(0, levels[4 * k // 18] + draw.choice([0, 0, 1, 3])) for k in range(draw.randint(1, 18))], float)
        assert best_cut(counts, shortest) == (cheapest(counts, shortest) if len(counts) >= 2 * shortest else [0])


def test_equally_cheap_cuts():
    bump = np.array([0, 0, 0, 0, 50, 50, 0, 0, 0, 0], float)  # the two high weeks may join either side
    assert best_cut(bump) == cheapest(bump, 4) == [0, 4]


def test_long_series():
    flat, stepped = np.full(20_000, 7.0), np.repeat([0.0, 40.0, 10.0], [9_000, 1_000, 10_000])
    assert best_cut(flat) == [0] and best_cut(stepped) == [0, 9_000, 10_000]


def test_shifts_of_made_up_companies(spark):
    monday = dt.date(2023, 1, 2)
    rows = [(1, monday + dt.timedelta(weeks=k, days=d), 10 if k < 6 else 50) for k in range(12) for d in (0, 6)]
    rows += [(2, monday + dt.timedelta(weeks=k), 100) for k in range(6)]  # stops: weeks without bookings count
    rows += [(3, monday + dt.timedelta(weeks=k), 5) for k in range(12)] + [(4, monday + dt.timedelta(weeks=11), 900), (None, monday, 5), (1, None, 5)]
    schema = "company_id long, created_date date, bookings long"
    got = sorted(map(tuple, level_shifts(spark.createDataFrame(rows, schema)).collect()))
    turn = monday + dt.timedelta(weeks=6)
    assert got == [(1, turn, 20.0, 100.0), (2, turn, 100.0, 0.0)]
    assert level_shifts(spark.createDataFrame([], schema)).count() == 0


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_shifts_of_bookings(spark, request, folder):
    folder = request.getfixturevalue(folder)
    weeks = defaultdict(lambda: defaultdict(int))
    for r in inputs.star_from_dir(spark, folder).fact_booking.select("company_id", "created_date").collect():
        if None not in tuple(r):
            weeks[r.company_id][r.created_date - dt.timedelta(days=r.created_date.weekday())] += 1
    final, expected = max(max(w) for w in weeks.values()), {}
    for company, counted in weeks.items():
        series = [counted[min(counted) + dt.timedelta(weeks=k)] for k in range((final - min(counted)).days // 7 + 1)]
        cut = [*best_cut(np.array(series, float)), len(series)]
        for a, b, c in zip(cut, cut[1:], cut[2:]):
            expected[company, min(counted) + dt.timedelta(weeks=b)] = (np.mean(series[a:b]), np.mean(series[b:c]))
    got = {(r.company_id, r.week_start): (r.level_before, r.level_after) for r in usage_jobs.booking_level_shifts(spark, folder).collect()}
    assert got.keys() == expected.keys() and all(got[k] == pytest.approx(expected[k]) for k in got)
