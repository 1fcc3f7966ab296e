"""Lasting changes of level in weekly counts: the cheapest cut of each series into runs of steady weeks.

Doubled square roots give weeks of every size a similar spread (about 1 for random arrivals), so one
penalty suits small and large companies. The cut is found exactly. A start that can't begin the last run
of a best cut any more is dropped, so the work grows with the weeks, not with their square.
"""

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.functions import week_start

#: Costs closer than this share of their size are equal; they differ by rounding only.
ROUNDING = 1e-9


def best_cut(counts: np.ndarray, shortest: int = 4, penalty: float = 3.0) -> list[int]:
    """Starts of the runs, 0 first, in the cut with the smallest cost.

    The cost is the squared distance of the doubled roots from their run's mean, plus ``penalty * ln(n)``
    per run. Of equally cheap cuts, the one with fewest runs counts, then the one whose first
    differing run starts earlier. A series shorter than ``shortest`` stays whole.
    """
    n = len(counts)
    if n < 2 * shortest:
        return [0]
    values, per_run = 2 * np.sqrt(counts), penalty * math.log(n)
    sums = np.concatenate([[0.0], np.cumsum(values)])
    squares = np.concatenate([[0.0], np.cumsum(4.0 * counts)])
    cost, runs, last = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[0] = 0.0

    def starts(end: int) -> list[int]:
        found = []
        while end:
            end = int(last[end])
            found.append(end)
        return found[::-1]

    open_starts, outdone = np.array([0]), {}  # outdone: starts to drop once a run from ``end`` on is long enough
    for end in range(shortest, n + 1):
        if end - shortest >= shortest:
            open_starts = np.append(open_starts, end - shortest)
        if end - shortest in outdone:
            open_starts = np.setdiff1d(open_starts, outdone.pop(end - shortest), assume_unique=True)
        length = end - open_starts
        so_far = cost[open_starts] + np.maximum(squares[end] - squares[open_starts] - (sums[end] - sums[open_starts]) ** 2 / length, 0.0)
        margin = ROUNDING * (1 + squares[end])
        equal = open_starts[so_far <= so_far.min() + margin]
        equal = equal[runs[equal] == runs[equal].min()]
        chosen = int(equal[0]) if len(equal) == 1 else min(map(int, equal), key=lambda s: [*starts(s), s])
        cost[end], runs[end], last[end] = so_far.min() + per_run, runs[chosen] + 1, chosen
        outdone[end] = open_starts[so_far > cost[end] + margin]
    return starts(n)


def level_shifts(daily: DataFrame, shortest: int = 4, penalty: float = 3.0) -> DataFrame:
    """(company_id, week_start, level_before, level_after): where a company's weekly bookings changed level.

    ``daily`` holds company_id, created_date and bookings, several rows per day allowed; rows without company
    or date are left out. Series run from a company's first week with bookings to the last week of any company,
    weeks without bookings included. Levels are mean bookings per week in the runs before and after.
    """
    known = daily.where(F.col("company_id").isNotNull() & F.col("created_date").isNotNull())
    weekly = known.groupBy("company_id", week_start("created_date").alias("week")).agg(F.sum("bookings").alias("bookings")).checkpoint()
    final = weekly.agg(F.max("week")).first()[0]

    def shifts(part: pd.DataFrame) -> pd.DataFrame:
        first = min(part["week"])
        counts = np.zeros((final - first).days // 7 + 1)
        counts[[(week - first).days // 7 for week in part["week"]]] = part["bookings"]
        cut = best_cut(counts, shortest, penalty)
        levels = [float(run.mean()) for run in np.split(counts, cut[1:])]
        weeks = [first + dt.timedelta(weeks=start) for start in cut[1:]]
        rows = zip([part["company_id"].iloc[0]] * len(weeks), weeks, levels, levels[1:])
        return pd.DataFrame(rows, columns=["company_id", "week_start", "level_before", "level_after"], dtype=object)

    return weekly.groupBy("company_id").applyInPandas(shifts, "company_id long, week_start date, level_before double, level_after double")
