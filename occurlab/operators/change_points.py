"""When the rate of a monthly series changed: the cheapest division into stretches of constant rate.

A stretch of L months with S events costs -S ln(S / L), the part of its Poisson likelihood that depends
on the division, and every cut costs ln(months). All divisions are compared by dynamic programming over
one group's series, which has one row a month however many events there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

TIE = 1e-9


def stretches(counts: np.ndarray, least: int = 12) -> list[int]:
    """Where the stretches of a series start. Costs within ``TIE`` are equal: then fewer cuts win, then
    the earlier first cut, then the earlier second one, and so on."""
    n = len(counts)
    before = np.concatenate([[0.0], np.cumsum(counts, dtype=float)])
    # For the rest of the series from each month: its lowest cost, cuts in it and end of its first stretch.
    cost, cuts, end = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    cost[n] = 0.0
    for start in range(n - 1, -1, -1):
        ends = np.append(np.arange(start + least, n - least + 1), n)
        if n - start < least and start:
            continue
        events, months = before[ends] - before[start], ends - start
        own = -events * np.log(np.where(events > 0, events, 1.0) / np.where(events > 0, months, 1))
        whole = own + np.where(ends < n, np.log(n) + cost[ends], 0.0)
        level = np.where(ends < n, 1 + cuts[ends], 0)
        ties = np.flatnonzero(whole <= whole.min() + TIE)
        chosen = ties[np.lexsort((ends[ties], level[ties]))[0]]
        cost[start], cuts[start], end[start] = whole[chosen], level[chosen], ends[chosen]
    starts, start = [], 0
    while start < n:
        starts.append(start)
        start = end[start]
    return starts


def rate_changes(series: DataFrame, by: str, least: int = 12) -> DataFrame:
    """One row per group and stretch of ``series`` (``by``, ``month_end``, ``t``, ``events``, without
    gaps), each at least ``least`` months long unless the series is shorter: its number from 1, first
    and last month, months, events and events a month."""

    def divided(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("t")
        starts = stretches(group["events"].to_numpy(), least)
        number = np.searchsorted(starts, np.arange(len(group)), side="right")
        found = group.groupby(number).agg(first_month=("month_end", "first"), last_month=("month_end", "last"),
                                          months=("events", "size"), events=("events", "sum"))
        return found.assign(**{by: group[by].iloc[0], "stretch": found.index, "rate": found["events"] / found["months"]})[
            [by, "stretch", "first_month", "last_month", "months", "events", "rate"]]

    return series.select(by, "month_end", "t", "events").groupBy(by).applyInPandas(
        divided, f"{by} string, stretch int, first_month date, last_month date, months bigint, events bigint, rate double")
