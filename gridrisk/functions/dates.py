"""Date ranges and date predicates."""

import calendar
import datetime as dt
from collections.abc import Iterable
from itertools import groupby, pairwise

from pyspark.sql import Column
from pyspark.sql.functions import expr

from gridrisk.domain import VALIDATION_YEAR

SPLITS = ("train", "val", "test")
ONE_DAY = dt.timedelta(days=1)
EPOCH = dt.date(1970, 1, 1)

# Above this many ranges, evaluating the predicate costs more than it saves in I/O.
MAX_PREDICATE_RANGES = 32


def days_between(start: dt.date, end: dt.date) -> list[dt.date]:
    """Return all dates from ``start`` to ``end``, inclusive."""
    return [start + offset * ONE_DAY for offset in range((end - start).days + 1)]


def get_days_by_month(start: dt.date, end: dt.date) -> dict[str, list[dt.date]]:
    """Return all dates of every month overlapping the period, keyed by month (``2020-07``)."""
    month_end = end.replace(day=calendar.monthrange(end.year, end.month)[1])
    months = groupby(
        days_between(start.replace(day=1), month_end), lambda day: f"{day:%Y-%m}"
    )
    return {month: list(days) for month, days in months}


def get_contiguous_date_ranges(
    days: Iterable[dt.date],
) -> list[tuple[dt.date, dt.date]]:
    """Collapse consecutive dates into sorted, inclusive ``(start, end)`` ranges."""
    ranges = []
    for day in sorted(set(days)):
        if ranges and day - ranges[-1][1] == ONE_DAY:
            ranges[-1] = (ranges[-1][0], day)
        else:
            ranges.append((day, day))
    return ranges


def build_date_range_filter(date_col: str, days: Iterable[dt.date]) -> Column:
    """Build a range filter for Parquet predicate pushdown that matches at least ``days``."""
    ranges = get_contiguous_date_ranges(days)
    if len(ranges) > MAX_PREDICATE_RANGES:
        widest_gaps = sorted(
            range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
        )
        split_points = [
            0,
            *sorted(widest_gaps[: MAX_PREDICATE_RANGES - 1]),
            len(ranges),
        ]
        ranges = [
            (ranges[start][0], ranges[end - 1][1])
            for start, end in pairwise(split_points)
        ]
    clauses = (
        f"({date_col} >= DATE '{lo}' AND {date_col} <= DATE '{hi}')"
        for lo, hi in ranges
    )
    return expr(" OR ".join(clauses) or "false")


def in_months(date_col: str, months: Iterable[int]) -> Column:
    return expr(f"month({date_col}) IN ({', '.join(map(str, months))})")


def temporal_split(date_col: str, validation_year: int = VALIDATION_YEAR) -> Column:
    """Label dates ``train`` before the validation year, ``val`` during it and ``test`` after it."""
    return expr(f"""CASE WHEN year({date_col}) < {validation_year} THEN 'train'
                 WHEN year({date_col}) = {validation_year} THEN 'val'
                 WHEN year({date_col}) > {validation_year} THEN 'test' END""")
