"""Periods and as-of joins against plain Python over made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from pyspark.sql import functions as F

from docland.operators.history import as_of, periods
from docland.plans.reach import add_to_daily_reach, reach_between
from docland.runtime import new_run_dir

START = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _at(minutes: int) -> dt.datetime:
    return START + dt.timedelta(minutes=minutes)


def _micros(*names: str):
    return [F.unix_micros(n).alias(n) for n in names]


def _expected_periods(versions):
    found = []
    for key, rows in itertools.groupby(sorted(versions, key=lambda v: (v[0], v[1])), lambda v: v[0]):
        begun = []
        for _, at, a, b in rows:
            if not begun or begun[-1][1:] != (a, b):
                begun.append((at, a, b))
        ends = [row[0] for row in begun[1:]] + [None]
        found += [(key, at, end, a, b) for (at, a, b), end in zip(begun, ends)]
    return found


def _versions():
    """One key with most of the versions, over a month, and several with few; values often return."""
    chosen = random.Random(4)
    moments = {(0, m) for m in chosen.sample(range(45_000), 900)} | {(k, chosen.randrange(45_000)) for k in range(1, 30) for _ in range(4)}
    return [(k, m, chosen.choice([1, 2, None]), chosen.choice(["x", None])) for k, m in sorted(moments)]


def _minutes(value):
    return None if value is None else round((value / 1e6 - START.timestamp()) / 60)


def _table(spark, versions):
    return spark.createDataFrame([(k, _at(m), a, b) for k, m, a, b in versions], "id long, at timestamp, a int, b string")


def test_periods_match_a_walk_over_the_versions(spark):
    versions = _versions()
    found = periods(_table(spark, versions), "id", "at", ["a", "b"]).select("id", *_micros("valid_from", "valid_to"), "a", "b").collect()
    got = [(r.id, _minutes(r.valid_from), _minutes(r.valid_to), r.a, r.b) for r in found]
    assert sorted(got, key=str) == sorted(_expected_periods(versions), key=str)
    assert periods(_table(spark, versions).limit(0), "id", "at", ["a", "b"]).collect() == []


def test_as_of_finds_the_period_of_each_row(spark):
    versions, chosen = _versions(), random.Random(5)
    asked = [(n, chosen.choice([0, 0, 0, 7, 12, 99, None]), chosen.randrange(-500, 46_000)) for n in range(2000)]
    asked += [(2000 + n, k, m) for n, (k, m, _, _) in enumerate(versions[:300])] + [(5000, 0, None)]
    rows = spark.createDataFrame([(n, k, None if m is None else _at(m)) for n, k, m in asked], "n long, id long, sent timestamp")
    history = periods(_table(spark, versions), "id", "at", ["a", "b"])
    got = {r.n: (_minutes(r.valid_from), r.a, r.b)
           for r in as_of(rows, history, "id", "sent", "valid_from", ["valid_from", "a", "b"]).select("n", *_micros("valid_from"), "a", "b").collect()}
    spans = _expected_periods(versions)
    for n, key, m in asked:
        inside = [(start, a, b) for k, start, end, a, b in spans if k == key and m is not None and start <= m and (end is None or m < end)]
        assert got[n] == (inside[0] if inside else (None, None, None))
    assert len(got) == len(asked)


def test_reach_counts_a_contact_once_and_takes_late_mailings(spark):
    def mailings(days, contacts):
        rows = [(contact, START + dt.timedelta(days=day, hours=1)) for day in days for contact in contacts]
        return spark.createDataFrame(rows + [(None, START), (1, None)], "contact_id long, sentAt timestamp")

    path = f"{new_run_dir(spark, 'test-reach')}/days"
    add_to_daily_reach(spark, mailings([0, 1], range(3000)), path)
    add_to_daily_reach(spark, mailings([1, 2], range(2000, 4000)), path)
    add_to_daily_reach(spark, mailings([1], range(2000, 4000)), path)
    days = spark.read.parquet(path)
    assert days.count() == 3
    ranges = spark.createDataFrame([(START.date() + dt.timedelta(a), START.date() + dt.timedelta(b)) for a, b in ((0, 0), (0, 2), (2, 2))],
                                   "first_day date, last_day date")
    got = {(r.last_day - r.first_day).days + 10 * (r.first_day - START.date()).days: r.contacts_est for r in reach_between(days, ranges).collect()}
    for key, exact in {0: 3000, 2: 4000, 20: 2000}.items():
        assert abs(got[key] - exact) <= 0.05 * exact
