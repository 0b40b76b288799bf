"""Causes of cost changes and levels of rates, against searches of every possibility."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations, permutations

import numpy as np
import pytest

from costbridge.operators import causes
from costbridge.plans import jobs, refresh
from costbridge.plans.review import Review
from tests.test_pricing_and_settlement import rounded


@pytest.fixture(scope="module")
def review(spark, odd_dir):
    return Review.load(spark, odd_dir)


def cheapest_cut(rate: list[Fraction], weight: list[int]) -> tuple[float, int]:
    """Least error with its price and number of runs, over all cuts of a short series."""
    n = len(rate)
    moved = [(b - a) ** 2 / (Fraction(1, u) + Fraction(1, v)) for a, b, u, v in zip(rate, rate[1:], weight, weight[1:])]
    price = 3 * math.log(n) * float(sum(moved) / len(moved)) if moved else 0.0
    best = []
    for k in range(n):
        for cuts in combinations(range(1, n), k):
            error = Fraction(0)
            for a, b in zip((0, *cuts), (*cuts, n)):
                level = sum(r * w for r, w in zip(rate[a:b], weight[a:b])) / sum(weight[a:b])
                error += sum(w * (r - level) ** 2 for r, w in zip(rate[a:b], weight[a:b]))
            best.append((float(error) + (k + 1) * price, (0, *cuts)))
    least = min(best)[0]
    return min((len(cuts), cuts) for total, cuts in best if total <= least * (1 + 1e-9) + 1e-12)[1]


def test_overrun_segments_equal_a_full_search(spark, review):
    path = [tuple(r) for r in causes.rate_overruns(review.detail, review.plan).collect()]
    weeks = defaultdict(list)
    for week, *cell, overrun in path:
        weeks[week].append((cell, overrun))
    want = set()
    for week, cells in weeks.items():
        total, sums = sum(o for _, o in cells), defaultdict(lambda: [0, 0])
        for cell, overrun in cells:
            for n in range(1, 5):
                for held in combinations(range(4), n):
                    found = sums[tuple(cell[k] if k in held else None for k in range(4))]
                    found[0] += 1
                    found[1] += overrun
        large = {s: v for s, v in sums.items() if 10 * v[1] >= total}
        for segment, (count, overrun) in large.items():
            if not any(other != segment and all(a is None or a == b for a, b in zip(segment, other)) for other in large):
                want.add((week, *segment, count, overrun, rounded(Fraction(100 * overrun) / Fraction(total), 1)))
    rows = causes.locate_weekly_overrun(spark.createDataFrame(
        path, "week_start date, region string, lane string, carrier string, ship_mode string, overrun decimal(18,2)"))
    got = [tuple(r) for r in rows.collect()]
    assert set(got) == want and len(got) == len(want) > 20


def test_cost_change_effects_equal_all_orders(spark, review):
    cells = defaultdict(lambda: defaultdict(lambda: np.zeros(4)))
    for r in review.detail.where("missing_cost_flag = 0 and units > 0").collect():
        fuel, accessorial, total = float(r.fuel_surcharge), float(r.accessorial_cost), float(r.total_cost)
        cells[r.week_start][r.region, r.lane, r.carrier] += [r.units, total - fuel - accessorial, fuel, accessorial]
    order = sorted(cells)
    rows = {r.week_start: r for r in causes.explain_weekly_cost_change(review.detail).collect()}
    assert sorted(rows) == order[1:]
    for prior, week in list(zip(order, order[1:]))[::12]:
        sides = cells[prior], cells[week]
        keys = sorted(set(sides[0]) | set(sides[1]))
        data = [np.array([side.get(k, np.zeros(4)) for k in keys]) for side in sides]
        number = {lane: i for i, lane in enumerate(sorted({k[:2] for k in keys}))}
        lane_of = np.array([number[k[:2]] for k in keys])
        lanes = [np.bincount(lane_of, d[:, 0], len(number)) for d in data]
        with np.errstate(divide="ignore", invalid="ignore"):
            share = [d[:, 0] / x[lane_of] for d, x in zip(data, lanes)]
            rate = [d[:, 1:] / d[:, :1] for d in data]
        share = [np.where(np.isnan(a), b, a) for a, b in (share, share[::-1])]
        rate = [np.where(np.isnan(a), b, a) for a, b in (rate, rate[::-1])]

        def cost(on: list[int]) -> float:
            mix = lanes[on[1]] / lanes[on[1]].sum()
            charges = sum(rate[on[3 + k]][:, k] for k in range(3))
            return lanes[on[0]].sum() * (mix[lane_of] * share[on[2]] * charges).sum()

        effects = np.zeros(6)
        for turn in permutations(range(6)):
            on = [0] * 6
            for factor in turn:
                was = cost(on)
                on[factor] = 1
                effects[factor] += (cost(on) - was) / 720
        r = rows[week]
        assert [float(x) for x in r[3:]] == pytest.approx(effects.tolist(), abs=0.011)
        assert float(r.cost_change) == pytest.approx(effects.sum(), abs=0.01)
        assert float(r.actual_cost) == pytest.approx(data[1][:, 1:].sum(), abs=0.01)


def test_refresh_equals_a_full_rebuild_and_then_rests(spark, odd_dir, tmp_path):
    moment = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
    rows = refresh.refresh_changed_weeks(spark, odd_dir, str(tmp_path / "pack"), moment).collect()
    assert {r.rebuilt for r in rows} == {True, False}
    assert all(r.actual_cost == r.actual_cost_before for r in rows if not r.rebuilt)
    review = Review.load(spark, odd_dir)
    for name, want in (("weekly_wbr_summary", review.weekly), ("variance_bridge", review.bridge),
                       ("top_variance_drivers", review.top_drivers)):
        got = spark.read.parquet(str(tmp_path / "pack" / "refreshed" / name))
        assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0
    assert refresh.arrivals(review, dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)).count() == 0


def test_days_do_not_follow_the_session_time_zone(spark, odd_dir):
    def rows() -> list[list[str]]:
        return [sorted(map(str, getattr(jobs, name)(spark, odd_dir).collect()))
                for name in ("constant_currency_bridge", "week_cost_development")]

    want = rows()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert rows() == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
