"""Rates, accruals, drafted plans and plain feeds on small inputs, against brute force or by hand."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest

from costbridge.operators import findings, planning, pricing, settlement
from costbridge.plans.review import Review
from costbridge.sources.accept import accept_costs, accept_plan, accept_shipments
from tests.builders import WEEK, cost, frames, plan, shipment

WEEK2 = WEEK + dt.timedelta(days=7)


def reviewed(spark, ships, costs, plans=()):
    s, c, p = frames(spark, ships, costs, list(plans))
    return Review.from_loads(accept_shipments(s), accept_costs(c), accept_plan(p))


def rounded(value: Fraction, places: int = 4) -> Decimal:
    whole = (abs(value) * 10 ** places * 2 + 1) // 2
    return Decimal(int(whole) * (1 if value >= 0 else -1)).scaleb(-places)


def test_rate_change_equals_exact_fractions(spark, odd_dir):
    detail = Review.load(spark, odd_dir).detail
    parts = ["linehaul_cost", "fuel_surcharge", "accessorial_cost", "total_cost"]
    sums = defaultdict(lambda: defaultdict(lambda: [0] * 5))
    for r in detail.where("missing_cost_flag = 0 and units > 0").collect():
        cell = sums[r.region, r.lane, r.week_start][r.carrier]
        for i, value in enumerate([r.units, *[Fraction(r[p]) for p in parts]]):
            cell[i] += value
    want = {}
    last = {}
    for region, lane, week in sorted(sums):
        now, was = sums[region, lane, week], last.get((region, lane))
        last[region, lane] = now
        if was is None:
            continue
        (u, *new), (pu, *old) = ([sum(x) for x in zip(*cells.values())] for cells in (now, was))
        linehaul, fuel, accessorial, total = (Fraction(a) / u - Fraction(b) / pu for a, b in zip(new, old))
        own = sum((Fraction(now[c][0], u) * (now[c][1] / now[c][0] - was[c][1] / was[c][0])
                   for c in now if c in was), Fraction(0))
        want[week, region, lane] = tuple(rounded(Fraction(x)) for x in (
            new[3] / u, total, linehaul - own, own, fuel, accessorial, total - linehaul - fuel - accessorial))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in pricing.explain_rate_change(detail).collect()}
    assert len(got) > 10
    assert got == want


def test_rate_index_gives_back_every_margin(spark, odd_dir):
    rows = [("A", "L1", 100, "200.00"), ("B", "L1", 50, "150.00"), ("A", "L2", 10, "30.00"),
            ("B", "L2", 70, "260.00"), ("C", "L3", 5, "50.00"), ("D", "L4", 5, "10.00"), ("D", "L3", 5, "60.00")]
    review = reviewed(spark, [shipment(f"S{i}", lane, u, carrier=c) for i, (c, lane, u, _) in enumerate(rows)],
                      [cost(f"S{i}", total) for i, (*_, total) in enumerate(rows)])
    found = {r.carrier: r for r in pricing.carrier_rate_index(review.detail).collect()}
    index = {c: r.rate_index for c, r in found.items()}
    lanes = {x[1] for x in rows}
    base = {n: sum(float(t) for _, m, _, t in rows if m == n) / sum(u * index[c] for c, m, u, _ in rows if m == n)
            for n in lanes}
    for c, r in found.items():
        like = sum(u * base[n] for k, n, u, _ in rows if k == c)
        assert r.like_for_like_cost == pytest.approx(like)
        assert index[c] * like == pytest.approx(float(r.actual_cost))
    # Two groups of carriers without a common lane, each with a mean of 1.
    for linked in ("AB", "CD"):
        assert sum(found[c].units * (index[c] - 1) for c in linked) == pytest.approx(0)
    assert pricing.carrier_rate_index(review.detail.limit(0)).count() == 0


def test_accruals_follow_lane_and_fall_back(spark):
    ships = [shipment("S1", "AAA1->BBB1", 100), shipment("S2", "AAA1->BBB1", 50),
             shipment("S3", "CCC1->DDD1", 10), shipment("S4", "EEE1->FFF1", 10, region="West")]
    due = {r.shipment_id: r.estimated_cost for r in settlement.accrue_missing_costs(
        reviewed(spark, ships, [cost("S1", "200.00")]).detail).collect()}
    assert due == {"S2": Decimal("100.00"), "S3": Decimal("20.00"), "S4": Decimal("20.00")}
    nothing = settlement.accrue_missing_costs(reviewed(spark, ships, []).detail).collect()
    assert {r.estimated_cost for r in nothing} == {Decimal("0.00")}


def test_drafted_plan_repeats_a_steady_lane(spark):
    weeks = [WEEK + dt.timedelta(weeks=i) for i in range(-13, 1)]
    ships = [shipment(f"S{i}", "AAA1->BBB1", 100, week=w) for i, w in enumerate(weeks)]
    plans = [plan("AAA1->BBB1", 90, "90.00", week=weeks[0]), plan("CCC1->DDD1", 90, "90.00", week=weeks[0]),
             plan("EEE1->FFF1", 90, "90.00", week=WEEK)]
    review = reviewed(spark, ships, [cost(f"S{i}", "250.00") for i in range(14)], plans)
    rows = planning.draft_weekly_plan(review.actuals, review.plan, WEEK).collect()
    assert {(r.lane, r.planned_units, r.planned_cost, r.forecast_cost_per_unit) for r in rows} == {
        ("AAA1->BBB1", 100, Decimal("250.00"), Decimal("2.5000")), ("CCC1->DDD1", 0, Decimal("0.00"), None)}
    assert len(rows) == 26 and min(r.week_start for r in rows) == WEEK


def test_commentary_is_held_until_every_shipment_has_a_cost(spark):
    ships = [shipment("S1", "AAA1->BBB1", 100), shipment("S2", "CCC1->DDD1", 100),
             shipment("S3", "AAA1->BBB1", 100, week=WEEK2)]
    plans = [plan("AAA1->BBB1", 100, "150.00"), plan("CCC1->DDD1", 100, "900.00"),
             plan("AAA1->BBB1", 100, "150.00", week=WEEK2),
             plan("AAA1->BBB1", 100, "150.00", week=WEEK2 + dt.timedelta(days=7))]
    review = reviewed(spark, ships, [cost("S1", "200.00"), cost("S3", "200.00")], plans)
    rows = findings.weekly_commentary(review.weekly, findings.publish_readiness(review.actuals),
                                      review.drivers).orderBy("week_start").collect()
    assert [(r.publish_ready, r.uncosted_shipments, r.driver_lane, r.driver_variance) for r in rows] == [
        (False, 1, "AAA1->BBB1", Decimal("50.00")), (True, 0, "AAA1->BBB1", Decimal("50.00")),
        (False, 0, "AAA1->BBB1", Decimal("-150.00"))]
