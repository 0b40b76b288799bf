"""Reports and findings of a small review whose answers were worked out by hand.

Lane A plans 100 units for 200.00 a week, lane B 100 units for 100.00. The third
week has no plan and no shipments, the last one a plan alone.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from costbridge.operators import findings, quality, reports
from costbridge.plans.review import Review
from costbridge.sources.accept import accept_costs, accept_plan, accept_shipments
from tests.builders import cost, frames, plan, shipment

W1, W2, W4, W5 = (dt.date(2026, 1, 5) + dt.timedelta(weeks=k) for k in (0, 1, 3, 4))
A, B = "AAA1->XXX1", "BBB1->XXX1"
# Week, lane, units, invoiced total.
SHIPPED = [(W1, A, 100, "260.00"), (W1, B, 160, "160.00"), (W2, A, 100, "230.00"), (W2, B, 40, "40.00"),
           (W4, A, 100, None), (W4, B, 100, "90.00")]


@pytest.fixture(scope="module")
def review(spark):
    s, c, p = frames(
        spark, [shipment(f"S{i}", lane, units, week=week) for i, (week, lane, units, _) in enumerate(SHIPPED)],
        [cost(f"S{i}", total) for i, (*_, total) in enumerate(SHIPPED) if total],
        [plan(A, 100, "200.00", week=w) for w in (W1, W2, W4, W5)] + [plan(B, 100, "100.00", week=w) for w in (W1, W2, W4)])
    return Review.from_loads(accept_shipments(s), accept_costs(c), accept_plan(p))


def money(*values: str | None) -> tuple:
    return tuple(None if v is None else Decimal(v) for v in values)


def test_weeks_follow_the_week_before_them_across_a_gap(review):
    got = {r.week_start: (r.cost_variance, r.prior_week_actual_cost, r.prior_week_cost_change)
           for r in review.weekly.collect()}
    assert got == {W1: money("120", None, None), W2: money("-30", "420", "-150"),
                   W4: money("-210", "270", "-180"), W5: money("-200", "90", "-90")}


def test_top_drivers_rank_ties_by_week_and_lane(review):
    got = [(r.variance_rank, r.week_start, r.lane, int(r.total_variance), r.driver_note)
           for r in review.top_drivers.orderBy("variance_rank").collect()]
    assert got == [
        (1, W4, A, -200, "Data quality: missing cost record"), (2, W5, A, -200, "Volume below plan"),
        (3, W1, A, 60, "Rate pressure"), (4, W1, B, 60, "Volume above plan"), (5, W2, B, -60, "Volume below plan"),
        (6, W2, A, 30, "Rate pressure"), (7, W4, B, -10, "Rate favorability")]
    three = reports.top_variance_drivers(review.drivers, 3).collect()
    assert [r.variance_rank for r in three] == [1, 2, 3]


def test_findings(review):
    latest, = findings.latest_week_snapshot(review.weekly).collect()
    assert (latest.week_start, latest.prior_week_actual_cost) == (W4, Decimal(270))
    worst, = findings.worst_variance_week(review.weekly).collect()
    assert (worst.week_start, worst.cost_variance) == (W1, Decimal(120))
    operating = findings.top_operating_drivers(review.drivers, 2).orderBy("variance_rank").collect()
    assert [(r.variance_rank, r.week_start, r.lane) for r in operating] == [(1, W5, A), (2, W1, A)]
    shares = {(r.week_start, r.lane): r.share_pct for r in findings.variance_concentration(review.bridge).collect()}
    assert shares == {(W1, A): 50, (W1, B): 50, (W2, A): 100}
    pressed, = findings.recurring_rate_pressure(review.drivers).collect()
    assert tuple(pressed) == ("East", A, 2, Decimal(90), W1, W2)
    assert findings.recurring_rate_pressure(review.drivers, 3).count() == 0


def test_input_checks(spark, review):
    s, c, p = frames(
        spark, [shipment("S1", A, 1, carrier=None), shipment("S2", A, 1, carrier=None, on_time=None), shipment("S3", A, 1)],
        [cost("S1", "10.00", ("9.00", "0.50", "0.49")), cost("S2", "10.00", ("9.00", "0.50", "0.48")),
         cost("S3", "10.00", ("9.00", "0.50", "0.53")), cost("S4", None, ("1.00", "0.00", "0.00"))], [plan(A, 1, "1.00")])
    nulls = {(r.table_name, r.column_name): r.null_rows for r in quality.check_required_columns(s, c, p).collect()}
    assert len(nulls) == 24
    assert {k: n for k, n in nulls.items() if n} == {
        ("shipments", "carrier"): 2, ("shipments", "on_time_flag"): 1, ("actual_costs", "total_cost"): 1}
    # A cent is let pass, two are not; the sign says which side is larger.
    issues = quality.cost_reconciliation_issues(accept_costs(c).accepted).collect()
    assert {r.shipment_id: r.difference for r in issues} == {"S2": Decimal("0.02"), "S3": Decimal("-0.03")}
