"""Carrier scorecard, variance rollup, invoice lag profile and plan accuracy on small hand-made
inputs, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from costbridge.operators import analysis, reports
from costbridge.plans.review import Review
from costbridge.sources.accept import accept_costs, accept_plan, accept_shipments
from tests.builders import WEEK, cost, frames, plan, shipment

WEEK2 = WEEK + dt.timedelta(days=7)


@pytest.fixture(scope="module")
def review(spark):
    ships = [
        shipment("A1", "AAA1->BBB1", 100, carrier="C1", planned_days=2, actual_days=3, on_time=0),
        shipment("A2", "AAA1->BBB1", 50, carrier="C2"),
        shipment("A3", "AAA1->BBB1", 40, week=WEEK2, carrier="C1"),
        shipment("B1", "CCC1->DDD1", 30, region="West", carrier="C1", planned_days=3,
                 actual_days=2),
        # C2's only other shipment has no invoice.
        shipment("B2", "CCC1->DDD1", 20, region="West", carrier="C2"),
    ]
    costs = [
        cost("A1", "230.00", ("200.00", "20.00", "10.00")),
        cost("A2", "100.00", ("90.00", "10.00", "0.00")),
        cost("A3", "90.00", ("80.00", "5.00", "5.00")),
        cost("B1", "60.00", ("50.00", "4.00", "6.00")),
    ]
    plans = [
        plan("AAA1->BBB1", 140, "280.00"),
        plan("AAA1->BBB1", 50, "100.00", week=WEEK2),
        plan("CCC1->DDD1", 50, "100.00", region="West"),
        # Planned with no volume: its volume and rate split is null.
        plan("EEE1->FFF1", 0, "0.00", region="West"),
    ]
    s, c, p = frames(spark, ships, costs, plans)
    return Review.from_loads(accept_shipments(s), accept_costs(c), accept_plan(p))


def test_carrier_scorecard(review):
    rows = {r["carrier"]: r.asDict() for r in analysis.carrier_scorecard(review.detail).collect()}
    c1, c2 = rows["C1"], rows["C2"]
    assert (c1["lanes_served"], c1["shipment_count"], c1["actual_units"], c1["costed_units"]) \
        == (2, 3, 170, 170)
    assert c1["actual_cost"] == Decimal("380.00")
    assert c1["costed_cost_per_unit"] == Decimal("2.2353")  # 380 / 170
    assert (c1["on_time_shipments"], c1["on_time_rate_pct"]) == (2, Decimal("66.7"))
    assert c1["avg_transit_delay_days"] == Decimal("0.00")  # (+1 + 0 - 1) / 3
    assert c1["accessorial_cost"] == Decimal("21.00")
    assert c1["accessorial_share_pct"] == Decimal("5.5")  # 21 / 380
    assert c1["missing_cost_shipments"] == 0
    assert (c2["lanes_served"], c2["shipment_count"], c2["actual_units"], c2["costed_units"]) \
        == (2, 2, 70, 50)
    assert c2["costed_cost_per_unit"] == Decimal("2.0000")  # the uninvoiced units are left out
    assert c2["accessorial_share_pct"] == Decimal("0.0")
    assert c2["missing_cost_shipments"] == 1


def test_variance_rollup(review):
    rows = reports.variance_rollup(review.bridge).collect()
    by_level = {}
    for r in rows:
        by_level.setdefault(r["rollup_level"], []).append(r)
    assert {k: len(v) for k, v in by_level.items()} == {"lane": 4, "region": 3, "network": 2,
                                                        "period": 1}
    period = by_level["period"][0]
    assert (period["week_start"], period["region"], period["lane"]) == (None, None, None)
    assert period["lane_weeks"] == 4
    assert (period["planned_units"], period["actual_units"]) == (240, 240)
    assert period["planned_cost"] == Decimal("480.00")
    assert period["actual_cost"] == Decimal("480.00")
    assert period["total_variance"] == Decimal("0.00")
    assert period["missing_cost_shipments"] == 1
    for r in rows:
        parts = [r[c] or 0 for c in ("volume_variance", "rate_variance", "unsplit_variance")]
        assert abs(r["total_variance"] - sum(parts)) <= Decimal("0.01") * r["lane_weeks"]
    west = [r for r in by_level["region"] if r["region"] == "West"][0]
    # West: CCC1->DDD1 cost 60 against 100 plan; the empty lane adds nothing.
    assert (west["week_start"], west["lane_weeks"]) == (WEEK, 2)
    assert west["total_variance"] == Decimal("-40.00")
    # Sums skip the empty lane's null split.
    lane_rows = {(r["week_start"], r["lane"]): r for r in by_level["lane"]}
    assert lane_rows[(WEEK, "EEE1->FFF1")]["volume_variance"] is None
    network = {r["week_start"]: r for r in by_level["network"]}
    total = sum(r["total_variance"] for r in by_level["lane"] if r["week_start"] == WEEK)
    assert network[WEEK]["total_variance"] == total


def test_invoice_lag_profile(spark):
    shipped = dt.datetime.combine(WEEK, dt.time(8), dt.timezone.utc)  # as the builder ships
    ships = [shipment(sid, "AAA1->BBB1", 10, carrier="C1") for sid in ("L1", "L2", "L3", "L4")]
    ships.append(shipment("L5", "AAA1->BBB1", 10, carrier="C1"))  # never invoiced
    costs = [
        cost("L1", "10.00", invoiced=shipped + dt.timedelta(days=7)),              # 7 days
        cost("L2", "10.00", invoiced=shipped + dt.timedelta(days=14, hours=23)),   # 14 days
        cost("L3", "10.00", invoiced=shipped + dt.timedelta(days=30)),             # 30 days
        cost("L4", "10.00", invoiced=shipped - dt.timedelta(hours=1)),             # day -1
    ]
    s, c, _ = frames(spark, ships, costs, [])
    row = analysis.invoice_lag_profile(accept_shipments(s).accepted, accept_costs(c).accepted).first()
    assert row["invoiced_shipments"] == 4
    assert row["avg_invoice_lag_days"] == Decimal("12.50")  # (7 + 14 + 30 - 1) / 4
    assert row["max_invoice_lag_days"] == 30
    assert row["within_7_days_pct"] == Decimal("50.0")
    assert row["within_14_days_pct"] == Decimal("75.0")
    assert row["invoiced_before_shipping"] == 1


def test_plan_accuracy_history(spark):
    from costbridge.operators import findings
    ships = [shipment("P1", "AAA1->BBB1", 100), shipment("P2", "AAA1->BBB1", 100, week=WEEK2),
             shipment("P3", "AAA1->BBB1", 100, week=WEEK2 + dt.timedelta(days=7)),
             # A week with a missing invoice is left out of the comparison.
             shipment("P4", "AAA1->BBB1", 100, week=WEEK2 + dt.timedelta(days=14))]
    costs = [cost("P1", "220.00"), cost("P2", "190.00"), cost("P3", "200.00")]
    plans = [plan("AAA1->BBB1", 100, "200.00", week=WEEK + dt.timedelta(days=7 * i))
             for i in range(4)]
    plans.append(plan("CCC1->DDD1", 100, "200.00", region="West"))  # never shipped
    s, c, p = frames(spark, ships, costs, plans)
    review = Review.from_loads(accept_shipments(s), accept_costs(c), accept_plan(p))
    rows = findings.plan_accuracy_history(review.bridge).collect()
    assert len(rows) == 1
    row = rows[0]
    # Week errors against the 2.0000 plan rate: +10.00 %, -5.00 %, 0.00 %.
    assert row["weeks_compared"] == 3
    assert row["mean_abs_rate_error_pct"] == Decimal("5.00")
    assert row["mean_rate_bias_pct"] == Decimal("1.67")
    assert row["max_abs_rate_error_pct"] == Decimal("10.00")
    assert (row["weeks_above_plan_rate"], row["weeks_below_plan_rate"]) == (1, 1)
