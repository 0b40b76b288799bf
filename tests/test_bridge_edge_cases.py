"""Lane-week edge cases of the variance bridge, its labels and the actuals,
with answers derived by hand from the definitions."""

from __future__ import annotations

from decimal import Decimal

import pytest

from costbridge.plans.review import Review
from costbridge.sources.accept import accept_costs, accept_plan, accept_shipments
from tests.builders import cost, frames, plan, shipment

# (case, plan units, plan cost, shipments as (units, total cost or None),
#  total, volume, rate, label)
CASES = [
    ("E01", 100, "200.00", [(100, "230.00")], "30.00", "0.00", "30.00", "Rate pressure"),
    ("E02", 100, "200.00", [(110, "180.00")], "-20.00", "20.00", "-40.00", "Rate favorability"),
    ("E03", 100, "200.00", [(150, "310.00")], "110.00", "100.00", "10.00", "Volume above plan"),
    ("E04", 100, "200.00", [(50, "110.00")], "-90.00", "-100.00", "10.00", "Volume below plan"),
    ("E05", 100, "200.00", [(90, "200.00")], "0.00", "-20.00", "20.00", "Rate pressure"),
    ("E06", 100, "200.00", [(100, "200.00")], "0.00", "0.00", "0.00", "Volume below plan"),
    ("E07", 100, "200.00", [(60, "120.00"), (40, None)], "-80.00", "0.00", "-80.00",
     "Data quality: missing cost record"),
    ("E08", 100, "200.00", [(100, None)], "-200.00", "0.00", "-200.00",
     "Data quality: missing cost record"),
    ("E09", 100, "200.00", [], "-200.00", "-200.00", "0.00", "Volume below plan"),
    ("E10", 0, "0.00", [(10, "25.00")], "25.00", None, None, "Volume below plan"),
    ("E11", 8, "1.00", [(9, "2.00")], "1.00", "0.13", "0.88", "Rate pressure"),
    ("E12", 8, "1.00", [(7, "0.50")], "-0.50", "-0.13", "-0.38", "Rate favorability"),
    ("E13", 3000, "1000.00", [(6000, "2000.00")], "1000.00", "1000.00", "0.00",
     "Volume above plan"),
    ("E14", 100, "200.00", [(0, "50.00")], "-150.00", "-200.00", "50.00", "Volume below plan"),
]


@pytest.fixture(scope="module")
def review(spark):
    ships, costs, plans = [], [], []
    for case, up, cp, rows, *_ in CASES:
        lane = f"{case}->DEST"
        plans.append(plan(lane, up, cp))
        for i, (units, total) in enumerate(rows):
            sid = f"{case}-{i}"
            ships.append(shipment(sid, lane, units))
            if total is not None:
                costs.append(cost(sid, total))
    s, c, p = frames(spark, ships, costs, plans)
    return Review.from_loads(accept_shipments(s), accept_costs(c), accept_plan(p))


def _dec(v):
    return None if v is None else Decimal(v)


@pytest.mark.parametrize("case", CASES, ids=[c[0] for c in CASES])
def test_bridge_and_label(review, case):
    name, _, _, _, total, volume, rate, label = case
    row = review.drivers.where(f"lane = '{name}->DEST'").collect()
    assert len(row) == 1
    row = row[0]
    assert row.total_variance == _dec(total)
    assert row.volume_variance == _dec(volume)
    assert row.rate_variance == _dec(rate)
    assert row.driver_note == label


def test_missing_cost_rates(review):
    actuals = {r.lane: r for r in review.actuals.collect()}
    e7, e8, e14 = actuals["E07->DEST"], actuals["E08->DEST"], actuals["E14->DEST"]
    assert (e7.reported_cost_per_unit, e7.costed_cost_per_unit) == (Decimal("1.2000"), Decimal("2.0000"))
    assert (e8.reported_cost_per_unit, e8.costed_cost_per_unit) == (Decimal("0.0000"), None)
    assert (e14.reported_cost_per_unit, e14.costed_cost_per_unit) == (None, None)


def test_parts_miss_total_by_at_most_a_cent(review):
    for r in review.bridge.where("volume_variance IS NOT NULL").collect():
        assert abs(r.volume_variance + r.rate_variance - r.total_variance) <= Decimal("0.01")


def test_plan_only_row_has_null_actual_ratios(review):
    row = review.plan_actual.where("lane = 'E09->DEST'").first()
    assert row.shipment_count == 0 and row.actual_units == 0
    assert row.actual_cost_per_unit is None and row.on_time_rate_pct is None
    assert row.avg_actual_transit_days is None


def test_zero_plan_gives_null_percent_and_rate(review):
    row = review.plan_actual.where("lane = 'E10->DEST'").first()
    assert row.cost_variance_pct is None and row.plan_cost_per_unit is None
    assert row.cost_variance == Decimal("25.00")
