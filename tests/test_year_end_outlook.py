"""The year-end outlook: its known parts worked out by hand, its estimates against how the year closed."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from costbridge.operators import planning
from costbridge.plans import jobs
from costbridge.plans.review import Review
from tests.conftest import data_root


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_outlook_comes_closer_than_the_plan(spark, name):
    folder = os.path.join(data_root(), name)
    rows = {(r.region, r.lane): r for r in jobs.year_end_outlook(spark, folder).collect()}
    year = Review.load(spark, folder).plan_actual.where("week_start between '2026-01-05' and '2026-12-28'")
    closed = {(r[0], r[1]): (r[2] or 0, r[3]) for r in year.groupBy("region", "lane").agg(
        {"actual_cost": "sum", "planned_cost": "sum"}).select(
            "region", "lane", "sum(actual_cost)", "sum(planned_cost)").collect()}
    assert set(rows) == set(closed)
    for key, row in rows.items():
        assert row.planned_cost == closed[key][1]
        assert row.accrued_cost >= 0 and row.remaining_cost >= 0
        assert row.outlook_cost == row.cost_to_date + row.accrued_cost + row.remaining_cost
        assert row.outlook_variance == row.outlook_cost - row.planned_cost
    missed = sum(abs(r.outlook_cost - closed[k][0]) for k, r in rows.items())
    plan_missed = sum(abs(r.planned_cost - closed[k][0]) for k, r in rows.items())
    assert missed < plan_missed, float(missed / plan_missed)


def test_outlook_of_small_lanes(spark):
    """A lane at twice its plan, one that only begins, and a week outside the year."""
    week = [dt.date(2026, 1, 5) + dt.timedelta(weeks=i) for i in range(3)]
    rows = [(week[0], "R", "A", Decimal(100), Decimal(150)), (week[1], "R", "A", Decimal(100), None),
            (week[1], "R", "B", Decimal(40), None), (dt.date(2025, 12, 29), "R", "A", Decimal(7), Decimal(7))]
    known = spark.createDataFrame(
        rows, "week_start date, region string, lane string, planned_cost decimal(18,2), actual_cost decimal(18,2)")
    due = spark.createDataFrame([(week[0], "R", "A", Decimal(50)), (week[0], "R", "C", Decimal(9))],
                                "week_start date, region string, lane string, estimated_cost decimal(18,2)")
    got = {r.lane: tuple(map(float, r[2:])) for r in planning.year_end_outlook(
        known, due, week[1], week[0], week[2]).collect()}
    assert got == {"A": (200, 150, 50, 200, 400, 200), "B": (40, 0, 0, 80, 80, 40)}
    assert planning.year_end_outlook(known.where("false"), due, week[1], week[0], week[2]).count() == 0


def test_chances_of_a_late_invoice(spark):
    """Of ten old shipments six are invoiced in their second week, two in their fifth and two never."""
    start = dt.date(2026, 1, 5)
    shipments = spark.createDataFrame([(str(i), start) for i in range(10)] + [("new", dt.date(2026, 6, 29))],
                                      "shipment_id string, week_start date")
    days = [8] * 6 + [30] * 2
    costs = spark.createDataFrame(
        [(str(i), dt.datetime(2026, 1, 5, 12, tzinfo=dt.timezone.utc) + dt.timedelta(days=d)) for i, d in enumerate(days)],
        "shipment_id string, invoiced_at timestamp")
    got = planning.invoice_chances(shipments, costs, dt.date(2026, 7, 6), settled=6)
    assert got == [0.8, 0.8, 0.5, 0.5, 0.5, 0.0, 0.0]
    assert planning.invoice_chances(shipments.where("false"), costs, dt.date(2026, 7, 6), settled=1) == [1.0, 1.0]
