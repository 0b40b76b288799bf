"""Small hand-made inputs for edge-case tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from costbridge import schemas

WEEK = dt.date(2026, 1, 5)
UTC = dt.timezone.utc


def shipment(sid: str, lane: str, units: int, week: dt.date = WEEK, region: str = "East",
             carrier: str = "Carrier 01", on_time: int | None = 1, planned_days: int = 2,
             actual_days: int | None = 2, received: dt.datetime | None = None,
             remarks: str | None = None) -> tuple:
    shipped = dt.datetime.combine(week, dt.time(8), UTC)
    received = received or shipped + dt.timedelta(hours=3)
    origin, dest = lane.split("->") if "->" in lane else (lane[:4], lane[-4:])
    return (sid, week, region, lane, origin, dest, carrier, "Truckload", units, planned_days,
            actual_days, on_time, shipped, received, remarks)


def cost(sid: str, total: str | None, parts: tuple[str, str, str] | None = None,
         status: str = "Closed", invoiced: dt.datetime | None = None, invoice_id: int = 1) -> tuple:
    if parts is None and total is not None:
        parts = (total, "0.00", "0.00")
    lh, fuel, acc = (Decimal(p) if p is not None else None for p in (parts or (None, None, None)))
    invoiced = invoiced or dt.datetime(2026, 1, 20, tzinfo=UTC)
    return (sid, lh, fuel, acc, Decimal(total) if total is not None else None, status, invoiced,
            invoice_id)


def plan(lane: str, units: int, cost_: str, week: dt.date = WEEK, region: str = "East",
         forecast: str | None = None) -> tuple:
    rate = Decimal(forecast) if forecast else (Decimal(cost_) / units if units else Decimal(0))
    return (week, region, lane, units, Decimal(cost_), rate.quantize(Decimal("0.0001")))


def frames(spark: SparkSession, shipments: list, costs: list, plans: list
           ) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (spark.createDataFrame(shipments, schemas.SHIPMENTS),
            spark.createDataFrame(costs, schemas.COSTS),
            spark.createDataFrame(plans, schemas.PLAN))
