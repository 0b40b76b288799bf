"""The review as it stood at a past moment.

Only records received before the moment are read: shipments by received_at
and invoices by invoiced_at, filtered before the acceptance rules run, so a
version or invoice that arrived later cannot win. The filter is on the scan
and reaches Parquet as a pushed predicate. The whole accepted plan is used.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from costbridge.plans.review import Review
from costbridge.sources.accept import accept_costs, accept_plan, accept_shipments
from costbridge.sources.tables import read_input


def as_of_review(spark: SparkSession, folder: str, as_of: dt.datetime) -> Review:
    """Review inputs restricted to records received before ``as_of`` (a UTC instant)."""
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    micros = int(as_of.timestamp() * 1_000_000)
    moment = F.timestamp_micros(F.lit(micros))
    shipments = read_input(spark, folder, "shipments").where(F.col("received_at") < moment)
    costs = read_input(spark, folder, "actual_costs").where(F.col("invoiced_at") < moment)
    plan = read_input(spark, folder, "weekly_plan")
    return Review.from_loads(accept_shipments(shipments), accept_costs(costs), accept_plan(plan))
