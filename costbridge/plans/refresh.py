"""Bring a published review up to date by rebuilding the weeks that changed.

The published lane-week results lie in one part for each week. Records that came
in since name the weeks they touch; only those weeks are joined and summed again,
and only their parts are replaced. The weekly summary, the variance bridge and
the top drivers are then read from all parts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costbridge.plans.as_of import as_of_review
from costbridge.plans.review import Review
from costbridge.streaming.keyed import replace_parts


def publish_lane_weeks(review: Review, path: str) -> None:
    """Write the review's lane-week results to the new folder ``path``, a part for each week."""
    review.plan_actual.repartition("week_start").write.partitionBy("week_start").parquet(path)


def published(review: Review, path: str) -> Review:
    """The review with the lane-week results published at ``path`` in place of its own."""
    schema = review.plan_actual.schema
    result = Review(review.shipments, review.costs, review.plan)
    result.plan_actual = review.plan.sparkSession.read.schema(schema).parquet(path).select(*schema.names)
    return result


def arrivals(review: Review, since: dt.datetime) -> DataFrame:
    """(week_start, new_shipments, new_invoices) of the weeks that records from ``since`` on touch.

    An invoice touches the week of the accepted shipment that it names.
    """
    moment = F.timestamp_micros(F.lit(int(since.timestamp() * 1_000_000)))

    def counted(rows: DataFrame, shipments: Column | int, invoices: Column | int) -> DataFrame:
        return rows.select("week_start", F.lit(shipments).alias("s"), F.lit(invoices).alias("i"))

    ships = review.shipments.where(F.col("received_at") >= moment)
    costs = review.costs.where(F.col("invoiced_at") >= moment).select("shipment_id").join(
        review.shipments.select("shipment_id", "week_start"), "shipment_id")
    return counted(ships, 1, 0).unionByName(counted(costs, 0, 1)).groupBy("week_start").agg(
        F.sum("s").alias("new_shipments"), F.sum("i").alias("new_invoices"))


def refresh(review: Review, path: str, weeks: list[dt.date]) -> Review:
    """Rebuild the lane-week results of ``weeks`` at ``path``; the review as published now."""
    if weeks:
        changed = F.col("week_start").isin(weeks)
        part = Review(review.shipments.where(changed), review.costs, review.plan.where(changed))
        replace_parts(part.plan_actual, path, "week_start")
    return published(review, path)


def refresh_changed_weeks(spark: SparkSession, folder: str, out_dir: str, published_at: dt.datetime) -> DataFrame:
    """Publish the review as of ``published_at`` below the new folder ``out_dir``, then refresh it.

    Returns a row for each plan week: what arrived since, whether it was rebuilt, and
    its cost and missing invoices before and after.
    """
    lane_weeks, review = f"{out_dir}/lane_weeks", Review.load(spark, folder)
    publish_lane_weeks(as_of_review(spark, folder, published_at), lane_weeks)
    published(review, lane_weeks).weekly.write.parquet(f"{out_dir}/published/weekly_wbr_summary")
    arrivals(review, published_at).write.parquet(f"{out_dir}/arrivals")
    new = spark.read.parquet(f"{out_dir}/arrivals")
    now = refresh(review, lane_weeks, [r.week_start for r in new.select("week_start").collect()])
    for name, report in (("weekly_wbr_summary", now.weekly), ("variance_bridge", now.bridge),
                         ("top_variance_drivers", now.top_drivers)):
        report.write.parquet(f"{out_dir}/refreshed/{name}")
    before = spark.read.parquet(f"{out_dir}/published/weekly_wbr_summary").select(
        "week_start", F.col("actual_cost").alias("actual_cost_before"),
        F.col("missing_cost_shipments").alias("missing_cost_before"))
    count = {c: F.coalesce(c, F.lit(0).cast("long")) for c in ("new_shipments", "new_invoices")}
    return (spark.read.parquet(f"{out_dir}/refreshed/weekly_wbr_summary").join(before, "week_start")
            .join(new, "week_start", "left")
            .select("week_start", (count["new_shipments"] + count["new_invoices"] > 0).alias("rebuilt"),
                    *[value.alias(name) for name, value in count.items()], "actual_cost_before", "actual_cost",
                    "missing_cost_before", "missing_cost_shipments", "prior_week_cost_change"))
