"""Headline findings of the review, each a small relation over a report.

These answer the questions a reviewer reads first: which week is the
headline, which week went worst, which lanes drive the variance once data
gaps are set aside, how concentrated the overrun is, which lanes keep
showing rate pressure and whether a week may be published at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costbridge.functions.measures import RATE_PRESSURE
from costbridge.functions.rounding import exact_ratio
from costbridge.operators.reports import top_variance_drivers


def latest_week_snapshot(weekly: DataFrame) -> DataFrame:
    """The summary row of the latest week with shipments.

    The prior-week columns were computed over all weeks before this choice,
    so the snapshot keeps its prior week.
    """
    return weekly.where(F.col("shipment_count") > 0).orderBy(F.col("week_start").desc()).limit(1)


def worst_variance_week(weekly: DataFrame) -> DataFrame:
    """The week with the highest signed cost variance; the earliest wins a tie."""
    return weekly.orderBy(F.col("cost_variance").desc_nulls_last(), F.col("week_start")).limit(1)


def top_operating_drivers(drivers: DataFrame, n: int = 10) -> DataFrame:
    """Top drivers after removing lane-weeks with missing cost, ranked among the rest."""
    return top_variance_drivers(drivers.where(F.col("missing_cost_shipments") == 0), n)


def variance_concentration(bridge: DataFrame) -> DataFrame:
    """Each over-plan lane's share of its week's gross unfavourable variance.

    The weekly totals are a separate aggregate joined back by week (a table
    of one row per week), instead of a window that would send a whole week
    to one task.
    """
    over = bridge.where(F.col("total_variance") > 0).select(
        "week_start", "region", "lane", "total_variance")
    weekly = over.groupBy("week_start").agg(
        F.sum("total_variance").cast("decimal(18,2)").alias("week_unfavorable_variance"))
    joined = over.join(weekly, "week_start")
    share = exact_ratio("total_variance", "week_unfavorable_variance", 1,
                        num_scale=2, den_scale=2, factor=100)
    return joined.select("week_start", "region", "lane", "total_variance",
                         "week_unfavorable_variance", share.alias("share_pct"))


def recurring_rate_pressure(drivers: DataFrame, min_weeks: int = 2) -> DataFrame:
    """Lanes labelled rate pressure in at least ``min_weeks`` weeks."""
    pressure = drivers.where(F.col("driver_note") == RATE_PRESSURE)
    per_lane = pressure.groupBy("region", "lane").agg(
        F.count(F.lit(1)).alias("rate_pressure_weeks"),
        F.sum("rate_variance").cast("decimal(18,2)").alias("rate_variance_total"),
        F.min("week_start").alias("first_week"),
        F.max("week_start").alias("last_week"))
    return per_lane.where(F.col("rate_pressure_weeks") >= min_weeks)


def publish_readiness(actuals: DataFrame) -> DataFrame:
    """Per shipping week, shipments missing cost and whether commentary may go out.

    Reads the lane-week actuals, so lanes without a plan row count too.
    """
    weekly = actuals.groupBy("week_start").agg(
        F.sum("shipment_count").alias("shipment_count"),
        F.sum("missing_cost_shipments").alias("missing_cost_shipments"))
    return weekly.select("*", (F.col("missing_cost_shipments") == 0).alias("publish_ready"))


def weekly_commentary(weekly: DataFrame, readiness: DataFrame, drivers: DataFrame) -> DataFrame:
    """Each week's headline figures, whether they may go out, and its main operating driver.

    The driver is the lane with the largest absolute variance among those whose
    shipments all have a cost. A week without shipments isn't ready.
    """
    first = Window.partitionBy("week_start").orderBy(F.abs("total_variance").desc(), "lane", "region")
    main = (drivers.where(F.col("missing_cost_shipments") == 0).withColumn("_rank", F.row_number().over(first))
            .where(F.col("_rank") == 1)
            .select("week_start", F.col("region").alias("driver_region"), F.col("lane").alias("driver_lane"),
                    F.col("total_variance").alias("driver_variance"),
                    F.col("volume_variance").alias("driver_volume_variance"),
                    F.col("rate_variance").alias("driver_rate_variance"), "driver_note"))
    ready = readiness.select("week_start", "publish_ready",
                             F.col("missing_cost_shipments").cast("long").alias("uncosted_shipments"))
    return (weekly.select("week_start", "unit_variance", "cost_variance", "prior_week_cost_change")
            .join(ready, "week_start", "left").join(main, "week_start", "left")
            .select("week_start", F.coalesce("publish_ready", F.lit(False)).alias("publish_ready"),
                    F.coalesce("uncosted_shipments", F.lit(0).cast("long")).alias("uncosted_shipments"),
                    "unit_variance", "cost_variance", "prior_week_cost_change", *main.columns[1:]))


def plan_accuracy_history(bridge: DataFrame) -> DataFrame:
    """How far each lane's planned cost per unit has missed its realised rate.

    Over the lane's fully costed weeks with units both planned and shipped:
    each week's rate error is (actual - plan) / plan in percent, rounded to
    0.01; per lane come the mean absolute error, the mean signed error (the
    plan's bias: positive when the lane keeps costing more than planned),
    the largest absolute error and the weeks above and below the plan rate.
    Lanes the plan misjudges persistently are the ones to re-plan first.
    Everything stays in exact decimals; the bridge has one row per lane-week.
    """
    weeks = bridge.where((F.col("actual_units") > 0) & (F.col("planned_units") > 0)
                         & (F.col("missing_cost_shipments") == 0))
    gap = "actual_cost_per_unit - plan_cost_per_unit"
    staged = weeks.select(
        "region", "lane", "actual_cost_per_unit", "plan_cost_per_unit",
        exact_ratio(gap, "plan_cost_per_unit", 2, 4, 4, 100).alias("_err"),
        exact_ratio(f"abs({gap})", "plan_cost_per_unit", 2, 4, 4, 100).alias("_abs_err"))
    sums = staged.where(F.col("_err").isNotNull()).groupBy("region", "lane").agg(
        F.count(F.lit(1)).alias("weeks_compared"), F.sum("_abs_err").alias("_abs_sum"),
        F.sum("_err").alias("_sum"), F.max("_abs_err").alias("max_abs_rate_error_pct"),
        F.count_if(F.col("actual_cost_per_unit") > F.col("plan_cost_per_unit"))
        .alias("weeks_above_plan_rate"),
        F.count_if(F.col("actual_cost_per_unit") < F.col("plan_cost_per_unit"))
        .alias("weeks_below_plan_rate"))
    return sums.select(
        "region", "lane", "weeks_compared",
        exact_ratio("_abs_sum", "weeks_compared", 2, 2, 0).alias("mean_abs_rate_error_pct"),
        exact_ratio("_sum", "weeks_compared", 2, 2, 0).alias("mean_rate_bias_pct"),
        "max_abs_rate_error_pct", "weeks_above_plan_rate", "weeks_below_plan_rate")
