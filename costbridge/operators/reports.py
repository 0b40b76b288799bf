"""The weekly business review: from shipments and invoices to ranked drivers.

    shipments + invoices -> shipment_cost_detail -> lane_week_actuals
    plan + lane_week_actuals -> lane_week_plan_actual -> weekly_wbr_summary
                                                     -> variance_bridge -> classify_drivers
                                                                        -> top_variance_drivers

Only the shipment-to-invoice join runs at shipment grain. Actuals are
aggregated to lane-weeks (with map-side partial aggregation, so a hot lane
never reaches one reducer whole) before they meet the plan, and everything
after that runs at lane-week or week grain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costbridge.functions.measures import (classify_driver_note, cost_per_unit,
                                           plan_variance, service_level,
                                           volume_rate_split)
from costbridge.functions.rounding import exact_ratio, round_money
from costbridge.schemas import LANE_WEEK

SHIPMENT_COLUMNS = ["shipment_id", "week_start", "region", "lane", "origin_fc",
                    "destination_fc", "carrier", "ship_mode", "units",
                    "planned_transit_days", "actual_transit_days", "on_time_flag"]
COST_COLUMNS = ["linehaul_cost", "fuel_surcharge", "accessorial_cost", "total_cost",
                "invoice_status"]

WEEKLY_COLUMNS = ["week_start", "actual_units", "planned_units", "unit_variance",
                  "actual_cost", "planned_cost", "cost_variance", "cost_variance_pct",
                  "actual_cost_per_unit", "plan_cost_per_unit", "shipment_count",
                  "on_time_rate_pct", "missing_cost_shipments", "prior_week_actual_cost",
                  "prior_week_cost_change"]

BRIDGE_COLUMNS = ["week_start", "region", "lane", "planned_units", "actual_units",
                  "unit_variance", "planned_cost", "actual_cost", "total_variance",
                  "plan_cost_per_unit", "actual_cost_per_unit", "volume_variance",
                  "rate_variance", "missing_cost_shipments"]

DRIVER_COLUMNS = ["week_start", "region", "lane", "planned_units", "actual_units",
                  "planned_cost", "actual_cost", "total_variance", "volume_variance",
                  "rate_variance", "missing_cost_shipments", "driver_note"]


def shipment_cost_detail(shipments: DataFrame, costs: DataFrame) -> DataFrame:
    """Every accepted shipment with its accepted invoice, if any.

    A left join on shipment_id: both inputs hold one row per id, so it never
    fans out, and invoices naming no shipment drop out. missing_cost_flag
    marks shipments without an invoice row; their costed_units are 0 and
    their cost per unit is null.
    """
    invoice = costs.select("shipment_id", *COST_COLUMNS, F.lit(1).alias("_has_cost"))
    joined = shipments.select(*SHIPMENT_COLUMNS).join(invoice, "shipment_id", "left")
    missing = F.when(F.col("_has_cost").isNull(), F.lit(1)).otherwise(F.lit(0))
    return joined.select(
        *SHIPMENT_COLUMNS, *COST_COLUMNS,
        missing.alias("missing_cost_flag"),
        F.when(missing == 1, F.lit(0).cast("long")).otherwise(F.col("units")).alias("costed_units"),
        F.when(missing == 0, cost_per_unit("total_cost", "units"))
        .alias("shipment_cost_per_unit"),
    )


def lane_week_sums(detail: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Additive lane-week measures; every ratio is formed after the sums."""
    keys = keys or LANE_WEEK
    return detail.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("shipment_count"),
        F.sum("units").alias("actual_units"),
        F.sum("costed_units").alias("costed_units"),
        F.coalesce(F.sum("total_cost"), F.lit(0)).alias("_cost"),
        F.sum("on_time_flag").cast("long").alias("on_time_shipments"),
        F.sum("actual_transit_days").alias("_transit_days"),
        F.count("actual_transit_days").alias("_transit_rows"),
        F.sum("missing_cost_flag").cast("long").alias("missing_cost_shipments"),
    )


def lane_week_actuals(detail: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Volume, cost and service per lane-week (or per ``keys``).

    actual_cost counts missing invoices as zero while their units still
    count, so reported_cost_per_unit can look favourable; costed_cost_per_unit
    divides by the costed units only.
    """
    keys = keys or LANE_WEEK
    return actuals_from_sums(lane_week_sums(detail, keys), keys)


def actuals_from_sums(sums: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The lane-week measures from additive sums: shipment_count, actual_units,
    costed_units, _cost, on_time_shipments, _transit_days, _transit_rows and
    missing_cost_shipments per ``keys``."""
    keys = keys or LANE_WEEK
    cost = "_cost"
    return sums.select(
        *keys, "shipment_count", "actual_units", "costed_units",
        round_money(cost).alias("actual_cost"),
        "on_time_shipments",
        service_level("on_time_shipments", "shipment_count").alias("on_time_rate_pct"),
        exact_ratio("_transit_days", "_transit_rows", 2).alias("avg_actual_transit_days"),
        "missing_cost_shipments",
        cost_per_unit(cost, "actual_units").alias("reported_cost_per_unit"),
        cost_per_unit(cost, "costed_units").alias("costed_cost_per_unit"),
    )


def lane_week_plan_actual(plan: DataFrame, actuals: DataFrame,
                          keys: list[str] | None = None) -> DataFrame:
    """Each accepted plan row beside its actuals, with variances and the bridge.

    The plan is the preserved side: lane-weeks that shipped without a plan
    row are absent, plan rows without shipments get zero actuals. All outputs
    come from the exact inputs in one projection.
    """
    keys = keys or LANE_WEEK
    actual = actuals.select(*keys, "actual_units", "actual_cost", "shipment_count",
                            "on_time_shipments", "on_time_rate_pct",
                            "avg_actual_transit_days", "missing_cost_shipments")
    joined = plan.select(*keys, "planned_units", "planned_cost").join(actual, keys, "left")
    up, cp = "planned_units", "planned_cost"
    ua = "coalesce(actual_units, CAST(0 AS BIGINT))"
    ca = "coalesce(actual_cost, CAST(0 AS DECIMAL(18,2)))"
    variance = plan_variance(ua, up, ca, cp)
    split = volume_rate_split(ua, ca, up, cp)
    zero = F.lit(0).cast("long")
    return joined.select(
        *keys,
        F.col(up).alias("planned_units"),
        F.expr(ua).alias("actual_units"),
        variance["unit_variance"].alias("unit_variance"),
        round_money(cp).alias("planned_cost"),
        round_money(ca).alias("actual_cost"),
        variance["cost_variance"].alias("cost_variance"),
        variance["cost_variance_pct"].alias("cost_variance_pct"),
        cost_per_unit(cp, up).alias("plan_cost_per_unit"),
        cost_per_unit(ca, ua).alias("actual_cost_per_unit"),
        split["volume_variance"].alias("volume_variance"),
        split["rate_variance"].alias("rate_variance"),
        F.coalesce(F.col("shipment_count"), zero).alias("shipment_count"),
        F.coalesce(F.col("on_time_shipments"), zero).alias("on_time_shipments"),
        F.col("on_time_rate_pct"),
        F.col("avg_actual_transit_days"),
        F.coalesce(F.col("missing_cost_shipments"), zero).alias("missing_cost_shipments"),
    )


def period_over_period(df: DataFrame, value: str, order: str,
                       partition: list[str] | tuple = (),
                       prior_name: str | None = None,
                       change_name: str | None = None) -> DataFrame:
    """Add the previous row's ``value`` (in ``order``, within ``partition``)
    and the change from it; the previous row is the previous period present,
    whatever the gap, and null for the first."""
    window = Window.partitionBy(*partition).orderBy(order) if partition else Window.orderBy(order)
    prior = F.lag(value).over(window)
    prior_name = prior_name or f"prior_{value}"
    change_name = change_name or f"{value}_change"
    return df.withColumn(prior_name, prior).withColumn(
        change_name, round_money(f"{value} - {prior_name}"))


def _summary(plan_actual: DataFrame, keys: list[str]) -> DataFrame:
    """Sums of the lane-week values per ``keys`` and the ratios recomputed on them."""
    sums = plan_actual.groupBy(*keys).agg(
        F.sum("actual_units").alias("actual_units"),
        F.sum("planned_units").alias("planned_units"),
        F.sum("actual_cost").alias("_ca"),
        F.sum("planned_cost").alias("_cp"),
        F.sum("shipment_count").alias("shipment_count"),
        F.sum("on_time_shipments").alias("_on_time"),
        F.sum("missing_cost_shipments").alias("missing_cost_shipments"),
    )
    ua, up, ca, cp = "actual_units", "planned_units", "_ca", "_cp"
    variance = plan_variance(ua, up, ca, cp)
    return sums.select(
        *keys, F.col(ua).cast("long").alias("actual_units"),
        F.col(up).cast("long").alias("planned_units"),
        variance["unit_variance"].alias("unit_variance"),
        round_money(ca).alias("actual_cost"), round_money(cp).alias("planned_cost"),
        variance["cost_variance"].alias("cost_variance"),
        variance["cost_variance_pct"].alias("cost_variance_pct"),
        cost_per_unit(ca, ua).alias("actual_cost_per_unit"),
        cost_per_unit(cp, up).alias("plan_cost_per_unit"),
        F.col("shipment_count").cast("long").alias("shipment_count"),
        service_level("_on_time", "shipment_count").alias("on_time_rate_pct"),
        F.col("missing_cost_shipments").cast("long").alias("missing_cost_shipments"),
    )


def weekly_wbr_summary(plan_actual: DataFrame) -> DataFrame:
    """Network totals per plan week with the change in cost from the prior week.

    The weekly table has one row per plan week (a few hundred rows whatever
    the data volume), so the unpartitioned ``lag`` runs on one small partition.
    """
    weekly = _summary(plan_actual, ["week_start"])
    return period_over_period(weekly, "actual_cost", "week_start",
                              prior_name="prior_week_actual_cost",
                              change_name="prior_week_cost_change").select(*WEEKLY_COLUMNS)


def region_week_summary(plan_actual: DataFrame) -> DataFrame:
    """The weekly summary per region, with each region's own prior week."""
    summary = _summary(plan_actual, ["region", "week_start"])
    return period_over_period(summary, "actual_cost", "week_start", partition=["region"],
                              prior_name="prior_week_actual_cost",
                              change_name="prior_week_cost_change"
                              ).select("region", *WEEKLY_COLUMNS)


def variance_bridge(plan_actual: DataFrame) -> DataFrame:
    """Total, volume and rate variance per planned lane-week."""
    return plan_actual.withColumnRenamed("cost_variance", "total_variance").select(*BRIDGE_COLUMNS)


def bridge_order() -> list[Column]:
    """Report order of the bridge: week, largest absolute variance, lane, region."""
    return [F.col("week_start"), F.abs(F.col("total_variance")).desc(),
            F.col("lane"), F.col("region")]


def classify_drivers(bridge: DataFrame) -> DataFrame:
    """Label every bridge row with its main cause (see ``classify_driver_note``)."""
    note = classify_driver_note("missing_cost_shipments", "volume_variance",
                                "rate_variance")
    return bridge.select(*DRIVER_COLUMNS[:-1], note.alias("driver_note"))


def driver_rank_order() -> list[Column]:
    """Ranking of drivers: largest absolute variance, then week, lane, region."""
    return [F.abs(F.col("total_variance")).desc(), F.col("week_start"),
            F.col("lane"), F.col("region")]


def top_variance_drivers(drivers: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest absolute variances over the whole period, ranked.

    ``orderBy(...).limit(n)`` plans as a top-k: every partition keeps its own
    ``n`` best rows and only those are merged, so no task sees all rows.
    Favourable and unfavourable rows compete alike; ties do not extend the list.
    """
    top = drivers.orderBy(*driver_rank_order()).limit(n)
    rank = F.row_number().over(Window.orderBy(*driver_rank_order())).cast("long")
    return top.select(rank.alias("variance_rank"), *DRIVER_COLUMNS)


def weekly_top_drivers(drivers: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` largest absolute variances within each week, labelled.

    The rank filter lets Spark keep only each week's ``n`` best rows per
    partition before the shuffle by week.
    """
    window = Window.partitionBy("week_start").orderBy(
        F.abs(F.col("total_variance")).desc(), F.col("lane"), F.col("region"))
    ranked = drivers.withColumn("week_rank", F.row_number().over(window).cast("long"))
    return ranked.where(F.col("week_rank") <= n).select(
        "week_start", "week_rank", "region", "lane", "total_variance", "volume_variance",
        "rate_variance", "missing_cost_shipments", "driver_note")


def lane_week_over_week(bridge: DataFrame) -> DataFrame:
    """Week-over-week movement of cost and variance within each planned lane."""
    window = Window.partitionBy("region", "lane").orderBy("week_start")
    prior_cost = F.lag("actual_cost").over(window)
    prior_var = F.lag("total_variance").over(window)
    staged = bridge.select("week_start", "region", "lane", "actual_cost", "total_variance",
                           prior_cost.alias("prior_actual_cost"),
                           prior_var.alias("prior_total_variance"))
    return staged.select(
        "*",
        round_money("actual_cost - prior_actual_cost").alias("cost_change"),
        round_money("total_variance - prior_total_variance").alias("variance_change"))


# Level names of the variance rollup, by Spark's grouping id over (week, region, lane).
ROLLUP_LEVELS = {0: "lane", 1: "region", 3: "network", 7: "period"}


def variance_rollup(bridge: DataFrame) -> DataFrame:
    """The variance bridge summed up its hierarchy in one grouping-sets pass:
    each lane-week, each region-week, each network week and the whole period.

    The lane and region levels answer where a week's variance sits; the
    network rows reconcile with the weekly summary's plan rows. The bridge has
    one row per planned lane-week, so this aggregates a small relation.
    Lane-weeks without planned units have no volume or rate part; their variance
    is summed as ``unsplit_variance``, so the three parts make up the total.
    """
    split = F.col("volume_variance").isNotNull() & F.col("rate_variance").isNotNull()
    bridge = bridge.withColumn("unsplit_variance", F.when(split, 0).otherwise(F.col("total_variance")))
    measures = ["planned_units", "actual_units", "planned_cost", "actual_cost",
                "total_variance", "volume_variance", "rate_variance", "unsplit_variance"]
    sums = bridge.rollup("week_start", "region", "lane").agg(
        F.grouping_id().alias("_level"), F.count(F.lit(1)).alias("lane_weeks"),
        *[F.sum(c).alias(c) for c in measures],
        F.sum("missing_cost_shipments").cast("long").alias("missing_cost_shipments"))
    level = F.when(F.col("_level") == 0, F.lit(ROLLUP_LEVELS[0]))
    for gid in (1, 3, 7):
        level = level.when(F.col("_level") == gid, F.lit(ROLLUP_LEVELS[gid]))
    money = ["planned_cost", "actual_cost", *measures[4:]]
    return sums.select(
        level.alias("rollup_level"), "week_start", "region", "lane", "lane_weeks",
        F.col("planned_units").cast("long").alias("planned_units"),
        F.col("actual_units").cast("long").alias("actual_units"),
        *[round_money(c).alias(c) for c in money], "missing_cost_shipments")
