"""Follow-up analyses of what drives the rate: carriers, cost components,
service, accruals, late records, unit-cost spread and a rate re-forecast.

All of them aggregate the shipment detail (map-side partial aggregation
first, so a lane or carrier holding a large share of the rows is reduced
on every partition before the shuffle) or work at lane-week grain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costbridge.functions.measures import cost_per_unit, service_level
from costbridge.functions.rounding import exact_ratio, round_money
from costbridge.schemas import LANE_WEEK

DAY_MICROS = 86_400_000_000


def carrier_week_actuals(detail: DataFrame) -> DataFrame:
    """Volume, cost and service per carrier within each lane-week."""
    keys = LANE_WEEK + ["carrier"]
    sums = detail.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("shipment_count"),
        F.sum("units").alias("actual_units"),
        F.coalesce(F.sum("total_cost"), F.lit(0)).alias("_cost"),
        F.sum("on_time_flag").cast("long").alias("on_time_shipments"),
        F.sum("missing_cost_flag").cast("long").alias("missing_cost_shipments"))
    return sums.select(
        *keys, "shipment_count", "actual_units", round_money("_cost").alias("actual_cost"),
        "on_time_shipments",
        service_level("on_time_shipments", "shipment_count").alias("on_time_rate_pct"),
        "missing_cost_shipments",
        cost_per_unit("_cost", "actual_units").alias("reported_cost_per_unit"))


def carrier_mix_shift(carrier_weeks: DataFrame, lane_weeks: DataFrame) -> DataFrame:
    """Each carrier's share of its lane-week's units and the move from the lane's
    previous week (the latest earlier week of the lane, whatever the gap).

    A carrier absent in the previous lane-week had a share of 0 there; with no
    previous lane-week, or one without units, the prior share is null.
    """
    lane_window = Window.partitionBy("region", "lane").orderBy("week_start")
    lanes = lane_weeks.select(
        *LANE_WEEK, F.col("actual_units").alias("lane_units"),
        F.lag("week_start").over(lane_window).alias("prior_week"),
        F.lag("actual_units").over(lane_window).alias("prior_lane_units"))
    current = carrier_weeks.select(*LANE_WEEK, "carrier", "actual_units").join(lanes, LANE_WEEK)
    prior = carrier_weeks.select(F.col("week_start").alias("prior_week"), "region", "lane",
                                 "carrier", F.col("actual_units").alias("prior_units"))
    joined = current.join(prior, ["prior_week", "region", "lane", "carrier"], "left")
    share = exact_ratio("actual_units", "lane_units", 1, factor=100)
    prior_share = F.when(
        F.col("prior_week").isNotNull(),
        exact_ratio("coalesce(prior_units, 0)", "prior_lane_units", 1,
                    factor=100))
    staged = joined.select(*LANE_WEEK, "carrier", share.alias("unit_share_pct"),
                           prior_share.alias("prior_unit_share_pct"))
    return staged.select("*", (F.col("unit_share_pct") - F.col("prior_unit_share_pct"))
                         .cast("decimal(18,1)").alias("share_change"))


def accessorial_share(detail: DataFrame) -> DataFrame:
    """Invoiced cost of each lane-week split into linehaul, fuel and accessorial."""
    costed = detail.where(F.col("missing_cost_flag") == 0)
    sums = costed.groupBy(*LANE_WEEK).agg(
        F.sum("linehaul_cost").alias("_lh"), F.sum("fuel_surcharge").alias("_fuel"),
        F.sum("accessorial_cost").alias("_acc"))
    parts = F.col("_lh") + F.col("_fuel") + F.col("_acc")
    staged = sums.select(*LANE_WEEK, "_lh", "_fuel", "_acc", parts.alias("_parts"))
    return staged.select(
        *LANE_WEEK, round_money("_lh").alias("linehaul_total"),
        round_money("_fuel").alias("fuel_total"),
        round_money("_acc").alias("accessorial_total"),
        round_money("_parts").alias("parts_total"),
        exact_ratio("_fuel", "_parts", 1, 2, 2, 100).alias("fuel_share_pct"),
        exact_ratio("_acc", "_parts", 1, 2, 2, 100).alias("accessorial_share_pct"))


def late_vs_on_time_cost(detail: DataFrame) -> DataFrame:
    """Cost per unit and accessorial per shipment of late against on-time
    shipments on each lane, as the carriers report the flag."""
    costed = detail.where(F.col("missing_cost_flag") == 0)

    def when_flag(flag: int, col: str | Column) -> Column:
        value = F.col(col) if isinstance(col, str) else col
        return F.when(F.col("on_time_flag") == flag, value)

    sums = costed.groupBy("region", "lane").agg(
        F.count(when_flag(1, F.lit(1))).alias("on_time_shipments"),
        F.count(when_flag(0, F.lit(1))).alias("late_shipments"),
        F.sum(when_flag(1, "total_cost")).alias("_ot_cost"),
        F.sum(when_flag(0, "total_cost")).alias("_late_cost"),
        F.sum(when_flag(1, "units")).alias("_ot_units"),
        F.sum(when_flag(0, "units")).alias("_late_units"),
        F.sum(when_flag(1, "accessorial_cost")).alias("_ot_acc"),
        F.sum(when_flag(0, "accessorial_cost")).alias("_late_acc"))
    return sums.select(
        "region", "lane", "on_time_shipments", "late_shipments",
        cost_per_unit("_ot_cost", "_ot_units").alias("on_time_cost_per_unit"),
        cost_per_unit("_late_cost", "_late_units").alias("late_cost_per_unit"),
        exact_ratio("_ot_acc", "on_time_shipments", 2, num_scale=2)
        .alias("on_time_accessorial_per_shipment"),
        exact_ratio("_late_acc", "late_shipments", 2, num_scale=2)
        .alias("late_accessorial_per_shipment"))


def transit_delay_profile(shipments: DataFrame) -> DataFrame:
    """Transit delay per lane and carrier, and flags that disagree with the days."""
    delay = F.col("actual_transit_days") - F.col("planned_transit_days")
    staged = shipments.select("region", "lane", "carrier", "on_time_flag", delay.alias("_delay"))
    mismatch = (((F.col("on_time_flag") == 1) & (F.col("_delay") > 0))
                | ((F.col("on_time_flag") == 0) & (F.col("_delay") <= 0)))
    sums = staged.groupBy("region", "lane", "carrier").agg(
        F.count(F.lit(1)).alias("shipment_count"),
        F.count_if(F.col("_delay") > 0).alias("delayed_shipments"),
        F.sum("_delay").alias("_delay_sum"),
        F.count("_delay").alias("_delay_rows"),
        F.max("_delay").alias("max_delay_days"),
        F.count_if(mismatch).alias("flag_mismatches"))
    return sums.select(
        "region", "lane", "carrier", "shipment_count", "delayed_shipments",
        exact_ratio("delayed_shipments", "shipment_count", 1, factor=100)
        .alias("delay_rate_pct"),
        exact_ratio("_delay_sum", "_delay_rows", 2).alias("avg_delay_days"),
        "max_delay_days", "flag_mismatches")


def accrual_exposure(detail: DataFrame) -> DataFrame:
    """Per week, reported cost resting on accrued rather than closed invoices."""
    costed = detail.where(F.col("missing_cost_flag") == 0)
    status = F.col("invoice_status")
    zero = F.lit(0).cast("decimal(18,2)")
    sums = costed.groupBy("week_start").agg(
        F.sum(F.when(status == "Accrued", F.col("total_cost")).otherwise(zero)).alias("_accrued"),
        F.sum(F.when(status == "Closed", F.col("total_cost")).otherwise(zero)).alias("_closed"),
        F.sum(F.when(~status.isin("Accrued", "Closed"), F.col("total_cost")).otherwise(zero))
        .alias("_other"))
    reported = F.col("_accrued") + F.col("_closed") + F.col("_other")
    staged = sums.select("*", reported.alias("_reported"))
    return staged.select(
        "week_start", round_money("_accrued").alias("accrued_cost"),
        round_money("_closed").alias("closed_cost"),
        round_money("_other").alias("other_status_cost"),
        round_money("_reported").alias("reported_cost"),
        exact_ratio("_accrued", "_reported", 1, 2, 2, 100).alias("accrued_share_pct"))


def late_shipment_records(raw_shipments: DataFrame, review_lag_days: int = 8) -> DataFrame:
    """Shipment records received at or after their week's review was built.

    A record is a distinct (shipment_id, received_at). Times are compared as
    UTC instants, independent of the session time zone. Each shipment's first
    arrival comes from a grouped ``min`` (partially aggregated on every map
    task, so a shipment re-sent very often is never gathered in one task) and
    is joined only to the late records, which are de-duplicated first.
    """
    week_micros = F.unix_date(F.col("week_start")).cast("long") * F.lit(DAY_MICROS)
    since = F.unix_micros(F.col("received_at")) - week_micros
    staged = raw_shipments.select("shipment_id", "received_at", "week_start", "lane",
                                  since.alias("_since"))
    late = (staged.where(F.col("_since") >= F.lit(review_lag_days * DAY_MICROS))
            .dropDuplicates(["shipment_id", "received_at"]))
    first = raw_shipments.groupBy("shipment_id").agg(F.min("received_at").alias("_first"))
    return late.join(first, "shipment_id").select(
        "shipment_id", "received_at", "week_start", "lane",
        F.floor(F.col("_since") / F.lit(DAY_MICROS)).cast("long").alias("days_after_week_start"),
        (F.col("received_at") == F.col("_first")).alias("is_first_version"))


def lane_cost_per_unit_quantiles(detail: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of shipment cost per unit per lane.

    ``percentile_approx`` keeps a mergeable quantile sketch per group on every
    partition, so a lane with a third of all shipments is summarised in
    parallel; its rank error is at most ``n / accuracy``.
    """
    values = detail.where(F.col("shipment_cost_per_unit").isNotNull())
    q = F.percentile_approx("shipment_cost_per_unit", [0.5, 0.9], accuracy)
    sums = values.groupBy("region", "lane").agg(F.count(F.lit(1)).alias("costed_shipments"),
                                                 q.alias("_q"))
    return sums.select("region", "lane", "costed_shipments",
                       F.col("_q")[0].cast("double").alias("p50_cost_per_unit"),
                       F.col("_q")[1].cast("double").alias("p90_cost_per_unit"))


def dual_driver_lane_weeks(bridge: DataFrame) -> DataFrame:
    """Fully costed lane-weeks over plan from both more volume and a higher rate."""
    both = bridge.where((F.col("volume_variance") > 0) & (F.col("rate_variance") > 0)
                        & (F.col("missing_cost_shipments") == 0))
    share = exact_ratio("rate_variance", "volume_variance + rate_variance",
                        1, num_scale=2, den_scale=2, factor=100)
    return both.select("week_start", "region", "lane", "actual_units", "planned_units",
                       "total_variance", "volume_variance", "rate_variance",
                       share.alias("rate_share_pct"))


def carrier_scorecard(detail: DataFrame) -> DataFrame:
    """Each carrier over the whole period: lanes served, volume, cost per costed
    unit, service, mean transit delay and the accessorial share of its invoices.

    The detail is summed per carrier and lane first (map-side partial
    aggregation, so a carrier holding a third of all shipments is reduced on
    every partition), then per carrier; lanes are counted as the rows of that
    small carrier-lane grain, with no distinct aggregate over shipments.
    """
    delay = F.col("actual_transit_days") - F.col("planned_transit_days")
    by_lane = detail.groupBy("carrier", "region", "lane").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("units").alias("_units"),
        F.sum("costed_units").alias("_costed_units"), F.sum("total_cost").alias("_cost"),
        F.sum("accessorial_cost").alias("_acc"), F.sum("on_time_flag").alias("_on_time"),
        F.sum(delay).alias("_delay"), F.sum("missing_cost_flag").alias("_missing"))
    sums = by_lane.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("lanes_served"),
        F.sum("_n").alias("shipment_count"), F.sum("_units").alias("actual_units"),
        F.sum("_costed_units").alias("costed_units"),
        F.coalesce(F.sum("_cost"), F.lit(0)).alias("_cost"),
        F.coalesce(F.sum("_acc"), F.lit(0)).alias("_acc"),
        F.sum("_on_time").cast("long").alias("on_time_shipments"),
        F.sum("_delay").alias("_delay"),
        F.sum("_missing").cast("long").alias("missing_cost_shipments"))
    return sums.select(
        "carrier", "lanes_served", "shipment_count", "actual_units", "costed_units",
        round_money("_cost").alias("actual_cost"),
        cost_per_unit("_cost", "costed_units").alias("costed_cost_per_unit"),
        "on_time_shipments",
        service_level("on_time_shipments", "shipment_count").alias("on_time_rate_pct"),
        exact_ratio("_delay", "shipment_count", 2).alias("avg_transit_delay_days"),
        round_money("_acc").alias("accessorial_cost"),
        exact_ratio("_acc", "_cost", 1, 2, 2, 100).alias("accessorial_share_pct"),
        "missing_cost_shipments")


def invoice_lag_profile(shipments: DataFrame, costs: DataFrame) -> DataFrame:
    """Days from shipping to invoicing per lane and carrier.

    A lane-week's cost stays provisional until its invoices arrive; this
    sizes that wait per (region, lane, carrier) over the invoiced accepted
    shipments: mean and longest lag, the share invoiced within one and two
    weeks, and invoices dated before their shipment left. A lag is the
    number of whole days between the two UTC instants, rounded down.

    The join is on shipment_id, on which both accepted tables are already
    partitioned; the aggregation is partial on every map task.
    """
    lag = F.floor((F.unix_micros(F.col("invoiced_at")) - F.unix_micros(F.col("shipped_at")))
                  / F.lit(DAY_MICROS)).cast("long")
    joined = shipments.select("shipment_id", "region", "lane", "carrier", "shipped_at").join(
        costs.select("shipment_id", "invoiced_at"), "shipment_id")
    staged = joined.select("region", "lane", "carrier", lag.alias("_lag"))
    sums = staged.groupBy("region", "lane", "carrier").agg(
        F.count(F.lit(1)).alias("invoiced_shipments"), F.sum("_lag").alias("_lag_sum"),
        F.count("_lag").alias("_lag_rows"), F.max("_lag").alias("max_invoice_lag_days"),
        F.count_if(F.col("_lag") <= 7).alias("_within_7"),
        F.count_if(F.col("_lag") <= 14).alias("_within_14"),
        F.count_if(F.col("_lag") < 0).alias("invoiced_before_shipping"))
    return sums.select(
        "region", "lane", "carrier", "invoiced_shipments",
        exact_ratio("_lag_sum", "_lag_rows", 2).alias("avg_invoice_lag_days"),
        "max_invoice_lag_days",
        exact_ratio("_within_7", "_lag_rows", 1, factor=100).alias("within_7_days_pct"),
        exact_ratio("_within_14", "_lag_rows", 1, factor=100).alias("within_14_days_pct"),
        "invoiced_before_shipping")


def lane_rate_outliers(detail: DataFrame, factor: float = 1.5, accuracy: int = 10000) -> DataFrame:
    """Costed shipments whose cost per unit exceeds ``factor`` times their
    lane's median, to check the invoices before they move the bridge.

    The lane median is approximate (``percentile_approx``, a mergeable sketch
    per lane on every partition, rank error at most n / ``accuracy``), so a
    lane with a third of all shipments is summarised in parallel. The table
    of medians has one row per lane and is joined back to the shipments.
    """
    costed = detail.where(F.col("shipment_cost_per_unit").isNotNull())
    medians = costed.groupBy("region", "lane").agg(
        F.percentile_approx("shipment_cost_per_unit", 0.5, accuracy).cast("double")
        .alias("lane_median_cost_per_unit"))
    joined = costed.select("shipment_id", "week_start", "region", "lane", "carrier", "units",
                           "total_cost", "shipment_cost_per_unit").join(medians, ["region", "lane"])
    ratio = F.col("shipment_cost_per_unit").cast("double") / F.col("lane_median_cost_per_unit")
    return joined.where(ratio > F.lit(factor)).select(
        "shipment_id", "week_start", "region", "lane", "carrier", "units", "total_cost",
        "shipment_cost_per_unit", "lane_median_cost_per_unit",
        F.round(ratio, 4).alias("ratio_to_median"))
