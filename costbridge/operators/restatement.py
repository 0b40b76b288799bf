"""Late invoices: merge them into the cost table and restate the review.

Invoices that arrive after a week was first reported replace or add the
shipment's cost row. The merge is an anti join plus a union on shipment_id,
so it never scans more than the two cost tables. The restated review does
not aggregate every shipment a second time: its lane-week sums are the
original sums plus the change each late invoice makes to its own shipment,
found by joining the late invoices to their shipments and old invoices.
Comparisons against the first publication run at lane-week grain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costbridge.schemas import LANE_WEEK


def upsert_late_costs(costs: DataFrame, late: DataFrame) -> DataFrame:
    """Accepted costs with each accepted late invoice replacing or adding the
    shipment's row, whatever the two rows' invoice times."""
    kept = costs.join(late.select("shipment_id"), "shipment_id", "left_anti")
    return kept.unionByName(late.select(*costs.columns))


def restated_sums(sums: DataFrame, shipments: DataFrame, costs: DataFrame,
                  late: DataFrame) -> DataFrame:
    """Lane-week sums (as ``reports.lane_week_sums``) after late invoices.

    Each late invoice naming an accepted shipment replaces that shipment's
    cost (or adds it, moving its units from missing to costed); invoices
    naming no accepted shipment change nothing, as in the full rebuild.
    """
    replaced = (shipments.select("shipment_id", *LANE_WEEK, "units")
                .join(late.select("shipment_id", F.col("total_cost").alias("_new")), "shipment_id")
                .join(costs.select("shipment_id", F.col("total_cost").alias("_old"),
                                   F.lit(1).alias("_had")), "shipment_id", "left"))
    had = F.col("_had").isNotNull()
    changes = replaced.groupBy(*LANE_WEEK).agg(
        F.sum(F.when(had, F.lit(0)).otherwise(F.col("units"))).alias("_d_units"),
        F.sum(F.col("_new") - F.coalesce(F.col("_old"), F.lit(0))).alias("_d_cost"),
        F.sum(F.when(had, F.lit(0)).otherwise(F.lit(-1))).alias("_d_missing"))
    joined = sums.join(changes, LANE_WEEK, "left")

    def plus(col: str, delta: str) -> F.Column:
        return (F.col(col) + F.coalesce(F.col(delta), F.lit(0))).alias(col)

    return joined.select(
        *LANE_WEEK, "shipment_count", "actual_units", plus("costed_units", "_d_units"),
        plus("_cost", "_d_cost"), "on_time_shipments", "_transit_days", "_transit_rows",
        plus("missing_cost_shipments", "_d_missing"))


def affected_weeks(shipments: DataFrame, late: DataFrame) -> DataFrame:
    """Weeks of the accepted shipments that a late invoice names."""
    return (shipments.select("shipment_id", "week_start")
            .join(late.select("shipment_id"), "shipment_id", "left_semi")
            .select("week_start").distinct())


def restated_bridge(bridge_after: DataFrame, weeks: DataFrame) -> DataFrame:
    """Rows of the rebuilt bridge whose week a late invoice touches."""
    return bridge_after.join(weeks, "week_start", "left_semi")


def restatement_impact(bridge_before: DataFrame, bridge_after: DataFrame) -> DataFrame:
    """Lane-weeks whose actual cost or missing count the late invoices change."""
    before = bridge_before.select(*LANE_WEEK, F.col("actual_cost").alias("actual_cost_before"),
                                  F.col("total_variance").alias("total_variance_before"),
                                  F.col("missing_cost_shipments").alias("missing_cost_before"))
    after = bridge_after.select(*LANE_WEEK, F.col("actual_cost").alias("actual_cost_after"),
                                F.col("total_variance").alias("total_variance_after"),
                                F.col("missing_cost_shipments").alias("missing_cost_after"))
    joined = before.join(after, LANE_WEEK)
    changed = joined.where((F.col("actual_cost_before") != F.col("actual_cost_after"))
                           | (F.col("missing_cost_before") != F.col("missing_cost_after")))
    return changed.select(
        *LANE_WEEK, "actual_cost_before", "actual_cost_after", "total_variance_before",
        "total_variance_after", "missing_cost_before", "missing_cost_after",
        (F.col("actual_cost_after") - F.col("actual_cost_before")).cast("decimal(18,2)")
        .alias("cost_change"))
