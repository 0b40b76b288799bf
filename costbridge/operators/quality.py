"""Data-quality checks to read before the review is published.

Raw-table checks (nulls in required columns, duplicate keys, flags outside
their domain) report what the accepting loaders quarantine; link checks
(missing and orphan invoices, unplanned and unshipped lane-weeks) and value
checks (totals that do not add up, plan rates that differ from the quote)
report what silently changes the reports.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costbridge import schemas
from costbridge.functions.measures import cost_per_unit
from costbridge.schemas import LANE_WEEK


def check_not_null(df: DataFrame, table_name: str, cols: list[str]) -> DataFrame:
    """(table_name, column_name, null_rows) for each of ``cols``, zeros included.

    One aggregation pass counts every column; the single result row is then
    unpivoted into one row per column.
    """
    counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in cols])
    return counts.unpivot([], cols, "column_name", "null_rows").select(
        F.lit(table_name).alias("table_name"), "column_name", "null_rows")


def check_required_columns(shipments: DataFrame, costs: DataFrame, plan: DataFrame) -> DataFrame:
    """Nulls in every required column of the three raw inputs (24 rows)."""
    return (check_not_null(shipments, "shipments", schemas.SHIPMENT_REQUIRED)
            .unionByName(check_not_null(costs, "actual_costs", schemas.COST_REQUIRED))
            .unionByName(check_not_null(plan, "weekly_plan", schemas.PLAN_REQUIRED)))


def check_unique_key(raw: DataFrame, keys: list[str], extra: dict | None = None) -> DataFrame:
    """Keys held by two or more raw rows, with row and distinct-row counts
    (``row_count``, ``distinct_rows``, plus any ``extra`` aggregates per key).

    Most keys occur once, so rows are first counted by key alone and only those
    of repeated keys go on, whole. Then two aggregations, each with map-side
    partial aggregation: exact copies collapse into distinct rows (shuffled on all columns, so the distinct
    versions of one hot key spread over many tasks), then the distinct rows
    are counted per key (each map task sends one partial count per key).
    No task ever holds all rows of a key. Distinct rows compare all columns,
    null equal to null.
    """
    cols = raw.columns
    repeated = (raw.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).count().where("count > 1"))
    same_key = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    distinct_rows = raw.join(repeated, same_key, "left_semi").groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    aggs = [F.sum("_copies").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")]
    for name, expr in (extra or {}).items():
        aggs.append(expr.alias(name))
    per_key = distinct_rows.groupBy(*keys).agg(*aggs)
    return per_key.where(F.col("row_count") >= 2)


def duplicate_shipment_ids(raw_shipments: DataFrame) -> DataFrame:
    """Shipment ids on two or more raw rows; distinct_rows 1 means pure re-sends."""
    return check_unique_key(raw_shipments, ["shipment_id"]).select(
        "shipment_id", F.col("row_count").cast("long"), F.col("distinct_rows").cast("long"))


def duplicate_cost_ids(raw_costs: DataFrame) -> DataFrame:
    """Shipment ids on two or more raw invoice rows, with their distinct invoice ids."""
    found = check_unique_key(raw_costs, ["shipment_id"],
                            {"invoice_count": F.count_distinct("invoice_id")})
    return found.select("shipment_id", F.col("row_count").cast("long"),
                        F.col("distinct_rows").cast("long"),
                        F.col("invoice_count").cast("long"))


def duplicate_plan_keys(raw_plan: DataFrame) -> DataFrame:
    """Plan keys on two or more raw rows; distinct_rows above 1 is a conflicting revision."""
    return check_unique_key(raw_plan, schemas.PLAN_KEY).select(
        *schemas.PLAN_KEY, F.col("row_count").cast("long"), F.col("distinct_rows").cast("long"))


def check_domain(df: DataFrame, column: str, allowed: list) -> DataFrame:
    """Rows whose ``column`` holds a value outside ``allowed``; nulls are left
    to the required-column check. A plain filter, pushed to the scan."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(*allowed))


def invalid_on_time_flags(raw_shipments: DataFrame) -> DataFrame:
    """Shipment records whose flag holds a value other than 0, 1 or null."""
    bad = check_domain(raw_shipments, "on_time_flag", list(schemas.ON_TIME_VALUES))
    return bad.groupBy("shipment_id", "received_at", "week_start", "lane", "on_time_flag").agg(
        F.count(F.lit(1)).alias("row_count")).select(
        "shipment_id", "received_at", "week_start", "lane", "on_time_flag", "row_count")


def missing_cost_records(shipments: DataFrame, costs: DataFrame) -> DataFrame:
    """Accepted shipments without an accepted invoice (an anti join on shipment_id)."""
    return shipments.join(costs.select("shipment_id"), "shipment_id", "left_anti").select(
        "shipment_id", "week_start", "region", "lane", "carrier", "ship_mode", "units")


def missing_cost_order() -> list[str]:
    return ["week_start", "shipment_id"]


def _reconciliation_gap() -> Column:
    parts = F.col("linehaul_cost") + F.col("fuel_surcharge") + F.col("accessorial_cost")
    return (F.col("total_cost") - parts).cast("decimal(18,2)")


def _unreconciled(tolerance: str) -> Column:
    return F.abs(_reconciliation_gap()) > F.lit(tolerance).cast("decimal(18,2)")


def cost_reconciliation_issues(costs: DataFrame, tolerance: str = "0.01") -> DataFrame:
    """Invoices whose stated total misses the sum of its parts by more than ``tolerance``.

    The test is exact on decimals: a one-cent gap passes, two cents are listed.
    """
    return costs.where(_unreconciled(tolerance)).select(
        "shipment_id", "linehaul_cost", "fuel_surcharge", "accessorial_cost", "total_cost",
        _reconciliation_gap().alias("difference"))


def orphan_cost_records(shipments: DataFrame, costs: DataFrame) -> DataFrame:
    """Accepted invoices naming no accepted shipment."""
    return costs.join(shipments.select("shipment_id"), "shipment_id", "left_anti").select(
        "shipment_id", "invoice_id", "total_cost", "invoiced_at")


def unplanned_lane_weeks(actuals: DataFrame, plan: DataFrame) -> DataFrame:
    """Lane-weeks that shipped but have no accepted plan row (text compared exactly)."""
    return actuals.join(plan.select(*LANE_WEEK), LANE_WEEK, "left_anti").select(
        *LANE_WEEK, "shipment_count", "actual_units", "actual_cost", "missing_cost_shipments")


def unshipped_plan_rows(plan: DataFrame, shipments: DataFrame) -> DataFrame:
    """Accepted plan rows with no accepted shipment in their lane-week.

    Shipped lane-weeks are read from the shipments alone; no invoice is needed
    to know that a lane-week shipped.
    """
    shipped = shipments.select(*LANE_WEEK).distinct()
    return plan.join(shipped, LANE_WEEK, "left_anti").select(
        *LANE_WEEK, "planned_units", "planned_cost")


def _plan_rate() -> Column:
    return cost_per_unit("planned_cost", "planned_units")


def _rate_mismatch() -> Column:
    return (F.col("planned_units") > 0) & (F.col("forecast_cost_per_unit") != _plan_rate())


def plan_rate_mismatches(plan: DataFrame) -> DataFrame:
    """Plan rows whose quoted forecast rate differs from planned cost / planned units."""
    staged = plan.where(_rate_mismatch()).select(
        *LANE_WEEK, "forecast_cost_per_unit", _plan_rate().alias("plan_cost_per_unit"))
    return staged.select(
        "*", (F.col("forecast_cost_per_unit") - F.col("plan_cost_per_unit"))
        .cast("decimal(18,4)").alias("rate_difference"))


# Order of the checks in the data-quality scorecard.
CHECK_NAMES = ["required_column_nulls", "duplicate_shipment_ids", "duplicate_cost_ids",
               "duplicate_plan_keys", "invalid_on_time_flags", "missing_cost_records",
               "cost_reconciliation_issues", "orphan_cost_records", "unplanned_lane_weeks",
               "unshipped_plan_rows", "plan_rate_mismatches"]


def data_quality_summary(results: dict[str, DataFrame]) -> DataFrame:
    """One row per check with its violation count, zeros included.

    ``results`` maps each name of :data:`CHECK_NAMES` to that check's rows;
    ``required_column_nulls`` sums null_rows, the others count rows. Every
    check aggregates to one row and the eleven rows are unioned into one job.
    """
    parts = []
    for name in CHECK_NAMES:
        df = results[name]
        if name == "required_column_nulls":
            count = F.coalesce(F.sum("null_rows"), F.lit(0))
        else:
            count = F.count(F.lit(1))
        parts.append(df.agg(count.cast("long").alias("violations"))
                     .select(F.lit(name).alias("check_name"), "violations"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _stacked(row: DataFrame, names: list[str]) -> DataFrame:
    """One (check_name, violations) row per column of a one-row aggregate."""
    longs = row.select(*[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names])
    return longs.unpivot([], names, "check_name", "violations")


def data_quality_scorecard(raw_shipments: DataFrame, raw_costs: DataFrame, raw_plan: DataFrame,
                           shipments: DataFrame, costs: DataFrame, plan: DataFrame) -> DataFrame:
    """The eleven counts of :func:`data_quality_summary`, computed in shared passes.

    Running each check on its own reads every table several times. Here:

    * the null counts of each raw table are one plain aggregate, and its duplicate
      keys are counted on the key alone, so that only keys are shuffled;
    * one full outer join of accepted shipments and invoices on shipment_id
      (both already partitioned on it by the loaders) counts missing and
      orphan invoices and the invoices that do not add up;
    * one full outer join of shipped lane-weeks and accepted plan rows counts
      unplanned lane-weeks, unshipped plan rows and plan rate mismatches;
    * out-of-domain flags are a filtered read that Parquet statistics prune.

    Every part aggregates to one row before the parts are stacked, and no
    part joins rows of one table with all rows of another.
    """
    null_parts, parts = [], []
    raw_tables = ((raw_shipments, schemas.SHIPMENT_REQUIRED, ["shipment_id"],
                   "duplicate_shipment_ids"),
                  (raw_costs, schemas.COST_REQUIRED, ["shipment_id"], "duplicate_cost_ids"),
                  (raw_plan, schemas.PLAN_REQUIRED, schemas.PLAN_KEY, "duplicate_plan_keys"))
    for raw, required, keys, name in raw_tables:
        null_parts.append(raw.agg(sum((F.count_if(F.col(c).isNull()) for c in required), F.lit(0)).alias("_nulls")))
        per_key = raw.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
        parts.append(_stacked(per_key.where(F.col("_rows") >= 2)
                                .agg(F.count(F.lit(1)).alias(name)), [name]))
    nulls = null_parts[0].unionByName(null_parts[1]).unionByName(null_parts[2])
    parts.insert(0, _stacked(nulls.agg(F.sum("_nulls").alias("required_column_nulls")),
                               ["required_column_nulls"]))
    parts.append(_stacked(invalid_on_time_flags(raw_shipments).agg(
        F.count(F.lit(1)).alias("invalid_on_time_flags")), ["invalid_on_time_flags"]))

    invoices = costs.select("shipment_id", F.lit(1).alias("_invoice"),
                            _unreconciled("0.01").alias("_issue"))
    ids = shipments.select("shipment_id", F.lit(1).alias("_shipment")).join(
        invoices, "shipment_id", "full")
    id_names = ["missing_cost_records", "cost_reconciliation_issues", "orphan_cost_records"]
    parts.append(_stacked(ids.agg(
        F.count_if(F.col("_invoice").isNull()).alias("missing_cost_records"),
        F.count_if(F.col("_issue")).alias("cost_reconciliation_issues"),
        F.count_if(F.col("_shipment").isNull()).alias("orphan_cost_records")), id_names))

    shipped = shipments.groupBy(*LANE_WEEK).agg(F.lit(1).alias("_shipped"))
    planned = plan.select(*LANE_WEEK, F.lit(1).alias("_planned"),
                          _rate_mismatch().alias("_mismatch"))
    lane_weeks = shipped.join(planned, LANE_WEEK, "full")
    lane_names = ["unplanned_lane_weeks", "unshipped_plan_rows", "plan_rate_mismatches"]
    parts.append(_stacked(lane_weeks.agg(
        F.count_if(F.col("_planned").isNull()).alias("unplanned_lane_weeks"),
        F.count_if(F.col("_shipped").isNull()).alias("unshipped_plan_rows"),
        F.count_if(F.col("_mismatch")).alias("plan_rate_mismatches")), lane_names))

    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
