"""SQL statements of the data-quality checks, over the raw tables."""

from costbridge.functions.sql_text import sql_ratio, with_ctes
from costbridge.operators.reports_sql import REVIEW_CTES
from costbridge.sources.accept_sql import (ACCEPTED_COSTS_CTE, ACCEPTED_PLAN_CTE,
                                           ACCEPTED_SHIPMENTS_CTE)


def _nulls(table: str, cols: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
        f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_rows FROM {table}"
        for c in cols)


CHECK_REQUIRED_COLUMNS_SQL = "\nUNION ALL\n".join([
    _nulls("shipments", ["shipment_id", "week_start", "region", "lane", "origin_fc",
                         "destination_fc", "carrier", "ship_mode", "units",
                         "planned_transit_days", "actual_transit_days", "on_time_flag"]),
    _nulls("actual_costs", ["shipment_id", "linehaul_cost", "fuel_surcharge",
                            "accessorial_cost", "total_cost", "invoice_status"]),
    _nulls("weekly_plan", ["week_start", "region", "lane", "planned_units", "planned_cost",
                           "forecast_cost_per_unit"]),
])

DUPLICATE_SHIPMENT_IDS_SQL = """
SELECT shipment_id, CAST(sum(n) AS BIGINT) AS row_count, CAST(count(*) AS BIGINT) AS distinct_rows
FROM (SELECT shipment_id, week_start, region, lane, origin_fc, destination_fc, carrier, ship_mode,
             units, planned_transit_days, actual_transit_days, on_time_flag, shipped_at,
             received_at, remarks, count(*) AS n
      FROM shipments GROUP BY ALL)
GROUP BY shipment_id HAVING sum(n) >= 2"""

DUPLICATE_COST_IDS_SQL = """
SELECT shipment_id, CAST(sum(n) AS BIGINT) AS row_count, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(count(DISTINCT invoice_id) AS BIGINT) AS invoice_count
FROM (SELECT shipment_id, linehaul_cost, fuel_surcharge, accessorial_cost, total_cost,
             invoice_status, invoiced_at, invoice_id, count(*) AS n
      FROM actual_costs GROUP BY ALL)
GROUP BY shipment_id HAVING sum(n) >= 2"""

DUPLICATE_PLAN_KEYS_SQL = """
SELECT week_start, region, lane, CAST(sum(n) AS BIGINT) AS row_count,
       CAST(count(*) AS BIGINT) AS distinct_rows
FROM (SELECT week_start, region, lane, planned_units, planned_cost, forecast_cost_per_unit,
             count(*) AS n FROM weekly_plan GROUP BY ALL)
GROUP BY week_start, region, lane HAVING sum(n) >= 2"""

INVALID_ON_TIME_FLAGS_SQL = """
SELECT shipment_id, received_at, week_start, lane, on_time_flag, CAST(count(*) AS BIGINT) AS row_count
FROM shipments WHERE on_time_flag IS NOT NULL AND on_time_flag NOT IN (0, 1)
GROUP BY shipment_id, received_at, week_start, lane, on_time_flag"""

MISSING_COST_RECORDS_SQL = with_ctes(ACCEPTED_SHIPMENTS_CTE, ACCEPTED_COSTS_CTE, body="""
SELECT shipment_id, week_start, region, lane, carrier, ship_mode, units
FROM accepted_shipments s
WHERE NOT EXISTS (SELECT 1 FROM accepted_costs c WHERE c.shipment_id = s.shipment_id)""")

COST_RECONCILIATION_ISSUES_SQL = with_ctes(ACCEPTED_COSTS_CTE, body="""
SELECT shipment_id, linehaul_cost, fuel_surcharge, accessorial_cost, total_cost,
       CAST(total_cost - (linehaul_cost + fuel_surcharge + accessorial_cost) AS DECIMAL(18,2)) AS difference
FROM accepted_costs
WHERE abs(total_cost - (linehaul_cost + fuel_surcharge + accessorial_cost)) > 0.01""")

ORPHAN_COST_RECORDS_SQL = with_ctes(ACCEPTED_SHIPMENTS_CTE, ACCEPTED_COSTS_CTE, body="""
SELECT shipment_id, invoice_id, total_cost, invoiced_at
FROM accepted_costs c
WHERE NOT EXISTS (SELECT 1 FROM accepted_shipments s WHERE s.shipment_id = c.shipment_id)""")

UNPLANNED_LANE_WEEKS_SQL = with_ctes(*REVIEW_CTES[:5], body="""
SELECT week_start, region, lane, shipment_count, actual_units, actual_cost, missing_cost_shipments
FROM actuals a
WHERE NOT EXISTS (SELECT 1 FROM accepted_plan p WHERE p.week_start = a.week_start
                  AND p.region = a.region AND p.lane = a.lane)""")

UNSHIPPED_PLAN_ROWS_SQL = with_ctes(ACCEPTED_SHIPMENTS_CTE, ACCEPTED_PLAN_CTE, body="""
SELECT week_start, region, lane, planned_units, planned_cost
FROM accepted_plan p
WHERE NOT EXISTS (SELECT 1 FROM accepted_shipments s WHERE p.week_start = s.week_start
                  AND p.region = s.region AND p.lane = s.lane)""")

PLAN_RATE_MISMATCHES_SQL = with_ctes(ACCEPTED_PLAN_CTE, f"""
rates AS (
  SELECT week_start, region, lane, forecast_cost_per_unit,
         {sql_ratio('planned_cost', 'planned_units', 4, num_scale=2)} AS plan_cost_per_unit
  FROM accepted_plan WHERE planned_units > 0
)""", body="""
SELECT *, CAST(forecast_cost_per_unit - plan_cost_per_unit AS DECIMAL(18,4)) AS rate_difference
FROM rates WHERE forecast_cost_per_unit <> plan_cost_per_unit""")


def _count(name: str, sql: str, measure: str = "count(*)") -> str:
    inner = sql.strip()
    return f"SELECT '{name}' AS check_name, CAST(coalesce({measure}, 0) AS BIGINT) AS violations FROM ({inner})"


DATA_QUALITY_SUMMARY_SQL = "\nUNION ALL\n".join([
    _count("required_column_nulls", CHECK_REQUIRED_COLUMNS_SQL, "sum(null_rows)"),
    _count("duplicate_shipment_ids", DUPLICATE_SHIPMENT_IDS_SQL),
    _count("duplicate_cost_ids", DUPLICATE_COST_IDS_SQL),
    _count("duplicate_plan_keys", DUPLICATE_PLAN_KEYS_SQL),
    _count("invalid_on_time_flags", INVALID_ON_TIME_FLAGS_SQL),
    _count("missing_cost_records", MISSING_COST_RECORDS_SQL),
    _count("cost_reconciliation_issues", COST_RECONCILIATION_ISSUES_SQL),
    _count("orphan_cost_records", ORPHAN_COST_RECORDS_SQL),
    _count("unplanned_lane_weeks", UNPLANNED_LANE_WEEKS_SQL),
    _count("unshipped_plan_rows", UNSHIPPED_PLAN_ROWS_SQL),
    _count("plan_rate_mismatches", PLAN_RATE_MISMATCHES_SQL),
])
