"""SQL statements of the pack's exported reports and the as-of summary."""

from costbridge.functions.sql_text import with_ctes
from costbridge.operators.reports_sql import (ACTUALS_CTE, PLAN_ACTUAL_CTE, TOP_VARIANCE_DRIVERS_SQL,
                                              VARIANCE_BRIDGE_SQL, WEEKLY_CTE,
                                              WEEKLY_WBR_SUMMARY_SQL, detail_cte)
from costbridge.sources.accept_sql import ACCEPTED_COSTS_CTE, ACCEPTED_PLAN_CTE, ACCEPTED_SHIPMENTS_CTE

REFRESH_REPORTING_PACK_SQL = WEEKLY_WBR_SUMMARY_SQL
EXPORT_WEEKLY_SUMMARY_CSV_SQL = WEEKLY_WBR_SUMMARY_SQL
EXPORT_VARIANCE_BRIDGE_CSV_SQL = VARIANCE_BRIDGE_SQL
EXPORT_TOP_DRIVERS_CSV_SQL = TOP_VARIANCE_DRIVERS_SQL

_AS_OF = "TIMESTAMPTZ '2026-07-01 00:00:00+00'"

WEEKLY_SUMMARY_AS_OF_SQL = with_ctes(
    ACCEPTED_SHIPMENTS_CTE.replace("FROM shipments",
                                   f"FROM (SELECT * FROM shipments WHERE received_at < {_AS_OF})"),
    ACCEPTED_COSTS_CTE.replace("FROM actual_costs",
                               f"FROM (SELECT * FROM actual_costs WHERE invoiced_at < {_AS_OF})"),
    ACCEPTED_PLAN_CTE, detail_cte(), ACTUALS_CTE, PLAN_ACTUAL_CTE, WEEKLY_CTE,
    body="SELECT * FROM weekly")

REFRESH_CHANGED_WEEKS_SQL = with_ctes(
    ACCEPTED_SHIPMENTS_CTE, ACCEPTED_COSTS_CTE, f"now_weekly AS ({WEEKLY_WBR_SUMMARY_SQL})",
    f"then_weekly AS ({WEEKLY_SUMMARY_AS_OF_SQL})", f"""
new_ships AS (SELECT week_start, count(*) AS n FROM accepted_shipments WHERE received_at >= {_AS_OF} GROUP BY ALL)""",
    f"""
new_costs AS (SELECT week_start, count(*) AS n FROM accepted_costs JOIN accepted_shipments USING (shipment_id)
              WHERE invoiced_at >= {_AS_OF} GROUP BY ALL)""",
    body="""
SELECT w.week_start, coalesce(s.n, 0) + coalesce(c.n, 0) > 0 AS rebuilt, coalesce(s.n, 0) AS new_shipments,
       coalesce(c.n, 0) AS new_invoices, t.actual_cost AS actual_cost_before, w.actual_cost,
       t.missing_cost_shipments AS missing_cost_before, w.missing_cost_shipments, w.prior_week_cost_change
FROM now_weekly w JOIN then_weekly t USING (week_start)
LEFT JOIN new_ships s USING (week_start) LEFT JOIN new_costs c USING (week_start)""")
