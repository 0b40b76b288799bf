"""SQL statements of the late-invoice restatement, over the raw tables."""

from costbridge.functions.sql_text import with_ctes
from costbridge.operators.reports_sql import (ACTUALS_CTE, BRIDGE_CTE, DRIVERS_CTE,
                                              PLAN_ACTUAL_CTE, WEEKLY_CTE, detail_cte,
                                              top_drivers_body)
from costbridge.sources.accept_sql import (ACCEPTED_COSTS_CTE, ACCEPTED_PLAN_CTE,
                                           ACCEPTED_SHIPMENTS_CTE, accepted_costs_cte)

MERGED_COSTS_CTES = (
    ACCEPTED_COSTS_CTE,
    accepted_costs_cte("accepted_late", "late_costs", latest=True),
    """
merged_costs AS (
  SELECT * FROM accepted_costs c
  WHERE NOT EXISTS (SELECT 1 FROM accepted_late l WHERE l.shipment_id = c.shipment_id)
  UNION ALL
  SELECT * FROM accepted_late
)""",
)

RESTATED_CTES = (ACCEPTED_SHIPMENTS_CTE, *MERGED_COSTS_CTES, ACCEPTED_PLAN_CTE,
                 detail_cte("merged_costs"), ACTUALS_CTE, PLAN_ACTUAL_CTE, BRIDGE_CTE)

UPSERT_LATE_COSTS_SQL = with_ctes(*MERGED_COSTS_CTES, body="SELECT * FROM merged_costs")

RESTATE_LATE_COSTS_SQL = with_ctes(*RESTATED_CTES, body="""
SELECT * FROM bridge
WHERE week_start IN (SELECT s.week_start FROM accepted_shipments s
                     JOIN accepted_late l ON s.shipment_id = l.shipment_id)""")

RESTATED_WEEKLY_SUMMARY_SQL = with_ctes(*RESTATED_CTES, WEEKLY_CTE, body="SELECT * FROM weekly")

RESTATED_TOP_DRIVERS_SQL = with_ctes(*RESTATED_CTES, DRIVERS_CTE, body=top_drivers_body())

RESTATED_MISSING_COST_RECORDS_SQL = with_ctes(ACCEPTED_SHIPMENTS_CTE, *MERGED_COSTS_CTES, body="""
SELECT shipment_id, week_start, region, lane, carrier, ship_mode, units
FROM accepted_shipments s
WHERE NOT EXISTS (SELECT 1 FROM merged_costs c WHERE c.shipment_id = s.shipment_id)""")

_BEFORE = with_ctes(ACCEPTED_SHIPMENTS_CTE, ACCEPTED_COSTS_CTE, ACCEPTED_PLAN_CTE, detail_cte(),
                    ACTUALS_CTE, PLAN_ACTUAL_CTE, BRIDGE_CTE, body="SELECT * FROM bridge")
_AFTER = with_ctes(*RESTATED_CTES, body="SELECT * FROM bridge")

RESTATEMENT_IMPACT_SQL = f"""
WITH before AS ({_BEFORE}),
after AS ({_AFTER})
SELECT b.week_start, b.region, b.lane, b.actual_cost AS actual_cost_before,
       a.actual_cost AS actual_cost_after, b.total_variance AS total_variance_before,
       a.total_variance AS total_variance_after, b.missing_cost_shipments AS missing_cost_before,
       a.missing_cost_shipments AS missing_cost_after,
       CAST(a.actual_cost - b.actual_cost AS DECIMAL(18,2)) AS cost_change
FROM before b JOIN after a
  ON b.week_start = a.week_start AND b.region = a.region AND b.lane = a.lane
WHERE b.actual_cost <> a.actual_cost OR b.missing_cost_shipments <> a.missing_cost_shipments"""
