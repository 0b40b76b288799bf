"""SQL statements of the accepted inputs, over the raw tables."""

from costbridge.functions.sql_text import with_ctes

ACCEPTED_SHIPMENTS_CTE = """
accepted_shipments AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY received_at) AS rn
    FROM shipments
    WHERE shipment_id IS NOT NULL AND week_start IS NOT NULL AND region IS NOT NULL
      AND lane IS NOT NULL AND origin_fc IS NOT NULL AND destination_fc IS NOT NULL
      AND carrier IS NOT NULL AND ship_mode IS NOT NULL AND units IS NOT NULL
      AND planned_transit_days IS NOT NULL AND actual_transit_days IS NOT NULL
      AND on_time_flag IN (0, 1)
  ) WHERE rn = 1
)"""


def accepted_costs_cte(name: str = "accepted_costs", table: str = "actual_costs",
                       latest: bool = False) -> str:
    """Valid invoices, one per shipment: the earliest (or, for late invoices,
    the latest) invoiced_at, ties to the smaller (larger) invoice_id."""
    order = "invoiced_at DESC, invoice_id DESC" if latest else "invoiced_at, invoice_id"
    return f"""
{name} AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY {order}) AS rn
    FROM {table}
    WHERE shipment_id IS NOT NULL AND linehaul_cost IS NOT NULL AND fuel_surcharge IS NOT NULL
      AND accessorial_cost IS NOT NULL AND total_cost IS NOT NULL AND invoice_status IS NOT NULL
  ) WHERE rn = 1
)"""


ACCEPTED_COSTS_CTE = accepted_costs_cte()

ACCEPTED_PLAN_CTE = """
plan_keys AS (
  SELECT week_start, region, lane FROM weekly_plan
  GROUP BY week_start, region, lane
  HAVING count(DISTINCT (planned_units, planned_cost, forecast_cost_per_unit)) = 1
     AND bool_and(planned_units IS NOT NULL AND planned_cost IS NOT NULL
                  AND forecast_cost_per_unit IS NOT NULL)
     AND week_start IS NOT NULL AND region IS NOT NULL AND lane IS NOT NULL
),
accepted_plan AS (
  SELECT DISTINCT p.* FROM weekly_plan p
  JOIN plan_keys k ON p.week_start = k.week_start AND p.region = k.region AND p.lane = k.lane
)"""

LOAD_SHIPMENTS_SQL = with_ctes(ACCEPTED_SHIPMENTS_CTE, body="SELECT * FROM accepted_shipments")
LOAD_ACTUAL_COSTS_SQL = with_ctes(ACCEPTED_COSTS_CTE, body="SELECT * FROM accepted_costs")
LOAD_WEEKLY_PLAN_SQL = with_ctes(ACCEPTED_PLAN_CTE, body="SELECT * FROM accepted_plan")
