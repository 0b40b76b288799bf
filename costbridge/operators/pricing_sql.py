"""SQL statements of the rate analyses, over the raw tables."""

from costbridge.functions.sql_text import sql_ratio, with_ctes
from costbridge.operators.reports_sql import ACTUALS_CTE, BRIDGE_CTE, PLAN_ACTUAL_CTE, detail_cte
from costbridge.sources.accept_sql import (ACCEPTED_COSTS_CTE, ACCEPTED_PLAN_CTE,
                                           ACCEPTED_SHIPMENTS_CTE)

DETAIL_CTES = (ACCEPTED_SHIPMENTS_CTE, ACCEPTED_COSTS_CTE, detail_cte())

COST_PER_MILE_SQL = with_ctes(*DETAIL_CTES, """
routes AS (
  SELECT * FROM lane_distances WHERE miles > 0
  QUALIFY row_number() OVER (PARTITION BY origin_fc, destination_fc
                             ORDER BY measured_on DESC, route_id DESC) = 1
)""", body=f"""
SELECT d.origin_fc, d.destination_fc, d.ship_mode, any_value(r.miles) AS miles,
       count(*) AS shipment_count, CAST(sum(d.total_cost) AS DECIMAL(18,2)) AS actual_cost,
       {sql_ratio('sum(d.total_cost)', 'count(*) * any_value(r.miles)', 4, 2)} AS cost_per_mile,
       {sql_ratio('sum(d.linehaul_cost)', 'count(*) * any_value(r.miles)', 4, 2)} AS linehaul_per_mile
FROM detail d LEFT JOIN routes r
  ON r.origin_fc = d.origin_fc AND r.destination_fc = d.destination_fc
WHERE d.missing_cost_flag = 0
GROUP BY d.origin_fc, d.destination_fc, d.ship_mode""")

CONSTANT_CURRENCY_BRIDGE_SQL = with_ctes(
    *DETAIL_CTES, ACCEPTED_PLAN_CTE, ACTUALS_CTE, PLAN_ACTUAL_CTE, BRIDGE_CTE, f"""
foreign_bills AS (
  SELECT DISTINCT invoice_id, upper(currency) AS currency, billed_total FROM billed_amounts
  WHERE billed_total IS NOT NULL
),
asked AS (
  SELECT DISTINCT p.week_start, q.currency
  FROM accepted_plan p, (SELECT DISTINCT upper(currency) AS currency FROM exchange_rates) q
),
week_rates AS (
  SELECT a.week_start, a.currency, q.units_per_usd
  FROM asked a JOIN exchange_rates q
    ON upper(q.currency) = a.currency AND q.units_per_usd > 0
   AND q.quoted_at < CAST(a.week_start - 14 AS TIMESTAMPTZ)
  QUALIFY row_number() OVER (PARTITION BY a.week_start, a.currency
                             ORDER BY q.quoted_at DESC, q.quote_id DESC) = 1
),
effects AS (
  SELECT s.week_start, s.region, s.lane, count(*) AS n,
         sum(c.total_cost - {sql_ratio('f.billed_total', 'r.units_per_usd', 2, 2, 6)}) AS effect
  FROM accepted_costs c
  JOIN foreign_bills f ON f.invoice_id = c.invoice_id
  JOIN accepted_shipments s ON s.shipment_id = c.shipment_id
  JOIN week_rates r ON r.week_start = s.week_start AND r.currency = f.currency
  GROUP BY ALL
)""", body="""
SELECT b.week_start, b.region, b.lane, b.total_variance, coalesce(e.n, 0) AS foreign_invoices,
       CAST(coalesce(e.effect, 0) AS DECIMAL(18,2)) AS currency_effect,
       CAST(b.total_variance - coalesce(e.effect, 0) AS DECIMAL(18,2)) AS constant_currency_variance
FROM bridge b LEFT JOIN effects e
  ON e.week_start = b.week_start AND e.region = b.region AND e.lane = b.lane""")
