"""SQL statements of the invoice reconciliation and cost development, over the raw tables."""

from costbridge.functions.sql_text import sql_ratio, with_ctes
from costbridge.operators.restatement_sql import MERGED_COSTS_CTES
from costbridge.schemas import COST_REQUIRED, COSTS
from costbridge.sources.accept_sql import (ACCEPTED_COSTS_CTE, ACCEPTED_PLAN_CTE,
                                           ACCEPTED_SHIPMENTS_CTE)

VALID = " AND ".join(f"{c} IS NOT NULL" for c in COST_REQUIRED)

RECONCILE_SOURCE_TO_REPORT_SQL = with_ctes(ACCEPTED_SHIPMENTS_CTE, ACCEPTED_COSTS_CTE, ACCEPTED_PLAN_CTE, f"""
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY {', '.join(COSTS.names)}) AS copy FROM actual_costs
),
staged AS (
  SELECT n.total_cost, CASE
    WHEN NOT ({VALID}) THEN 'Rejected'
    WHEN copy > 1 THEN 'Repeated copy'
    WHEN n.invoice_id NOT IN (SELECT invoice_id FROM accepted_costs) THEN 'Second invoice'
    WHEN n.shipment_id NOT IN (SELECT shipment_id FROM accepted_shipments) THEN 'No accepted shipment'
    WHEN n.shipment_id NOT IN (SELECT shipment_id FROM accepted_shipments SEMI JOIN accepted_plan
                               USING (week_start, region, lane)) THEN 'Unplanned lane-week'
    ELSE 'Reported' END AS stage
  FROM numbered n
)""", body="""
SELECT s.stage, count(staged.stage) AS row_count,
       CAST(coalesce(sum(total_cost), 0) AS DECIMAL(18,2)) AS cost
FROM (SELECT unnest(['Rejected', 'Repeated copy', 'Second invoice', 'No accepted shipment',
                     'Unplanned lane-week', 'Reported']) AS stage) s
LEFT JOIN staged ON staged.stage = s.stage GROUP BY s.stage""")

WEEK_COST_DEVELOPMENT_SQL = with_ctes(ACCEPTED_SHIPMENTS_CTE, *MERGED_COSTS_CTES, f"""
weeks AS (SELECT week_start, count(*) AS shipment_count FROM accepted_shipments GROUP BY week_start),
moments AS (SELECT *, CAST(unnest(range(1, 27)) AS BIGINT) AS weeks_elapsed FROM weeks),
invoices AS (
  SELECT s.week_start, c.* FROM accepted_shipments s JOIN (
    SELECT 0 AS late, shipment_id, total_cost, invoiced_at, invoice_id FROM actual_costs WHERE {VALID}
    UNION ALL
    SELECT 1, shipment_id, total_cost, invoiced_at, invoice_id FROM late_costs WHERE {VALID}) c
  ON c.shipment_id = s.shipment_id
),
known AS (
  SELECT m.week_start, m.weeks_elapsed, i.total_cost
  FROM moments m JOIN invoices i ON i.week_start = m.week_start
   AND i.invoiced_at < CAST(CAST(m.week_start + CAST(7 * m.weeks_elapsed AS INTEGER) AS DATE) AS TIMESTAMPTZ)
  QUALIFY row_number() OVER (
    PARTITION BY i.shipment_id, m.weeks_elapsed
    ORDER BY late DESC, CASE WHEN late = 1 THEN epoch_us(invoiced_at) ELSE -epoch_us(invoiced_at) END DESC,
             CASE WHEN late = 1 THEN invoice_id ELSE -invoice_id END DESC) = 1
),
sums AS (SELECT week_start, weeks_elapsed, count(*) AS n, sum(total_cost) AS cost FROM known GROUP BY ALL),
final AS (
  SELECT s.week_start, sum(m.total_cost) AS final_cost
  FROM accepted_shipments s JOIN merged_costs m ON m.shipment_id = s.shipment_id GROUP BY s.week_start
)""", body=f"""
SELECT m.week_start, m.weeks_elapsed, m.shipment_count, coalesce(n, 0) AS invoiced_shipments,
       CAST(coalesce(cost, 0) AS DECIMAL(18,2)) AS known_cost,
       {sql_ratio('coalesce(n, 0)', 'shipment_count', 1, factor=100)} AS coverage_pct,
       {sql_ratio('coalesce(cost, 0)', 'coalesce(final_cost, 0)', 1, 2, 2, 100)} AS settled_pct
FROM moments m LEFT JOIN sums s ON s.week_start = m.week_start AND s.weeks_elapsed = m.weeks_elapsed
LEFT JOIN final f ON f.week_start = m.week_start""")
