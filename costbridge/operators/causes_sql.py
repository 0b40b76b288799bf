"""SQL statements of the causes of cost changes, over the raw tables."""

from costbridge.functions.sql_text import sql_ratio, with_ctes
from costbridge.sources.accept_sql import ACCEPTED_COSTS_CTE, ACCEPTED_SHIPMENTS_CTE

ACCESSORIAL_CAUSES_SQL = with_ctes(ACCEPTED_SHIPMENTS_CTE, ACCEPTED_COSTS_CTE, f"""
invoiced AS (
  SELECT s.*, c.accessorial_cost FROM accepted_shipments s JOIN accepted_costs c USING (shipment_id)
),
usual AS (
  SELECT region, lane, on_time_flag, {sql_ratio('sum(accessorial_cost)', 'count(*)', 2, num_scale=2)} AS usual
  FROM invoiced GROUP BY ALL
),
spoken AS (
  SELECT unnest(list_distinct(regexp_extract_all(lower(remarks), '[\\p{{L}}\\p{{M}}\\p{{Nd}}]+'))) AS word,
         on_time_flag, accessorial_cost, accessorial_cost - usual AS extra
  FROM invoiced JOIN usual USING (region, lane, on_time_flag)
)""", body=f"""
SELECT word, count(*) AS shipments, {sql_ratio('count(*) FILTER (on_time_flag = 0)', 'count(*)', 1, factor=100)} AS late_pct,
       {sql_ratio('sum(accessorial_cost)', 'count(*)', 2, num_scale=2)} AS accessorial_per_shipment,
       CAST(sum(extra) AS DECIMAL(18,2)) AS extra_total,
       {sql_ratio('sum(extra)', 'count(*)', 2, num_scale=2)} AS extra_per_shipment
FROM spoken GROUP BY word""")
