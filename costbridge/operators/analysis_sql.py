"""SQL statements of the follow-up analyses, over the raw tables."""

from costbridge.functions.sql_text import sql_ratio, with_ctes
from costbridge.operators.reports_sql import BRIDGE_CTE, REVIEW_CTES
from costbridge.sources.accept_sql import ACCEPTED_SHIPMENTS_CTE

CARRIER_WEEKS_CTE = f"""
cw_sums AS (
  SELECT week_start, region, lane, carrier, count(*) AS n, sum(units) AS ua,
         coalesce(sum(total_cost), 0) AS cost, sum(on_time_flag) AS ot,
         sum(missing_cost_flag) AS miss
  FROM detail GROUP BY week_start, region, lane, carrier
),
carrier_weeks AS (
  SELECT week_start, region, lane, carrier, CAST(n AS BIGINT) AS shipment_count,
         CAST(ua AS BIGINT) AS actual_units, CAST(cost AS DECIMAL(18,2)) AS actual_cost,
         CAST(ot AS BIGINT) AS on_time_shipments,
         {sql_ratio('ot', 'n', 1, factor=100)} AS on_time_rate_pct,
         CAST(miss AS BIGINT) AS missing_cost_shipments,
         {sql_ratio('cost', 'ua', 4, num_scale=2)} AS reported_cost_per_unit
  FROM cw_sums
)"""

CARRIER_WEEK_ACTUALS_SQL = with_ctes(*REVIEW_CTES[:4], CARRIER_WEEKS_CTE,
                                     body="SELECT * FROM carrier_weeks")

CARRIER_MIX_SHIFT_SQL = with_ctes(*REVIEW_CTES[:5], CARRIER_WEEKS_CTE, """
lanes AS (
  SELECT week_start, region, lane, actual_units AS lane_units,
         lag(week_start) OVER (PARTITION BY region, lane ORDER BY week_start) AS prior_week,
         lag(actual_units) OVER (PARTITION BY region, lane ORDER BY week_start) AS prior_lane_units
  FROM actuals
)""", f"""
shares AS (
  SELECT c.week_start, c.region, c.lane, c.carrier,
         {sql_ratio('c.actual_units', 'l.lane_units', 1, factor=100)} AS unit_share_pct,
         CASE WHEN l.prior_week IS NOT NULL
              THEN {sql_ratio('coalesce(p.actual_units, 0)', 'l.prior_lane_units', 1, factor=100)}
         END AS prior_unit_share_pct
  FROM carrier_weeks c
  JOIN lanes l ON c.week_start = l.week_start AND c.region = l.region AND c.lane = l.lane
  LEFT JOIN carrier_weeks p ON p.week_start = l.prior_week AND p.region = c.region
       AND p.lane = c.lane AND p.carrier = c.carrier
)""", body="""
SELECT *, CAST(unit_share_pct - prior_unit_share_pct AS DECIMAL(18,1)) AS share_change FROM shares""")

ACCESSORIAL_SHARE_SQL = with_ctes(*REVIEW_CTES[:4], """
parts AS (
  SELECT week_start, region, lane, sum(linehaul_cost) AS lh, sum(fuel_surcharge) AS fuel,
         sum(accessorial_cost) AS acc,
         sum(linehaul_cost) + sum(fuel_surcharge) + sum(accessorial_cost) AS total
  FROM detail WHERE missing_cost_flag = 0 GROUP BY week_start, region, lane
)""", body=f"""
SELECT week_start, region, lane, CAST(lh AS DECIMAL(18,2)) AS linehaul_total,
       CAST(fuel AS DECIMAL(18,2)) AS fuel_total, CAST(acc AS DECIMAL(18,2)) AS accessorial_total,
       CAST(total AS DECIMAL(18,2)) AS parts_total,
       {sql_ratio('fuel', 'total', 1, 2, 2, 100)} AS fuel_share_pct,
       {sql_ratio('acc', 'total', 1, 2, 2, 100)} AS accessorial_share_pct
FROM parts""")

LATE_VS_ON_TIME_COST_SQL = with_ctes(*REVIEW_CTES[:4], """
flags AS (
  SELECT region, lane,
         count(*) FILTER (WHERE on_time_flag = 1) AS ot_n, count(*) FILTER (WHERE on_time_flag = 0) AS late_n,
         sum(total_cost) FILTER (WHERE on_time_flag = 1) AS ot_cost,
         sum(total_cost) FILTER (WHERE on_time_flag = 0) AS late_cost,
         sum(units) FILTER (WHERE on_time_flag = 1) AS ot_units,
         sum(units) FILTER (WHERE on_time_flag = 0) AS late_units,
         sum(accessorial_cost) FILTER (WHERE on_time_flag = 1) AS ot_acc,
         sum(accessorial_cost) FILTER (WHERE on_time_flag = 0) AS late_acc
  FROM detail WHERE missing_cost_flag = 0 GROUP BY region, lane
)""", body=f"""
SELECT region, lane, CAST(ot_n AS BIGINT) AS on_time_shipments, CAST(late_n AS BIGINT) AS late_shipments,
       {sql_ratio('ot_cost', 'ot_units', 4, num_scale=2)} AS on_time_cost_per_unit,
       {sql_ratio('late_cost', 'late_units', 4, num_scale=2)} AS late_cost_per_unit,
       {sql_ratio('ot_acc', 'ot_n', 2, num_scale=2)} AS on_time_accessorial_per_shipment,
       {sql_ratio('late_acc', 'late_n', 2, num_scale=2)} AS late_accessorial_per_shipment
FROM flags""")

TRANSIT_DELAY_PROFILE_SQL = with_ctes(ACCEPTED_SHIPMENTS_CTE, """
delays AS (
  SELECT region, lane, carrier, on_time_flag, actual_transit_days - planned_transit_days AS delay
  FROM accepted_shipments
),
profile AS (
  SELECT region, lane, carrier, count(*) AS n, count(*) FILTER (WHERE delay > 0) AS delayed,
         sum(delay) AS delay_sum, count(delay) AS delay_rows, max(delay) AS max_delay,
         count(*) FILTER (WHERE (on_time_flag = 1 AND delay > 0) OR (on_time_flag = 0 AND delay <= 0)) AS mismatches
  FROM delays GROUP BY region, lane, carrier
)""", body=f"""
SELECT region, lane, carrier, CAST(n AS BIGINT) AS shipment_count,
       CAST(delayed AS BIGINT) AS delayed_shipments,
       {sql_ratio('delayed', 'n', 1, factor=100)} AS delay_rate_pct,
       {sql_ratio('delay_sum', 'delay_rows', 2)} AS avg_delay_days,
       CAST(max_delay AS BIGINT) AS max_delay_days, CAST(mismatches AS BIGINT) AS flag_mismatches
FROM profile""")

ACCRUAL_EXPOSURE_SQL = with_ctes(*REVIEW_CTES[:4], """
status AS (
  SELECT week_start,
         coalesce(sum(total_cost) FILTER (WHERE invoice_status = 'Accrued'), 0) AS accrued,
         coalesce(sum(total_cost) FILTER (WHERE invoice_status = 'Closed'), 0) AS closed,
         coalesce(sum(total_cost) FILTER (WHERE invoice_status NOT IN ('Accrued', 'Closed')), 0) AS other
  FROM detail WHERE missing_cost_flag = 0 GROUP BY week_start
)""", body=f"""
SELECT week_start, CAST(accrued AS DECIMAL(18,2)) AS accrued_cost,
       CAST(closed AS DECIMAL(18,2)) AS closed_cost, CAST(other AS DECIMAL(18,2)) AS other_status_cost,
       CAST(accrued + closed + other AS DECIMAL(18,2)) AS reported_cost,
       {sql_ratio('accrued', 'accrued + closed + other', 1, 2, 2, 100)} AS accrued_share_pct
FROM status""")

LATE_SHIPMENT_RECORDS_SQL = """
WITH records AS (
  SELECT DISTINCT shipment_id, received_at, week_start, lane FROM shipments
),
firsts AS (
  SELECT *, min(received_at) OVER (PARTITION BY shipment_id) AS first_received,
         epoch_us(received_at) - CAST(epoch(CAST(week_start AS TIMESTAMP)) AS BIGINT) * 1000000 AS since
  FROM records
)
SELECT shipment_id, received_at, week_start, lane,
       CAST(floor(since / 86400000000.0) AS BIGINT) AS days_after_week_start,
       received_at = first_received AS is_first_version
FROM firsts WHERE since >= 8 * 86400000000"""

DUAL_DRIVER_LANE_WEEKS_SQL = with_ctes(*REVIEW_CTES, BRIDGE_CTE, body=f"""
SELECT week_start, region, lane, actual_units, planned_units, total_variance, volume_variance,
       rate_variance,
       {sql_ratio('rate_variance', 'volume_variance + rate_variance', 1, 2, 2, 100)} AS rate_share_pct
FROM bridge
WHERE volume_variance > 0 AND rate_variance > 0 AND missing_cost_shipments = 0""")

CARRIER_SCORECARD_SQL = with_ctes(*REVIEW_CTES[:4], """
carrier_lanes AS (
  SELECT carrier, region, lane, count(*) AS n, sum(units) AS ua, sum(costed_units) AS cu,
         sum(total_cost) AS cost, sum(accessorial_cost) AS acc, sum(on_time_flag) AS ot,
         sum(actual_transit_days - planned_transit_days) AS delay, sum(missing_cost_flag) AS miss
  FROM detail GROUP BY carrier, region, lane
)""", """
carriers AS (
  SELECT carrier, count(*) AS lanes, sum(n) AS n, sum(ua) AS ua, sum(cu) AS cu,
         coalesce(sum(cost), 0) AS cost, coalesce(sum(acc), 0) AS acc, sum(ot) AS ot,
         sum(delay) AS delay, sum(miss) AS miss
  FROM carrier_lanes GROUP BY carrier
)""", body=f"""
SELECT carrier, CAST(lanes AS BIGINT) AS lanes_served, CAST(n AS BIGINT) AS shipment_count,
       CAST(ua AS BIGINT) AS actual_units, CAST(cu AS BIGINT) AS costed_units,
       CAST(cost AS DECIMAL(18,2)) AS actual_cost,
       {sql_ratio('cost', 'cu', 4, num_scale=2)} AS costed_cost_per_unit,
       CAST(ot AS BIGINT) AS on_time_shipments,
       {sql_ratio('ot', 'n', 1, factor=100)} AS on_time_rate_pct,
       {sql_ratio('delay', 'n', 2)} AS avg_transit_delay_days,
       CAST(acc AS DECIMAL(18,2)) AS accessorial_cost,
       {sql_ratio('acc', 'cost', 1, num_scale=2, den_scale=2, factor=100)} AS accessorial_share_pct,
       CAST(miss AS BIGINT) AS missing_cost_shipments
FROM carriers""")

INVOICE_LAG_PROFILE_SQL = with_ctes(*REVIEW_CTES[:3], """
lags AS (
  SELECT s.region, s.lane, s.carrier,
         CAST(floor((epoch_us(c.invoiced_at) - epoch_us(s.shipped_at)) / 86400000000) AS BIGINT) AS lag
  FROM accepted_shipments s JOIN accepted_costs c ON s.shipment_id = c.shipment_id
)""", """
lag_sums AS (
  SELECT region, lane, carrier, count(*) AS n, sum(lag) AS lag_sum, count(lag) AS lag_rows,
         max(lag) AS mx, count(*) FILTER (WHERE lag <= 7) AS w7,
         count(*) FILTER (WHERE lag <= 14) AS w14, count(*) FILTER (WHERE lag < 0) AS early
  FROM lags GROUP BY region, lane, carrier
)""", body=f"""
SELECT region, lane, carrier, CAST(n AS BIGINT) AS invoiced_shipments,
       {sql_ratio('lag_sum', 'lag_rows', 2)} AS avg_invoice_lag_days,
       CAST(mx AS BIGINT) AS max_invoice_lag_days,
       {sql_ratio('w7', 'lag_rows', 1, factor=100)} AS within_7_days_pct,
       {sql_ratio('w14', 'lag_rows', 1, factor=100)} AS within_14_days_pct,
       CAST(early AS BIGINT) AS invoiced_before_shipping
FROM lag_sums""")
