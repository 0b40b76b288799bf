"""SQL statements of the headline findings, over the raw tables."""

from costbridge.functions.sql_text import sql_ratio, with_ctes
from costbridge.operators.reports_sql import (BRIDGE_CTE, DRIVER_CTES, REVIEW_CTES, WEEKLY_CTE,
                                              top_drivers_body)

LATEST_WEEK_SNAPSHOT_SQL = with_ctes(*REVIEW_CTES, WEEKLY_CTE, body="""
SELECT * FROM weekly WHERE shipment_count > 0 ORDER BY week_start DESC LIMIT 1""")

WORST_VARIANCE_WEEK_SQL = with_ctes(*REVIEW_CTES, WEEKLY_CTE, body="""
SELECT * FROM weekly ORDER BY cost_variance DESC, week_start LIMIT 1""")

TOP_OPERATING_DRIVERS_SQL = with_ctes(
    *DRIVER_CTES, "operating AS (SELECT * FROM drivers WHERE missing_cost_shipments = 0)",
    body=top_drivers_body("operating"))

VARIANCE_CONCENTRATION_SQL = with_ctes(*REVIEW_CTES, BRIDGE_CTE, f"""
over_plan AS (
  SELECT week_start, region, lane, total_variance,
         CAST(sum(total_variance) OVER (PARTITION BY week_start) AS DECIMAL(18,2)) AS week_unfavorable_variance
  FROM bridge WHERE total_variance > 0
)""", body=f"""
SELECT *, {sql_ratio('total_variance', 'week_unfavorable_variance', 1, num_scale=2, den_scale=2, factor=100)} AS share_pct
FROM over_plan""")

RECURRING_RATE_PRESSURE_SQL = with_ctes(*DRIVER_CTES, body="""
SELECT region, lane, CAST(count(*) AS BIGINT) AS rate_pressure_weeks,
       CAST(sum(rate_variance) AS DECIMAL(18,2)) AS rate_variance_total,
       min(week_start) AS first_week, max(week_start) AS last_week
FROM drivers WHERE driver_note = 'Rate pressure'
GROUP BY region, lane HAVING count(*) >= 2""")

PUBLISH_READINESS_SQL = with_ctes(*REVIEW_CTES[:4], body="""
SELECT week_start, CAST(count(*) AS BIGINT) AS shipment_count,
       CAST(sum(missing_cost_flag) AS BIGINT) AS missing_cost_shipments,
       sum(missing_cost_flag) = 0 AS publish_ready
FROM detail GROUP BY week_start""")

PLAN_ACCURACY_HISTORY_SQL = with_ctes(*REVIEW_CTES, BRIDGE_CTE, f"""
rate_errors AS (
  SELECT region, lane, actual_cost_per_unit, plan_cost_per_unit,
         {sql_ratio('actual_cost_per_unit - plan_cost_per_unit', 'plan_cost_per_unit', 2,
                    num_scale=4, den_scale=4, factor=100)} AS err,
         {sql_ratio('abs(actual_cost_per_unit - plan_cost_per_unit)', 'plan_cost_per_unit', 2,
                    num_scale=4, den_scale=4, factor=100)} AS abs_err
  FROM bridge
  WHERE actual_units > 0 AND planned_units > 0 AND missing_cost_shipments = 0
)""", """
lane_errors AS (
  SELECT region, lane, count(*) AS n, sum(abs_err) AS abs_sum, sum(err) AS err_sum,
         max(abs_err) AS mx,
         count(*) FILTER (WHERE actual_cost_per_unit > plan_cost_per_unit) AS above,
         count(*) FILTER (WHERE actual_cost_per_unit < plan_cost_per_unit) AS below
  FROM rate_errors WHERE err IS NOT NULL GROUP BY region, lane
)""", body=f"""
SELECT region, lane, CAST(n AS BIGINT) AS weeks_compared,
       {sql_ratio('abs_sum', 'n', 2, num_scale=2)} AS mean_abs_rate_error_pct,
       {sql_ratio('err_sum', 'n', 2, num_scale=2)} AS mean_rate_bias_pct,
       mx AS max_abs_rate_error_pct, CAST(above AS BIGINT) AS weeks_above_plan_rate,
       CAST(below AS BIGINT) AS weeks_below_plan_rate
FROM lane_errors""")
