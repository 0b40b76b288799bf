"""SQL statements of the review reports, over the raw tables."""

from costbridge.functions.sql_text import sql_ratio, with_ctes
from costbridge.sources.accept_sql import (ACCEPTED_COSTS_CTE, ACCEPTED_PLAN_CTE,
                                           ACCEPTED_SHIPMENTS_CTE)


def detail_cte(costs: str = "accepted_costs") -> str:
    return f"""
detail AS (
  SELECT s.shipment_id, s.week_start, s.region, s.lane, s.origin_fc, s.destination_fc,
         s.carrier, s.ship_mode, s.units, s.planned_transit_days, s.actual_transit_days,
         s.on_time_flag, c.linehaul_cost, c.fuel_surcharge, c.accessorial_cost, c.total_cost,
         c.invoice_status,
         CAST(CASE WHEN c.shipment_id IS NULL THEN 1 ELSE 0 END AS INTEGER) AS missing_cost_flag,
         CAST(CASE WHEN c.shipment_id IS NULL THEN 0 ELSE s.units END AS BIGINT) AS costed_units,
         CASE WHEN c.shipment_id IS NOT NULL
              THEN {sql_ratio('c.total_cost', 's.units', 4, num_scale=2)} END AS shipment_cost_per_unit
  FROM accepted_shipments s LEFT JOIN {costs} c ON s.shipment_id = c.shipment_id
)"""


ACTUALS_CTE = f"""
lw_sums AS (
  SELECT week_start, region, lane,
         count(*) AS shipment_count, sum(units) AS actual_units,
         sum(costed_units) AS costed_units, coalesce(sum(total_cost), 0) AS cost,
         sum(on_time_flag) AS on_time_shipments, sum(actual_transit_days) AS transit_days,
         count(actual_transit_days) AS transit_rows, sum(missing_cost_flag) AS missing_cost_shipments
  FROM detail GROUP BY week_start, region, lane
),
actuals AS (
  SELECT week_start, region, lane,
         CAST(shipment_count AS BIGINT) AS shipment_count,
         CAST(actual_units AS BIGINT) AS actual_units,
         CAST(costed_units AS BIGINT) AS costed_units,
         CAST(cost AS DECIMAL(18,2)) AS actual_cost,
         CAST(on_time_shipments AS BIGINT) AS on_time_shipments,
         {sql_ratio('on_time_shipments', 'shipment_count', 1, factor=100)} AS on_time_rate_pct,
         {sql_ratio('transit_days', 'transit_rows', 2)} AS avg_actual_transit_days,
         CAST(missing_cost_shipments AS BIGINT) AS missing_cost_shipments,
         {sql_ratio('cost', 'actual_units', 4, num_scale=2)} AS reported_cost_per_unit,
         {sql_ratio('cost', 'costed_units', 4, num_scale=2)} AS costed_cost_per_unit
  FROM lw_sums
)"""

PLAN_ACTUAL_CTE = f"""
pa_base AS (
  SELECT p.week_start, p.region, p.lane, p.planned_units AS up, p.planned_cost AS cp,
         coalesce(a.actual_units, 0) AS ua, coalesce(a.actual_cost, 0) AS ca,
         a.shipment_count, a.on_time_shipments, a.on_time_rate_pct,
         a.avg_actual_transit_days, a.missing_cost_shipments
  FROM accepted_plan p LEFT JOIN actuals a
    ON p.week_start = a.week_start AND p.region = a.region AND p.lane = a.lane
),
plan_actual AS (
  SELECT week_start, region, lane,
         CAST(up AS BIGINT) AS planned_units, CAST(ua AS BIGINT) AS actual_units,
         CAST(ua - up AS BIGINT) AS unit_variance,
         CAST(cp AS DECIMAL(18,2)) AS planned_cost, CAST(ca AS DECIMAL(18,2)) AS actual_cost,
         CAST(ca - cp AS DECIMAL(18,2)) AS cost_variance,
         {sql_ratio('ca - cp', 'cp', 1, num_scale=2, den_scale=2, factor=100)} AS cost_variance_pct,
         {sql_ratio('cp', 'up', 4, num_scale=2)} AS plan_cost_per_unit,
         {sql_ratio('ca', 'ua', 4, num_scale=2)} AS actual_cost_per_unit,
         {sql_ratio('(ua - up) * cp', 'up', 2, num_scale=2)} AS volume_variance,
         {sql_ratio('ca * up - ua * cp', 'up', 2, num_scale=2)} AS rate_variance,
         CAST(coalesce(shipment_count, 0) AS BIGINT) AS shipment_count,
         CAST(coalesce(on_time_shipments, 0) AS BIGINT) AS on_time_shipments,
         on_time_rate_pct, avg_actual_transit_days,
         CAST(coalesce(missing_cost_shipments, 0) AS BIGINT) AS missing_cost_shipments
  FROM pa_base
)"""


def summary_cte(name: str, keys: str, partition: str = "") -> str:
    """Weekly (or per-``keys``) sums of plan_actual with recomputed ratios and
    the previous row's actual cost within ``partition``."""
    over = f"PARTITION BY {partition} ORDER BY week_start" if partition else "ORDER BY week_start"
    return f"""
{name}_sums AS (
  SELECT {keys}, sum(actual_units) AS ua, sum(planned_units) AS up, sum(actual_cost) AS ca,
         sum(planned_cost) AS cp, sum(shipment_count) AS n, sum(on_time_shipments) AS ot,
         sum(missing_cost_shipments) AS miss
  FROM plan_actual GROUP BY {keys}
),
{name} AS (
  SELECT {keys}, CAST(ua AS BIGINT) AS actual_units, CAST(up AS BIGINT) AS planned_units,
         CAST(ua - up AS BIGINT) AS unit_variance,
         CAST(ca AS DECIMAL(18,2)) AS actual_cost, CAST(cp AS DECIMAL(18,2)) AS planned_cost,
         CAST(ca - cp AS DECIMAL(18,2)) AS cost_variance,
         {sql_ratio('ca - cp', 'cp', 1, num_scale=2, den_scale=2, factor=100)} AS cost_variance_pct,
         {sql_ratio('ca', 'ua', 4, num_scale=2)} AS actual_cost_per_unit,
         {sql_ratio('cp', 'up', 4, num_scale=2)} AS plan_cost_per_unit,
         CAST(n AS BIGINT) AS shipment_count,
         {sql_ratio('ot', 'n', 1, factor=100)} AS on_time_rate_pct,
         CAST(miss AS BIGINT) AS missing_cost_shipments,
         CAST(lag(ca) OVER ({over}) AS DECIMAL(18,2)) AS prior_week_actual_cost,
         CAST(ca - lag(ca) OVER ({over}) AS DECIMAL(18,2)) AS prior_week_cost_change
  FROM {name}_sums
)"""


WEEKLY_CTE = summary_cte("weekly", "week_start")

BRIDGE_CTE = """
bridge AS (
  SELECT week_start, region, lane, planned_units, actual_units, unit_variance, planned_cost,
         actual_cost, cost_variance AS total_variance, plan_cost_per_unit, actual_cost_per_unit,
         volume_variance, rate_variance, missing_cost_shipments
  FROM plan_actual
)"""

DRIVERS_CTE = """
drivers AS (
  SELECT week_start, region, lane, planned_units, actual_units, planned_cost, actual_cost,
         total_variance, volume_variance, rate_variance, missing_cost_shipments,
         CASE WHEN missing_cost_shipments > 0 THEN 'Data quality: missing cost record'
              WHEN abs(rate_variance) >= abs(volume_variance) AND rate_variance > 0 THEN 'Rate pressure'
              WHEN abs(rate_variance) >= abs(volume_variance) AND rate_variance < 0 THEN 'Rate favorability'
              WHEN volume_variance > 0 THEN 'Volume above plan'
              ELSE 'Volume below plan' END AS driver_note
  FROM bridge
)"""

# The chain every report reads, up to the labelled bridge.
REVIEW_CTES = (ACCEPTED_SHIPMENTS_CTE, ACCEPTED_COSTS_CTE, ACCEPTED_PLAN_CTE, detail_cte(),
               ACTUALS_CTE, PLAN_ACTUAL_CTE)
DRIVER_CTES = REVIEW_CTES + (BRIDGE_CTE, DRIVERS_CTE)


def top_drivers_body(source: str = "drivers", n: int = 10) -> str:
    return f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY abs(total_variance) DESC, week_start,
              lane, region) AS BIGINT) AS variance_rank, *
  FROM {source}
) WHERE variance_rank <= {n}"""


SHIPMENT_COST_DETAIL_SQL = with_ctes(*REVIEW_CTES[:4], body="SELECT * FROM detail")
LANE_WEEK_ACTUALS_SQL = with_ctes(*REVIEW_CTES[:5], body="SELECT * FROM actuals")
LANE_WEEK_PLAN_ACTUAL_SQL = with_ctes(*REVIEW_CTES, body="SELECT * FROM plan_actual")
WEEKLY_WBR_SUMMARY_SQL = with_ctes(*REVIEW_CTES, WEEKLY_CTE, body="SELECT * FROM weekly")
VARIANCE_BRIDGE_SQL = with_ctes(*REVIEW_CTES, BRIDGE_CTE, body="SELECT * FROM bridge")
CLASSIFY_DRIVERS_SQL = with_ctes(*DRIVER_CTES, body="SELECT * FROM drivers")
TOP_VARIANCE_DRIVERS_SQL = with_ctes(*DRIVER_CTES, body=top_drivers_body())
REGION_WEEK_SUMMARY_SQL = with_ctes(
    *REVIEW_CTES, summary_cte("region_weekly", "region, week_start", partition="region"),
    body="SELECT * FROM region_weekly")
LANE_WEEK_OVER_WEEK_SQL = with_ctes(*REVIEW_CTES, BRIDGE_CTE, body="""
SELECT week_start, region, lane, actual_cost, total_variance,
       lag(actual_cost) OVER w AS prior_actual_cost,
       lag(total_variance) OVER w AS prior_total_variance,
       CAST(actual_cost - lag(actual_cost) OVER w AS DECIMAL(18,2)) AS cost_change,
       CAST(total_variance - lag(total_variance) OVER w AS DECIMAL(18,2)) AS variance_change
FROM bridge
WINDOW w AS (PARTITION BY region, lane ORDER BY week_start)""")
WEEKLY_TOP_DRIVERS_SQL = with_ctes(*DRIVER_CTES, body="""
SELECT week_start, week_rank, region, lane, total_variance, volume_variance, rate_variance,
       missing_cost_shipments, driver_note
FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY week_start ORDER BY abs(total_variance) DESC,
                 lane, region) AS BIGINT) AS week_rank
  FROM drivers
) WHERE week_rank <= 3""")
VARIANCE_ROLLUP_SQL = with_ctes(*REVIEW_CTES, BRIDGE_CTE, body="""
SELECT CASE grouping(week_start, region, lane) WHEN 0 THEN 'lane' WHEN 1 THEN 'region'
            WHEN 3 THEN 'network' ELSE 'period' END AS rollup_level,
       week_start, region, lane, CAST(count(*) AS BIGINT) AS lane_weeks,
       CAST(sum(planned_units) AS BIGINT) AS planned_units,
       CAST(sum(actual_units) AS BIGINT) AS actual_units,
       CAST(sum(planned_cost) AS DECIMAL(18,2)) AS planned_cost,
       CAST(sum(actual_cost) AS DECIMAL(18,2)) AS actual_cost,
       CAST(sum(total_variance) AS DECIMAL(18,2)) AS total_variance,
       CAST(sum(volume_variance) AS DECIMAL(18,2)) AS volume_variance,
       CAST(sum(rate_variance) AS DECIMAL(18,2)) AS rate_variance,
       CAST(sum(CASE WHEN volume_variance IS NULL OR rate_variance IS NULL THEN total_variance ELSE 0 END)
            AS DECIMAL(18,2)) AS unsplit_variance,
       CAST(sum(missing_cost_shipments) AS BIGINT) AS missing_cost_shipments
FROM bridge
GROUP BY ROLLUP (week_start, region, lane)""")
