"""Look ahead: the coming quarter's draft plan, and where the year will close against its plan."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costbridge.functions.measures import cost_per_unit
from costbridge.schemas import LANE_WEEK
from costbridge.session import shared_dir

YEAR_DAYS = 364
# One earlier year is weak evidence of a season, so only this part of its swing is taken.
SEASON_WEIGHT = 0.5
# Planned weeks that the network's cost against plan is worth to a lane's own.
NETWORK_WEEKS = 8


def draft_weekly_plan(actuals: DataFrame, plan: DataFrame, cutoff: dt.date, weeks: int = 13) -> DataFrame:
    """Plan rows for ``weeks`` weeks from ``cutoff`` on, for every lane planned before it.

    A lane's mean week over the ``weeks`` weeks before the cut-off, times half the
    season's swing: how last year's same week of the whole network compares with the
    mean of the weeks before last year's cut-off. Without last year's weeks the
    season is 1. Nothing at or after the cut-off is read.
    """
    past = actuals.where(F.col("week_start") < F.lit(cutoff))
    start, year = cutoff - dt.timedelta(weeks=weeks), dt.timedelta(days=YEAR_DAYS)
    level = past.where(F.col("week_start") >= F.lit(start)).groupBy("region", "lane").agg(
        (F.sum("actual_units") / weeks).alias("_units"),
        (F.sum("actual_cost").cast("double") / weeks).alias("_cost"))
    network = {r.week_start: r for r in past.where(F.col("week_start") >= F.lit(start - year)).groupBy(
        "week_start").agg(F.sum("actual_units").alias("units"), F.sum("actual_cost").alias("cost")).collect()}

    def season(week: dt.date, measure: str) -> float:
        base = [network.get(start - year + dt.timedelta(weeks=i)) for i in range(weeks)]
        same = network.get(week - year)
        if same is None or None in base or sum(r[measure] for r in base) <= 0:
            return 1.0
        swing = float(same[measure] * weeks / sum(r[measure] for r in base)) - 1.0
        return max(0.0, 1.0 + SEASON_WEIGHT * swing)

    ahead = [cutoff + dt.timedelta(weeks=i) for i in range(weeks)]
    each = F.array(*[F.struct(F.lit(w).alias("week_start"), F.lit(season(w, "units")).alias("_u"),
                              F.lit(season(w, "cost")).alias("_c")) for w in ahead])
    lanes = plan.where(F.col("week_start") < F.lit(cutoff)).select("region", "lane").distinct()

    def planned(value: str, by: str, places: int) -> F.Column:
        return F.greatest(F.round(F.coalesce(value, F.lit(0.0)) * F.col(by), places), F.lit(0.0))

    drafted = lanes.join(level, ["region", "lane"], "left").select("*", F.inline(each)).select(
        "week_start", "region", "lane", planned("_units", "_u", 0).cast("long").alias("planned_units"),
        planned("_cost", "_c", 2).cast("decimal(18,2)").alias("planned_cost"))
    return drafted.withColumn("forecast_cost_per_unit", cost_per_unit("planned_cost", "planned_units"))


def invoice_chances(shipments: DataFrame, costs: DataFrame, as_of: dt.date, settled: int = 13) -> list[float]:
    """Chance that a shipment without an invoice n weeks after its week began still gets one, for n up to ``settled``.

    Taken from the shipments older than ``settled`` weeks: of those that had no
    invoice after n weeks, how many got one later. Without any, the chance is 1.
    """
    old = shipments.where(F.col("week_start") < F.lit(as_of - dt.timedelta(weeks=settled)))
    elapsed = F.floor((F.expr("unix_micros(invoiced_at) div 86400000000") - F.unix_date("week_start")) / 7)
    lags = (old.select("shipment_id", "week_start").join(costs.select("shipment_id", "invoiced_at"), "shipment_id", "left")
            .groupBy(F.when(F.col("invoiced_at").isNotNull(), F.least(F.greatest(elapsed, F.lit(0)), F.lit(settled)))
                     .alias("lag")).count())
    counts = {r.lag: r["count"] for r in lags.collect()}
    later = [sum(n for lag, n in counts.items() if lag is not None and lag >= week) for week in range(settled + 1)]
    never = counts.get(None, 0)
    return [n / (n + never) if n + never else 1.0 for n in later]


def year_end_outlook(plan_actual: DataFrame, accruals: DataFrame, as_of: dt.date, first_week: dt.date,
                     last_week: dt.date, chances: list[float] | None = None) -> DataFrame:
    """Each planned lane's cost to date, still to be invoiced and to come, against its plan for the year.

    ``plan_actual`` holds the lane-weeks as known at ``as_of``, ``accruals`` the
    expected cost of shipments without an invoice then, and ``chances`` how likely
    each gets one, by weeks since its week began (the last for all older ones;
    certain if not given). The weeks ahead cost their plan times how the lane has
    run against its plan so far, which leans on the network's ratio where the lane
    has few planned weeks, times how that ratio moved at this time last year.
    """
    shared_dir(plan_actual.sparkSession)
    year, week = dt.timedelta(days=YEAR_DAYS), F.col("week_start")
    past = week < F.lit(as_of)
    age = F.least(F.floor(F.date_diff(F.lit(as_of), week) / 7), F.lit(len(chances or [1.0]) - 1)).cast("int")
    chance = F.when(past, F.array(*[F.lit(float(c)) for c in chances or [1.0]])[F.greatest(age, F.lit(0))])
    due = accruals.groupBy(*LANE_WEEK).agg(F.sum("estimated_cost").cast("double").alias("due"))
    rows = (plan_actual.where(week.between(F.lit(first_week - year), F.lit(last_week)))
            .select(*LANE_WEEK, "planned_cost", "actual_cost").join(due, LANE_WEEK, "left")
            .withColumn("due", F.round(F.col("due") * chance, 2).cast("decimal(18,2)"))).checkpoint()

    def total(value: str, part: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(part, F.col(value))), F.lit(0)).cast("decimal(18,2)")

    def ratio(start: dt.date, end: dt.date) -> F.Column:
        part = (week >= F.lit(start)) & (week < F.lit(end))
        cost = (total("actual_cost", part) + total("due", part)).cast("double")
        return cost / F.nullif(total("planned_cost", part).cast("double"), F.lit(0.0))

    network = rows.agg(ratio(first_week, as_of).alias("now"), ratio(first_week - year, as_of - year).alias("before"),
                       ratio(as_of - year, last_week + dt.timedelta(weeks=1) - year).alias("after")).first()
    usual = F.lit(1.0 if network.now is None else network.now)
    season = network.after / network.before if network.before and network.after else 1.0
    lanes = rows.where(week >= F.lit(first_week)).groupBy("region", "lane").agg(
        total("planned_cost", F.lit(True)).alias("planned_cost"),
        total("actual_cost", F.lit(True)).alias("cost_to_date"),
        total("due", past).alias("accrued_cost"), total("planned_cost", ~past).alias("_ahead"),
        F.coalesce(ratio(first_week, as_of), usual).alias("_own"), F.count_if(past).alias("_weeks"))
    leaning = (F.col("_own") * F.col("_weeks") + usual * NETWORK_WEEKS) / (F.col("_weeks") + NETWORK_WEEKS)
    remaining = F.round(F.col("_ahead").cast("double") * leaning * season, 2)
    outlook = F.col("cost_to_date") + F.col("accrued_cost") + F.col("remaining_cost")
    return lanes.withColumn("remaining_cost", F.greatest(remaining, F.lit(0.0)).cast("decimal(18,2)")).select(
        "region", "lane", "planned_cost", "cost_to_date", "accrued_cost", "remaining_cost",
        outlook.cast("decimal(18,2)").alias("outlook_cost"),
        (outlook - F.col("planned_cost")).cast("decimal(18,2)").alias("outlook_variance"))
