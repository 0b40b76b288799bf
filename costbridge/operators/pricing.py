"""What a lane's rates are made of: carriers, charges, exchange rates and distance.

Shipments are summed per lane, week and carrier first, so a lane or carrier
that holds a large share of all shipments is reduced on every map task. The
comparisons then run over rows that grow with the network, not with its volume.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costbridge.functions.measures import cost_per_unit
from costbridge.functions.rounding import exact_ratio, round_money
from costbridge.schemas import LANE_WEEK
from costbridge.session import shared_dir

LANE = ["region", "lane"]
# Plans are set this many days before their week begins.
PLANNING_LEAD_DAYS = 14
# The day of a quote in UTC, whatever the session's time zone.
UTC_DAY = "date_from_unix_date(CAST(floor(unix_micros(quoted_at) / 86400000000BD) AS INT))"


def cost_per_mile(detail: DataFrame, distances: DataFrame) -> DataFrame:
    """Cost and linehaul per mile of each route and ship mode over invoiced shipments.

    A route's latest measurement with a distance counts, then the largest
    route_id; the way back is another route. Routes without one keep null rates.
    """
    route = ["origin_fc", "destination_fc"]
    latest = distances.where(F.col("miles") > 0).groupBy(*route).agg(
        F.max_by("miles", F.struct("measured_on", "route_id")).alias("miles"))
    sums = detail.where(F.col("missing_cost_flag") == 0).groupBy(*route, "ship_mode").agg(
        F.count(F.lit(1)).alias("shipment_count"), F.sum("total_cost").alias("_cost"),
        F.sum("linehaul_cost").alias("_linehaul"))
    driven = "CAST(shipment_count AS DECIMAL(19,0)) * CAST(miles AS DECIMAL(10,0))"
    return sums.join(latest, route, "left").select(
        *route, "ship_mode", "miles", "shipment_count", round_money("_cost").alias("actual_cost"),
        exact_ratio("_cost", driven, 4, num_scale=2).alias("cost_per_mile"),
        exact_ratio("_linehaul", driven, 4, num_scale=2).alias("linehaul_per_mile"))


def planning_rates(quotes: DataFrame, plan: DataFrame) -> DataFrame:
    """(currency, week_start, units_per_usd): the rate known when a week was planned.

    That is the latest positive quote from before the day on which the week's
    plan was set. Only a day's last quote can be it, so quotes are reduced to
    one a day and each is spread over the days until the next one.
    """
    last_week = plan.agg(F.max("week_start")).first()[0]
    daily = (quotes.where(F.col("units_per_usd") > 0)
             .groupBy(F.upper("currency").alias("currency"), F.expr(UTC_DAY).alias("_day"))
             .agg(F.max_by("units_per_usd", F.struct("quoted_at", "quote_id")).alias("units_per_usd")))
    until = F.coalesce(F.lead("_day").over(Window.partitionBy("currency").orderBy("_day")),
                       F.lit(last_week).cast("date"))
    days = F.when(F.col("_until") > F.col("_day"), F.sequence(F.date_add("_day", 1), "_until"))
    return (daily.withColumn("_until", until).withColumn("_planned_on", F.explode(days))
            .select("currency", F.date_add("_planned_on", PLANNING_LEAD_DAYS).alias("week_start"),
                    "units_per_usd"))


def constant_currency_bridge(bridge: DataFrame, shipments: DataFrame, costs: DataFrame,
                             billed: DataFrame, rates: DataFrame) -> DataFrame:
    """The variance bridge with the part that exchange rates caused set apart.

    An invoice billed in another currency has as its currency effect the cost
    booked less the billed amount at the planning rate (see :func:`planning_rates`).
    """
    foreign = (billed.where(F.col("billed_total").isNotNull())
               .select("invoice_id", F.upper("currency").alias("currency"), "billed_total").distinct())
    effects = (costs.select("shipment_id", "invoice_id", "total_cost").join(foreign, "invoice_id")
               .join(shipments.select("shipment_id", *LANE_WEEK), "shipment_id")
               .join(rates, ["currency", "week_start"])
               .withColumn("_planned", exact_ratio("billed_total", "units_per_usd", 2,
                                                   num_scale=2, den_scale=6))
               .groupBy(*LANE_WEEK).agg(F.count(F.lit(1)).alias("foreign_invoices"),
                                        F.sum(F.col("total_cost") - F.col("_planned")).alias("_effect")))
    effect = "coalesce(_effect, 0)"
    return bridge.select(*LANE_WEEK, "total_variance").join(effects, LANE_WEEK, "left").select(
        *LANE_WEEK, "total_variance",
        F.coalesce("foreign_invoices", F.lit(0).cast("long")).alias("foreign_invoices"),
        round_money(effect).alias("currency_effect"),
        round_money(f"total_variance - {effect}").alias("constant_currency_variance"))


def _four_places(value: Column) -> Column:
    """A double to four places, half away from zero; the last bits are cut first,
    so that a value halfway between two results isn't pushed below it."""
    return F.round(value.cast("decimal(28,11)"), 4).cast("decimal(18,4)")


def explain_rate_change(detail: DataFrame) -> DataFrame:
    """Why each lane's cost per unit moved since its previous week with costed units.

    The change splits into fuel, accessorials, what the invoice total states
    beyond its parts, and linehaul. Linehaul splits into the carriers' own rate
    changes, at their present share of units, and the rest, the shift between carriers.
    """
    parts = {"total": "total_cost", "linehaul": "linehaul_cost", "fuel": "fuel_surcharge",
             "accessorial": "accessorial_cost"}
    by_carrier = (detail.where((F.col("missing_cost_flag") == 0) & (F.col("units") > 0))
                  .groupBy(*LANE_WEEK, "carrier")
                  .agg(F.sum("units").alias("units"),
                       *[F.sum(c).cast("decimal(20,2)").alias(p) for p, c in parts.items()]))
    rate = (F.col("linehaul").cast("double") / F.col("units")).alias("rate")
    weeks = by_carrier.groupBy(*LANE_WEEK).agg(
        F.sum("units").alias("units"), *[F.sum(p).cast("decimal(20,2)").alias(p) for p in parts],
        F.collect_list(F.struct("carrier", "units", rate)).alias("carriers"))
    before = Window.partitionBy(*LANE).orderBy("week_start")
    moved = weeks.withColumn("prior", F.lag(F.struct("units", *parts, "carriers")).over(before)).where(
        F.col("prior").isNotNull())

    def change(part: str, prior: str) -> Column:
        return exact_ratio(f"({part}) * prior.units - ({prior}) * units",
                           "CAST(units AS DECIMAL(18,0)) * prior.units", 4, num_scale=2)

    linehaul = (F.col("linehaul").cast("double") / F.col("units")
                - F.col("prior.linehaul").cast("double") / F.col("prior.units"))
    # A carrier that is new on the lane has no earlier rate to compare with.
    own_rates = F.expr("""
        aggregate(filter(carriers, now -> exists(prior.carriers, was -> was.carrier = now.carrier)), 0D,
            (total, now) -> total + now.units / CAST(units AS DOUBLE)
                * (now.rate - filter(prior.carriers, was -> was.carrier = now.carrier)[0].rate))""")
    beyond = "total - linehaul - fuel - accessorial"
    prior_beyond = "prior.total - prior.linehaul - prior.fuel - prior.accessorial"
    return moved.withColumn("_own", own_rates).select(
        *LANE_WEEK, cost_per_unit("total", "units").alias("cost_per_unit"),
        change("total", "prior.total").alias("rate_change"),
        _four_places(linehaul - F.col("_own")).alias("carrier_mix_effect"),
        _four_places(F.col("_own")).alias("carrier_rate_effect"),
        change("fuel", "prior.fuel").alias("fuel_effect"),
        change("accessorial", "prior.accessorial").alias("accessorial_effect"),
        change(beyond, prior_beyond).alias("unreconciled_effect"))


def carrier_rate_index(detail: DataFrame, tolerance: float = 1e-12) -> DataFrame:
    """Each carrier's price level against the others on the same lanes.

    Lane base rates and carrier indexes are fitted in turn until units x base
    rate x index gives back every lane's and every carrier's cost. A pass over
    the lanes is a Spark job; between passes the driver holds two numbers per
    carrier. Carriers that no chain of shared lanes links are scaled apart, each
    group to a mean index of 1 by units.
    """
    spark = detail.sparkSession
    shared_dir(spark)
    cells = (detail.where((F.col("missing_cost_flag") == 0) & (F.col("units") > 0) & (F.col("total_cost") > 0))
             .groupBy(*LANE, "carrier")
             .agg(F.sum("units").alias("units"), F.sum("total_cost").alias("cost"))).checkpoint()
    carriers = cells.groupBy("carrier").agg(
        F.sum("units").alias("units"), F.sum("cost").alias("cost")).orderBy("carrier").collect()
    schema = "carrier string, units long, actual_cost decimal(18,2), like_for_like_cost double, rate_index double"
    if not carriers:
        return spark.createDataFrame([], schema)
    place = F.array_position(F.lit([r.carrier for r in carriers]), F.col("carrier")).cast("int") - 1
    lanes = cells.groupBy(*LANE).agg(
        F.sum("cost").cast("double").alias("cost"),
        F.collect_list(F.struct(place.alias("at"), F.col("units").cast("double").alias("units"))).alias("served")
    ).checkpoint()
    units = np.array([float(r.units) for r in carriers])
    cost = np.array([float(r.cost) for r in carriers])
    index, group = np.ones(len(carriers)), np.arange(len(carriers))
    while True:
        state = lanes.select("cost", "served", F.lit(index.tolist()).alias("index"),
                             F.lit(group.tolist()).alias("linked"))
        based = state.select("served", F.expr(
            "cost / aggregate(served, 0D, (s, x) -> s + x.units * index[x.at])").alias("base"),
            F.expr("array_min(transform(served, x -> linked[x.at]))").alias("least"))
        fitted = {r["at"]: r for r in based.select(F.inline("served"), "base", "least").groupBy("at").agg(
            F.sum(F.col("units") * F.col("base")).alias("like"), F.min("least").alias("least")).collect()}
        new_index = cost / np.array([fitted[i].like for i in range(len(carriers))])
        new_group = np.array([fitted[i].least for i in range(len(carriers))])
        done = np.abs(new_index / index - 1).max() < tolerance and (new_group == group).all()
        index, group = new_index, new_group
        if done:
            break
    for linked in np.unique(group):
        inside = group == linked
        index[inside] *= units[inside].sum() / (units[inside] * index[inside]).sum()
    return spark.createDataFrame(
        [(r.carrier, r.units, r.cost, float(c / i), float(i)) for r, c, i in zip(carriers, cost, index)], schema)
